-- Clean trips whose missing station ids are filled in from names that only one station has borne.
WITH typed AS (
  SELECT trip_id, trip_duration_seconds, from_station_id,
         CASE WHEN regexp_full_match(trip_start_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(trip_start_time, '%m/%d/%Y %H:%M') END AS trip_start_time,
         from_station_name,
         CASE WHEN regexp_full_match(trip_stop_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(trip_stop_time, '%m/%d/%Y %H:%M') END AS trip_stop_time,
         to_station_id, to_station_name, user_type, source_file, received_at::TIMESTAMP AS received_at
  FROM rides),
clean AS (
  SELECT * FROM typed WHERE trip_start_time IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY received_at DESC, source_file DESC, trip_duration_seconds DESC NULLS LAST,
             from_station_id DESC NULLS LAST, trip_start_time DESC NULLS LAST,
             from_station_name DESC NULLS LAST, trip_stop_time DESC NULLS LAST,
             to_station_id DESC NULLS LAST, to_station_name DESC NULLS LAST,
             user_type DESC NULLS LAST) = 1),
borne AS (
  SELECT station_id, station_name FROM stations UNION ALL SELECT station_id, station_name FROM station_updates),
owners AS (
  SELECT trim(regexp_replace(lower(strip_accents(station_name)), '\s+', ' ', 'g')) AS name, min(station_id) AS station_id
  FROM borne WHERE station_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT station_id) = 1 AND name <> ''),
named AS (
  SELECT *, trim(regexp_replace(lower(strip_accents(from_station_name)), '\s+', ' ', 'g')) AS from_name,
         trim(regexp_replace(lower(strip_accents(to_station_name)), '\s+', ' ', 'g')) AS to_name
  FROM clean)
SELECT trip_id, coalesce(n.from_station_id, f.station_id) AS from_station_id,
       coalesce(n.to_station_id, t.station_id) AS to_station_id,
       n.from_station_id IS NULL AND f.station_id IS NOT NULL AS from_recovered,
       n.to_station_id IS NULL AND t.station_id IS NOT NULL AS to_recovered
FROM named n LEFT JOIN owners f ON f.name = n.from_name LEFT JOIN owners t ON t.name = n.to_name
