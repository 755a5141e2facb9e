-- Each station's monthly departures against the previous month.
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
per AS (SELECT from_station_id AS station_id, CAST(month(trip_start_time) AS INTEGER) AS month, count(*) AS trips
        FROM clean WHERE from_station_id IS NOT NULL GROUP BY 1, 2),
prev AS (SELECT p.station_id, p.month, p.trips,
                CASE WHEN p.month = 1 THEN NULL ELSE coalesce(q.trips, 0) END AS prev_trips
         FROM per p LEFT JOIN per q ON q.station_id = p.station_id AND q.month = p.month - 1)
SELECT station_id, month, trips, CAST(prev_trips AS BIGINT) AS prev_trips,
       (trips - prev_trips) / NULLIF(prev_trips, 0) * 100 AS change_pct
FROM prev
