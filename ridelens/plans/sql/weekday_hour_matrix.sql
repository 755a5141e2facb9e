-- Trips per start hour and ISO weekday; empty cells NULL.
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
             user_type DESC NULLS LAST) = 1)
SELECT CAST(hour(trip_start_time) AS INTEGER) AS hora,
       NULLIF(count(*) FILTER (WHERE isodow(trip_start_time) = 1), 0) AS mon,
       NULLIF(count(*) FILTER (WHERE isodow(trip_start_time) = 2), 0) AS tue,
       NULLIF(count(*) FILTER (WHERE isodow(trip_start_time) = 3), 0) AS wed,
       NULLIF(count(*) FILTER (WHERE isodow(trip_start_time) = 4), 0) AS thu,
       NULLIF(count(*) FILTER (WHERE isodow(trip_start_time) = 5), 0) AS fri,
       NULLIF(count(*) FILTER (WHERE isodow(trip_start_time) = 6), 0) AS sat,
       NULLIF(count(*) FILTER (WHERE isodow(trip_start_time) = 7), 0) AS sun
FROM clean GROUP BY 1
