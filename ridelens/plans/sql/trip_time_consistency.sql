-- Recorded duration against the seconds between start and stop.
WITH typed AS (
  SELECT trip_id, trip_duration_seconds, from_station_id,
         CASE WHEN regexp_full_match(trip_start_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(trip_start_time, '%m/%d/%Y %H:%M') END AS trip_start_time,
         from_station_name,
         CASE WHEN regexp_full_match(trip_stop_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(trip_stop_time, '%m/%d/%Y %H:%M') END AS trip_stop_time,
         to_station_id, to_station_name, user_type, source_file, received_at::TIMESTAMP AS received_at
  FROM rides)
SELECT trip_id, trip_duration_seconds, elapsed_seconds,
       elapsed_seconds - trip_duration_seconds AS diff_seconds,
       abs(elapsed_seconds - trip_duration_seconds) < 60 AS consistent
FROM (SELECT trip_id, trip_duration_seconds,
             CAST(epoch(trip_stop_time) - epoch(trip_start_time) AS BIGINT) AS elapsed_seconds
      FROM typed
      WHERE trip_start_time IS NOT NULL AND trip_stop_time IS NOT NULL AND trip_duration_seconds IS NOT NULL)
