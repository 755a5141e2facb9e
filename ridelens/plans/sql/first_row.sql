-- The first trip of the year: earliest start, lowest trip id, latest delivery.
WITH typed AS (
SELECT trip_id, trip_duration_seconds, from_station_id,
       CASE WHEN regexp_full_match(trip_start_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
            THEN try_strptime(trip_start_time, '%m/%d/%Y %H:%M') END AS trip_start_time,
       from_station_name,
       CASE WHEN regexp_full_match(trip_stop_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
            THEN try_strptime(trip_stop_time, '%m/%d/%Y %H:%M') END AS trip_stop_time,
       to_station_id, to_station_name, user_type, source_file, received_at::TIMESTAMP AS received_at
FROM rides)
SELECT * FROM typed WHERE trip_start_time IS NOT NULL
ORDER BY trip_start_time, trip_id, received_at DESC, source_file DESC LIMIT 1
