-- Trips per duration band.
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
SELECT band, count(*) AS trips FROM (
  SELECT CASE WHEN trip_duration_seconds IS NULL THEN 'null'
              WHEN trip_duration_seconds < 0 THEN 'negative'
              WHEN trip_duration_seconds <= 299 THEN '0-299'
              WHEN trip_duration_seconds <= 599 THEN '300-599'
              WHEN trip_duration_seconds <= 899 THEN '600-899'
              WHEN trip_duration_seconds <= 1799 THEN '900-1799'
              WHEN trip_duration_seconds <= 3599 THEN '1800-3599'
              WHEN trip_duration_seconds <= 86399 THEN '3600-86399'
              ELSE '86400+' END AS band
  FROM clean)
GROUP BY band
