-- Departures, arrivals and net change per station and day.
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
flows AS (
  SELECT from_station_id AS station_id, CAST(trip_start_time AS DATE) AS flow_date, 1 AS d, 0 AS a
  FROM clean WHERE from_station_id IS NOT NULL
  UNION ALL
  SELECT to_station_id, CAST(trip_stop_time AS DATE), 0, 1
  FROM clean WHERE to_station_id IS NOT NULL AND trip_stop_time IS NOT NULL)
SELECT station_id, flow_date, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net
FROM flows GROUP BY station_id, flow_date
