-- Departures of every listed station in every hour of 2018, zero hours included.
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
hours AS (SELECT unnest(generate_series(TIMESTAMP '2018-01-01 00:00:00', TIMESTAMP '2018-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start),
deps AS (SELECT from_station_id AS station_id, date_trunc('hour', trip_start_time) AS hour_start, count(*) AS n
         FROM clean WHERE from_station_id IS NOT NULL GROUP BY 1, 2)
SELECT s.station_id, h.hour_start, CAST(coalesce(d.n, 0) AS BIGINT) AS departures
FROM stations s CROSS JOIN hours h
LEFT JOIN deps d ON d.station_id = s.station_id AND d.hour_start = h.hour_start
