-- Stretches without a movement at a station that would usually have seen seven or more.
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
moves AS (
  SELECT from_station_id AS station_id, trip_start_time AS moved_at, 1 AS d, 0 AS a FROM clean WHERE from_station_id IS NOT NULL
  UNION ALL
  SELECT to_station_id, trip_stop_time, 0, 1 FROM clean WHERE to_station_id IS NOT NULL AND trip_stop_time IS NOT NULL),
minutes AS (SELECT station_id, moved_at, count(*) AS n FROM moves GROUP BY ALL),
network AS (
  SELECT moved_at, sum(n) AS n, sum(sum(n)) OVER (ORDER BY moved_at) AS until FROM minutes GROUP BY moved_at),
periods AS (
  SELECT m.station_id, m.moved_at AS silent_from, lead(m.moved_at) OVER s AS silent_to,
         CAST(coalesce(lead(w.until - w.n) OVER s, (SELECT count(*) FROM moves)) - w.until AS BIGINT) AS network_movements,
         CAST(sum(m.n) OVER (PARTITION BY m.station_id) AS BIGINT) AS station_moves
  FROM minutes m JOIN network w USING (moved_at)
  WINDOW s AS (PARTITION BY m.station_id ORDER BY m.moved_at))
SELECT station_id, silent_from, silent_to, network_movements,
       network_movements * station_moves / (SELECT count(*) FROM moves) AS expected_movements
FROM periods WHERE network_movements * station_moves / (SELECT count(*) FROM moves) >= 7
