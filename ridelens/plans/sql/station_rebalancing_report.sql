-- Flow of each station and day, how far its stock moves, and whether it runs empty or overfills.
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
minutes AS (
  SELECT station_id, CAST(moved_at AS DATE) AS flow_date, moved_at, sum(d) AS d, sum(a) AS a FROM moves GROUP BY ALL),
running AS (
  SELECT *, sum(a - d) OVER (PARTITION BY station_id, flow_date ORDER BY moved_at) AS change FROM minutes),
days AS (
  SELECT station_id, flow_date, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
         CAST(sum(a) - sum(d) AS BIGINT) AS net, CAST(least(0, min(change)) AS BIGINT) AS lowest_change,
         CAST(greatest(0, max(change)) AS BIGINT) AS highest_change
  FROM running GROUP BY station_id, flow_date),
counted AS (
  SELECT station_id, count_date, arg_max(bikes, count_id) AS bikes
  FROM dock_counts WHERE bikes IS NOT NULL GROUP BY station_id, count_date),
states AS (
  SELECT station_id, -1 AS update_id, capacity, TIMESTAMP '2018-01-01' AS valid_from FROM stations
  UNION ALL
  SELECT DISTINCT station_id, update_id, capacity, effective_at::TIMESTAMP FROM station_updates)
SELECT d.*, c.bikes AS opening_bikes, s.capacity, c.bikes + d.lowest_change <= 0 AS runs_empty,
       c.bikes + d.highest_change > s.capacity AS overfills
FROM days d
LEFT JOIN counted c ON c.station_id = d.station_id AND c.count_date = d.flow_date
LEFT JOIN (SELECT d.station_id, d.flow_date, last(s.capacity ORDER BY s.valid_from, s.update_id) AS capacity
           FROM days d JOIN states s ON s.station_id = d.station_id AND s.valid_from <= d.flow_date
           GROUP BY d.station_id, d.flow_date) s ON s.station_id = d.station_id AND s.flow_date = d.flow_date
