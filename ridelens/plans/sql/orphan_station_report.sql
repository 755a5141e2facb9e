-- Station ids used by trips that no station table knows, per role.
WITH uses AS (
  SELECT from_station_id AS station_id, 'from' AS role, trip_start_time AS t FROM rides
  UNION ALL
  SELECT to_station_id, 'to', trip_start_time FROM rides)
SELECT station_id, role, count(*) AS rows, min(coalesce((CASE WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(t, '%m/%d/%Y %H:%M') END), (CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END))) AS first_start
FROM uses
WHERE station_id IS NOT NULL
  AND station_id NOT IN (SELECT station_id FROM stations UNION SELECT station_id FROM station_updates)
GROUP BY 1, 2
