-- Every version of every station with its validity interval.
WITH upd AS (
  SELECT DISTINCT ON (update_id) update_id, station_id, trim(station_name) AS station_name, capacity, lat, lon,
         status, effective_at::TIMESTAMP AS effective_at
  FROM station_updates ORDER BY update_id),
versions AS (
  SELECT station_id, -1::BIGINT AS update_id, trim(station_name) AS station_name, capacity, lat, lon,
         'active' AS status, TIMESTAMP '2018-01-01 00:00:00' AS valid_from
  FROM stations
  UNION ALL
  SELECT station_id, update_id, station_name, capacity, lat, lon, status, effective_at FROM upd),
hist AS (
  SELECT station_id,
         CAST(row_number() OVER w AS INTEGER) AS version,
         last_value(station_name IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS station_name,
         capacity, lat, lon, status, valid_from,
         lead(valid_from) OVER w AS valid_to
  FROM versions
  WINDOW w AS (PARTITION BY station_id ORDER BY valid_from, update_id))
SELECT * FROM hist
