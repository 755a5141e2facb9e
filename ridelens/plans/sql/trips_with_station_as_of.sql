-- Each clean trip with the station names valid at its start and stop.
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
upd AS (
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
SELECT c.trip_id, c.from_station_id, f.station_name AS from_name_as_of, c.to_station_id, t.station_name AS to_name_as_of
FROM clean c
LEFT JOIN hist f ON f.station_id = c.from_station_id AND f.valid_from <= c.trip_start_time
                AND (f.valid_to IS NULL OR c.trip_start_time < f.valid_to)
LEFT JOIN hist t ON t.station_id = c.to_station_id AND t.valid_from <= c.trip_stop_time
                AND (t.valid_to IS NULL OR c.trip_stop_time < t.valid_to)
