-- Peer statistics of trip 2970611 against the checked values, tolerance 0.001.
WITH typed AS (
  SELECT trip_id, trip_duration_seconds, from_station_id,
         CASE WHEN regexp_full_match(trip_start_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(trip_start_time, '%m/%d/%Y %H:%M') END AS trip_start_time,
         from_station_name,
         CASE WHEN regexp_full_match(trip_stop_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(trip_stop_time, '%m/%d/%Y %H:%M') END AS trip_stop_time,
         to_station_id, to_station_name, user_type, source_file, received_at::TIMESTAMP AS received_at
  FROM rides),
enriched AS (
SELECT *,
       ['Ene','Feb','Mar','Abr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dic'][month(trip_start_time)] AS Mes,
       CAST(hour(trip_start_time) AS INTEGER) AS Hora
FROM typed
WHERE trip_start_time IS NOT NULL),
peers AS (
SELECT *, (trip_duration_seconds - dur_media) / NULLIF(dur_media, 0) * 100 AS diff_dur_porc
FROM (SELECT *,
             avg(trip_duration_seconds) OVER w AS dur_media,
             min(trip_duration_seconds) OVER w AS dur_min,
             max(trip_duration_seconds) OVER w AS dur_max
      FROM enriched
      WINDOW w AS (PARTITION BY from_station_id, Mes, Hora))), expected(trip_id, measure, expected) AS (VALUES
  (2970611::BIGINT, 'dur_media', 783.366666667::DOUBLE),
  (2970611::BIGINT, 'diff_dur_porc', 44.24918088591975::DOUBLE),
  (2970611::BIGINT, 'dur_min', 167.0::DOUBLE),
  (2970611::BIGINT, 'dur_max', 2333.0::DOUBLE)),
looked AS (SELECT * FROM peers WHERE trip_id = 2970611
           QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1),
actual AS (
  SELECT trip_id, 'dur_media' AS measure, dur_media::DOUBLE AS actual FROM looked
  UNION ALL SELECT trip_id, 'dur_min', dur_min::DOUBLE FROM looked
  UNION ALL SELECT trip_id, 'dur_max', dur_max::DOUBLE FROM looked
  UNION ALL SELECT trip_id, 'diff_dur_porc', diff_dur_porc FROM looked)
SELECT e.trip_id, e.measure, a.actual, e.expected,
       coalesce(abs(a.actual - e.expected) <= 0.001, false) AS ok
FROM expected e LEFT JOIN actual a ON a.trip_id = e.trip_id AND a.measure = e.measure
