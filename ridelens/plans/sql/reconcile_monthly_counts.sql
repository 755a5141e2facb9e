-- Trips per month label against the control totals; March accepts two totals.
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
counts AS (SELECT Mes, count(*) AS actual FROM enriched GROUP BY Mes),
expected(Mes, accepted) AS (VALUES
  ('Abr', [94783]::BIGINT[]), ('Ago', [281219]::BIGINT[]), ('Dic', [83324]::BIGINT[]),
  ('Ene', [43859]::BIGINT[]), ('Feb', [49731]::BIGINT[]), ('Jul', [286316]::BIGINT[]),
  ('Jun', [250837]::BIGINT[]), ('Mar', [84959, 84969]::BIGINT[]), ('May', [212750]::BIGINT[]),
  ('Nov', [104287]::BIGINT[]), ('Oct', [175879]::BIGINT[]), ('Sep', [255001]::BIGINT[]))
SELECT coalesce(c.Mes, e.Mes) AS Mes, c.actual, e.accepted,
       coalesce(list_contains(e.accepted, c.actual), false) AS ok
FROM counts c FULL OUTER JOIN expected e ON c.Mes = e.Mes
