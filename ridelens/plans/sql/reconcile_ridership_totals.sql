-- Delivered rows against the clean trips: in all, by month, and by hour of each month.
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
delivered AS (
  SELECT ['Ene','Feb','Mar','Abr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dic'][month(trip_start_time)] AS Mes,
         CAST(hour(trip_start_time) AS INTEGER) AS Hora FROM typed),
kept AS (
  SELECT ['Ene','Feb','Mar','Abr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dic'][month(trip_start_time)] AS Mes,
         CAST(hour(trip_start_time) AS INTEGER) AS Hora FROM clean),
actual AS (
  SELECT NULL AS Mes, NULL AS Hora, count(*) AS actual FROM delivered
  UNION ALL SELECT Mes, NULL, count(*) FROM delivered WHERE Mes IS NOT NULL GROUP BY Mes
  UNION ALL SELECT Mes, Hora, count(*) FROM delivered WHERE Mes IS NOT NULL GROUP BY Mes, Hora),
expected AS (
  SELECT NULL AS Mes, NULL AS Hora, [count(*)] AS accepted FROM kept
  UNION ALL SELECT Mes, NULL, [count(*)] FROM kept GROUP BY Mes
  UNION ALL SELECT Mes, Hora, [count(*)] FROM kept GROUP BY Mes, Hora)
SELECT coalesce(a.Mes, e.Mes) AS Mes, coalesce(a.Hora, e.Hora) AS Hora, actual, accepted,
       coalesce(list_contains(accepted, actual), false) AS ok
FROM actual a FULL JOIN expected e ON a.Mes IS NOT DISTINCT FROM e.Mes AND a.Hora IS NOT DISTINCT FROM e.Hora
