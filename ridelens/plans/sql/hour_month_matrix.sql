-- Hour-by-month matrix of trip starts; empty cells are NULL.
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
WHERE trip_start_time IS NOT NULL)
SELECT Hora AS hora,
       NULLIF(count(*) FILTER (WHERE Mes = 'Ene'), 0) AS Ene,
       NULLIF(count(*) FILTER (WHERE Mes = 'Feb'), 0) AS Feb,
       NULLIF(count(*) FILTER (WHERE Mes = 'Mar'), 0) AS Mar,
       NULLIF(count(*) FILTER (WHERE Mes = 'Abr'), 0) AS Abr,
       NULLIF(count(*) FILTER (WHERE Mes = 'May'), 0) AS May,
       NULLIF(count(*) FILTER (WHERE Mes = 'Jun'), 0) AS Jun,
       NULLIF(count(*) FILTER (WHERE Mes = 'Jul'), 0) AS Jul,
       NULLIF(count(*) FILTER (WHERE Mes = 'Ago'), 0) AS Ago,
       NULLIF(count(*) FILTER (WHERE Mes = 'Sep'), 0) AS Sep,
       NULLIF(count(*) FILTER (WHERE Mes = 'Oct'), 0) AS Oct,
       NULLIF(count(*) FILTER (WHERE Mes = 'Nov'), 0) AS Nov,
       NULLIF(count(*) FILTER (WHERE Mes = 'Dic'), 0) AS Dic
FROM enriched GROUP BY Hora ORDER BY hora
