-- Every trip of both years with the durations of its peers of the same calendar year.
WITH typed AS (
  SELECT trip_id, trip_duration_seconds, from_station_id,
         CASE WHEN regexp_full_match(trip_start_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(trip_start_time, '%m/%d/%Y %H:%M') END AS trip_start_time,
         from_station_name,
         CASE WHEN regexp_full_match(trip_stop_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(trip_stop_time, '%m/%d/%Y %H:%M') END AS trip_stop_time,
         to_station_id, to_station_name, user_type, source_file, received_at::TIMESTAMP AS received_at
  FROM (SELECT * FROM rides UNION ALL SELECT * FROM past_rides)),
enriched AS (
  SELECT *, CAST(year(trip_start_time) AS INTEGER) AS Anio,
         ['Ene','Feb','Mar','Abr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dic'][month(trip_start_time)] AS Mes,
         CAST(hour(trip_start_time) AS INTEGER) AS Hora
  FROM typed WHERE trip_start_time IS NOT NULL),
peers AS (
  SELECT *, avg(trip_duration_seconds) OVER p AS dur_media, min(trip_duration_seconds) OVER p AS dur_min,
         max(trip_duration_seconds) OVER p AS dur_max
  FROM enriched WINDOW p AS (PARTITION BY from_station_id, Anio, Mes, Hora))
SELECT *, (trip_duration_seconds - dur_media) / nullif(dur_media, 0) * 100 AS diff_dur_porc FROM peers
