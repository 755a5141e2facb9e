-- Peer statistics of every trip named by a correction, its latest delivered row.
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
      WINDOW w AS (PARTITION BY from_station_id, Mes, Hora)))
SELECT trip_id, from_station_id, Mes, Hora, trip_duration_seconds, dur_media, dur_min, dur_max, diff_dur_porc
FROM peers WHERE trip_id IN (SELECT trip_id FROM ride_corrections)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1
