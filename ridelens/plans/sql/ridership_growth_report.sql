-- Trips per month against the year before, in all and at stations used in that month of both years.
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
past_typed AS (
  SELECT trip_id, trip_duration_seconds, from_station_id,
         CASE WHEN regexp_full_match(trip_start_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(trip_start_time, '%m/%d/%Y %H:%M') END AS trip_start_time,
         from_station_name,
         CASE WHEN regexp_full_match(trip_stop_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(trip_stop_time, '%m/%d/%Y %H:%M') END AS trip_stop_time,
         to_station_id, to_station_name, user_type, source_file, received_at::TIMESTAMP AS received_at
  FROM past_rides),
past_clean AS (
  SELECT * FROM past_typed WHERE trip_start_time IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY received_at DESC, source_file DESC, trip_duration_seconds DESC NULLS LAST,
             from_station_id DESC NULLS LAST, trip_start_time DESC NULLS LAST,
             from_station_name DESC NULLS LAST, trip_stop_time DESC NULLS LAST,
             to_station_id DESC NULLS LAST, to_station_name DESC NULLS LAST,
             user_type DESC NULLS LAST) = 1),
stations AS (
  SELECT Mes, from_station_id, count(*) FILTER (WHERE this) AS t, count(*) FILTER (WHERE NOT this) AS p,
         from_station_id IS NOT NULL AND t > 0 AND p > 0 AS shared
  FROM (SELECT ['Ene','Feb','Mar','Abr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dic'][month(trip_start_time)] AS Mes,
               from_station_id, true AS this FROM clean
        UNION ALL
        SELECT ['Ene','Feb','Mar','Abr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dic'][month(trip_start_time)] AS Mes,
               from_station_id, false FROM past_clean)
  GROUP BY Mes, from_station_id),
months AS (
  SELECT Mes, CAST(sum(p) AS BIGINT) AS past_trips, CAST(sum(t) AS BIGINT) AS trips,
         CAST(coalesce(sum(p) FILTER (WHERE shared), 0) AS BIGINT) AS shared_past_trips,
         CAST(coalesce(sum(t) FILTER (WHERE shared), 0) AS BIGINT) AS shared_trips
  FROM stations GROUP BY Mes)
SELECT Mes, past_trips, trips, (trips - past_trips) / nullif(past_trips, 0) * 100 AS growth_pct,
       shared_past_trips, shared_trips,
       (shared_trips - shared_past_trips) / nullif(shared_past_trips, 0) * 100 AS shared_growth_pct
FROM months
