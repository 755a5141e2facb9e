-- Times parsed as month/day/year, else as ISO, and which form matched the start.
SELECT trip_id,
       coalesce((CASE WHEN regexp_full_match(trip_start_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(trip_start_time, '%m/%d/%Y %H:%M') END), (CASE WHEN regexp_full_match(trip_start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trip_start_time, '%Y-%m-%d %H:%M:%S') END)) AS start_ts,
       coalesce((CASE WHEN regexp_full_match(trip_stop_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(trip_stop_time, '%m/%d/%Y %H:%M') END), (CASE WHEN regexp_full_match(trip_stop_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trip_stop_time, '%Y-%m-%d %H:%M:%S') END)) AS stop_ts,
       CASE WHEN (CASE WHEN regexp_full_match(trip_start_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(trip_start_time, '%m/%d/%Y %H:%M') END) IS NOT NULL THEN 'mdy'
            WHEN (CASE WHEN regexp_full_match(trip_start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trip_start_time, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL THEN 'iso' END AS start_format
FROM rides
