-- Start and stop times parsed in ISO form.
SELECT trip_id, (CASE WHEN regexp_full_match(trip_start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trip_start_time, '%Y-%m-%d %H:%M:%S') END) AS start_ts, (CASE WHEN regexp_full_match(trip_stop_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trip_stop_time, '%Y-%m-%d %H:%M:%S') END) AS stop_ts FROM rides
