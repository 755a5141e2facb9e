-- Start and stop text parsed as M/d/yyyy H:mm.
SELECT trip_id, (CASE WHEN regexp_full_match(trip_start_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(trip_start_time, '%m/%d/%Y %H:%M') END) AS start_ts, (CASE WHEN regexp_full_match(trip_stop_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(trip_stop_time, '%m/%d/%Y %H:%M') END) AS stop_ts FROM rides
