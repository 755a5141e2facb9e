-- Zero-padded start text as epoch seconds and as a timestamp.
SELECT trip_id, trip_start_time AS start_text,
       CAST(epoch((CASE WHEN regexp_full_match(trip_start_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(trip_start_time, '%m/%d/%Y %H:%M') END)) AS BIGINT) AS start_epoch,
       (CASE WHEN regexp_full_match(trip_start_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(trip_start_time, '%m/%d/%Y %H:%M') END) AS start_ts
FROM rides
