-- Per extract file: rows, distinct trips and rows whose start does not parse.
SELECT source_file, count(*) AS row_count, count(DISTINCT trip_id) AS distinct_trips,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trip_start_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(trip_start_time, '%m/%d/%Y %H:%M') END) IS NULL) AS unparsed_starts
FROM rides GROUP BY source_file
