-- Rows delivered in an extract of a later quarter than the trip's start quarter.
SELECT source_file, start_quarter, count(*) AS rows, min(received_at)::TIMESTAMP AS first_received
FROM (SELECT source_file, received_at,
             CAST(quarter(coalesce((CASE WHEN regexp_full_match(trip_start_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(trip_start_time, '%m/%d/%Y %H:%M') END), (CASE WHEN regexp_full_match(trip_start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trip_start_time, '%Y-%m-%d %H:%M:%S') END))) AS INTEGER) AS start_quarter,
             CAST(regexp_extract(source_file, '_q(\d)', 1) AS INTEGER) AS file_quarter
      FROM rides)
WHERE start_quarter < file_quarter
GROUP BY source_file, start_quarter
