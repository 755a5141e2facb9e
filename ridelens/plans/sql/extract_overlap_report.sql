-- Trips delivered in more than one extract, with their files, rows and distinct versions.
SELECT trip_id, list_sort(list(DISTINCT source_file)) AS files, count(*) AS rows,
       count(DISTINCT (trip_duration_seconds, from_station_id, trip_start_time, from_station_name,
                       trip_stop_time, to_station_id, to_station_name, user_type)) AS versions
FROM rides GROUP BY trip_id HAVING count(DISTINCT source_file) >= 2
