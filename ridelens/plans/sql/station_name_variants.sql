-- Printed station names grouped by their accent-free, lower-case, single-spaced form.
WITH pairs AS (
  SELECT from_station_id AS station_id, from_station_name AS name FROM rides
  UNION ALL
  SELECT to_station_id, to_station_name FROM rides)
SELECT station_id, trim(regexp_replace(lower(strip_accents(name)), '\s+', ' ', 'g')) AS normalized_name,
       count(DISTINCT name) AS spellings, count(*) AS uses
FROM pairs WHERE station_id IS NOT NULL AND name IS NOT NULL
GROUP BY 1, 2
