-- Number of delivered ride rows.
SELECT count(*) AS count FROM rides
