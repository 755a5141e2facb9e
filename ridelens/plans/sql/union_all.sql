-- Every delivered row, stacked from the per-quarter extracts.
SELECT * REPLACE (received_at::TIMESTAMP AS received_at) FROM rides
