SELECT * EXCLUDE (scd_id, scd_updated_at) FROM {{plans/snap_customers}}
WHERE valid_from <= TIMESTAMP '2025-03-15' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-03-15')
