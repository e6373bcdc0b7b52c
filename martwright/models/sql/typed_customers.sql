SELECT b.* EXCLUDE (_source_file, _batch_id, ingest_date)
           REPLACE (c.value AS created_at, u.value AS updated_at)
FROM bronze_customers b
LEFT JOIN {{models/landed_times}} c ON c.text = b.created_at
LEFT JOIN {{models/landed_times}} u ON u.text = b.updated_at
WHERE (b.created_at IS NULL) = (c.value IS NULL) AND (b.updated_at IS NULL) = (u.value IS NULL)
