SELECT table_name,
       lag(_ingest_timestamp) OVER (PARTITION BY table_name ORDER BY _ingest_timestamp) AS gap_start,
       _ingest_timestamp AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_micros,
       if(gap_micros > 49 * 3600000000, 'error', 'warn') AS status
FROM (SELECT DISTINCT table_name, _ingest_timestamp FROM {{contracts/landed_rows}})
QUALIFY gap_micros > 25 * 3600000000
