SELECT table_name, _batch_id, min(_source_file) AS source_file,
       count(DISTINCT _ingest_timestamp) AS load_count, min(_ingest_timestamp) AS first_loaded_at,
       max(_ingest_timestamp) AS last_loaded_at, count(*) AS row_count,
       count(*) FILTER (_ingest_timestamp > first_load) AS replayed_rows,
       bool_and(_batch_id = md5(_source_file)) AS id_matches_file
FROM (SELECT *, min(_ingest_timestamp) OVER (PARTITION BY table_name, _batch_id) AS first_load
      FROM {{contracts/landed_rows}})
GROUP BY ALL
