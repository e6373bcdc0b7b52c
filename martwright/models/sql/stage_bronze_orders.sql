SELECT * EXCLUDE (_ingest_timestamp) FROM {{models/typed_orders}}
