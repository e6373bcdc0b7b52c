"""Exactly-once streaming ingestion of CSV files from the drop folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.sources import csv_files
from martwright.sources.schemas import SCHEMAS
from martwright.sources.tables import Namespace
from martwright.streaming.batches import start_stream, create_stream_session


def start_csv_ingest(
    folder: str,
    table: str,
    landing: Namespace,
    *,
    delivery_log: DataFrame | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append the CSV files for a table, such as 'customers', to its all-string landing feed.

    Valid rows go to `bronze_<table>.parquet`, partitioned by `ingest_date`, and records with the
    wrong field count go to `bronze_<table>_rejects.parquet`. Returns one query per output. Both use
    Spark's file sink, so the feed can be read by `Sources` and by downstream streams.

    A file's ingest timestamp is its `landed_at` in `delivery_log` (one row per `file_path`),
    falling back to its modification time in UTC.
    """
    files = csv_files.stream_drops(
        create_stream_session(landing.spark), folder, table, files_per_batch
    )
    records = csv_files.split_records(files)
    columns = list(SCHEMAS[f"raw_{table}"])
    valid_df = csv_files.select_accepted_rows(
        records, columns, "file_path", "landed_at"
    )
    if delivery_log is not None:
        log_df = delivery_log.selectExpr("file_path", "landed_at AS logged_at")
        valid_df = valid_df.join(log_df, "file_path", "left").selectExpr(
            *columns, "file_path", "coalesce(logged_at, landed_at) AS landed_at"
        )
    bronze_df = valid_df.selectExpr(
        *columns,
        "landed_at AS _ingest_timestamp",
        "file_path AS _source_file",
        "md5(file_path) AS _batch_id",
        "string(date(landed_at)) AS ingest_date",
    )
    writers = {
        f"bronze_{table}": bronze_df.writeStream.partitionBy("ingest_date"),
        f"bronze_{table}_rejects": csv_files.rejected_records(records).writeStream,
    }
    streams = []
    for name, writer in writers.items():
        file_writer = writer.format("parquet").option(
            "path", f"{landing.root}/{name}.parquet"
        )
        streams.append(start_stream(file_writer, landing, name, every))
    return streams
