"""Load and export seeds: small lookup tables maintained manually as CSV files."""

import csv
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from martwright.session import create_small_df
from martwright.sources.declared import Sources, conform_to_schema
from martwright.sources.schemas import TEXT, ddl
from martwright.sources.tables import MissingTableError, Table

# RFC 4180, preserving whitespace. An empty field is null; a quoted empty field is an empty string.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads any field equal to `nullValue` as null, so use a string that never occurs in a seed.
NULL_SENTINEL = chr(0xFFFF) * 2


def load_seed(table: Table, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Overwrite `table` from a CSV file. Fail if the header or a value does not match `schema`."""
    df = table.spark.read.csv(
        path,
        ddl(schema),
        multiLine=True,
        nullValue=NULL_SENTINEL,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )
    table.replace(df)
    return table.read()


def read_bundled_status_codes(spark: SparkSession) -> DataFrame:
    """Read the bundled five-row status lookup on the driver, since executors cannot access it."""
    seed_file = resources.files(__package__) / "seed_files" / "order_status_codes.csv"
    header, *records = csv.reader(seed_file.read_text(encoding="utf-8").splitlines())
    raw_df = create_small_df(spark, records, ddl(dict.fromkeys(header, TEXT)))
    return conform_to_schema(raw_df.coalesce(1), "order_status_codes")


def read_status_codes(sources: Sources) -> DataFrame:
    """Read the status lookup from `sources`, falling back to the bundled one if it is missing."""
    try:
        return sources.read("order_status_codes")
    except MissingTableError:
        return read_bundled_status_codes(sources.spark)


def export_seed(df: DataFrame, folder: str) -> None:
    """Export a lookup table as CSV to a new folder, for editing and reloading with `load_seed`."""
    df.write.csv(folder, **CSV_OPTIONS)
