"""Parse all-string landing feeds into typed columns and quarantine invalid rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from martwright.contracts.sales import LANDING_TYPE_CHECKS
from martwright.functions.names import Names
from martwright.functions.text import parse_text_sql
from martwright.operators.dedup import latest_per_key
from martwright.sources.schemas import AUDIT


class FeedSplit(NamedTuple):
    """A feed's typed and quarantined rows. Every input row is in exactly one of the two."""

    typed: DataFrame
    quarantined: DataFrame


def split_feed(
    df: DataFrame, feed: str, required_columns: Sequence[str] = ()
) -> FeedSplit:
    """Parse a feed, quarantining rows with malformed values or nulls in `required_columns`.

    Typed rows keep `_ingest_timestamp` as their only audit column. Quarantined rows keep their
    raw strings and source file, with `reason` and `malformed_columns` added.
    """
    return split_validated_feed(validate_feed(df, feed, required_columns))


def validate_feed(
    df: DataFrame, feed: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Add parsed values and any quarantine reason to each row, for `split_validated_feed`."""
    casts = {
        c.column: parse_text_sql(c.column, c.kind) for c in LANDING_TYPE_CHECKS[feed]
    }
    typed_fields = ", ".join(f"{sql} AS {name}" for name, sql in casts.items())
    cast_checks = [
        f"IF({c} IS NOT NULL AND _typed.{c} IS NULL, '{c}', NULL)" for c in casts
    ]
    malformed_sql = f"concat_ws(',', {', '.join(cast_checks)})"
    missing_sql = " ".join(
        f"WHEN {c} IS NULL THEN 'missing_{c}'" for c in required_columns
    )
    # Filters cannot be pushed below a generator, so each value is parsed once, not once per use.
    return df.selectExpr("*", f"stack(1, struct({typed_fields})) AS _typed").selectExpr(
        "*",
        f"{malformed_sql} AS malformed_columns",
        f"CASE WHEN {malformed_sql} != '' THEN 'malformed_value' {missing_sql} END AS reason",
    )


def split_validated_feed(df: DataFrame) -> FeedSplit:
    typed_cols = df.schema["_typed"].dataType.names
    source_cols = df.columns[: df.columns.index("_typed")]
    output_cols = [name for name in source_cols if name not in AUDIT] + [
        "_ingest_timestamp"
    ]
    return FeedSplit(
        df.filter("reason IS NULL").select(
            [f"_typed.{c}" if c in typed_cols else c for c in output_cols]
        ),
        df.filter("reason IS NOT NULL").drop("_typed"),
    )


def get_latest_delivered_records(typed_df: DataFrame, keys: Names) -> DataFrame:
    """Return the latest record per key by `updated_at`, breaking ties by latest ingestion time."""
    return latest_per_key(typed_df, keys, ["updated_at", "_ingest_timestamp"])
