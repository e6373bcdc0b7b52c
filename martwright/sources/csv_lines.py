"""Assemble CSV records from files of any size, read line by line in parallel.

A line with an odd number of quotes toggles the quote state, opening or closing a multiline record.
Counting toggles per block determines whether each block starts inside a record. Only blocks that
contain parts of multiline records are shuffled and sorted, with a partition count based on size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from martwright.sources.scratch import stored

# Maximum lines per block. A block is a range of consecutive lines within one input split.
BLOCK_LINES = 1 << 14
# Target bytes sorted per task, and the estimated per-line overhead of the other columns.
TASK_BYTES = 32 << 20
ROW_BYTES = 128

_BLOCK_KEYS = ["file_path", "split", "block"]
_IS_NON_EMPTY = r"line NOT IN ('', '\r')"


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into `file_path`, `header` and `record` (null for the header row).

    `lines` must come directly from a text scan, with `file_path`, `line` and the input `split`.
    """
    quote_parity_sql = """(length(line) - length(replace(line, '"'))) % 2 AS turns"""
    lines = stored(
        lines.selectExpr(
            "*", quote_parity_sql, "monotonically_increasing_id() AS number"
        )
    )
    lines = lines.selectExpr("*", f"number DIV {BLOCK_LINES} AS block")
    block_stats = stored(_compute_block_stats(lines))
    lines = lines.join(broadcast(block_stats), _BLOCK_KEYS).selectExpr(
        "* EXCEPT (header_at)", "struct(split, number) <=> header_at AS is_header"
    )
    has_multiline = expr("own > 0 OR earlier % 2 = 1")
    records = lines.filter(~has_multiline).select("file_path", "is_header", "line")
    if shuffle_bytes := block_stats.filter(has_multiline).agg(F.sum("size")).first()[0]:
        records = records.unionByName(
            _join_multiline_records(
                lines.filter(has_multiline), shuffle_bytes // TASK_BYTES + 1
            )
        )
    records = records.filter(_IS_NON_EMPTY).selectExpr(
        "file_path", "is_header", r"regexp_replace(line, r'\r\z', '') AS record"
    )
    headers = stored(
        records.filter("is_header").selectExpr("file_path", "record AS header")
    )
    # Broadcast the headers: a shuffle join would send all of a file's records to one task.
    return records.join(broadcast(headers), "file_path").selectExpr(
        "file_path", "header", "IF(is_header, NULL, record) AS record"
    )


def _compute_block_stats(lines: DataFrame) -> DataFrame:
    """Compute each block's estimated `size` in bytes and its quote toggle counts.

    Toggles are counted in the block (`own`), the file's preceding blocks (`earlier`) and the whole
    file (`total`). `header_at` is the position of the file's first non-empty line.
    """
    file_window = Window.partitionBy("file_path")
    first_non_empty_pos = expr("IF(number IS NULL, NULL, struct(split, number))")
    return (
        lines.groupBy(_BLOCK_KEYS)
        .agg(
            expr(f"sum(octet_length(line) + {ROW_BYTES}L) AS size"),
            expr("sum(turns) AS own"),
            expr(f"min(IF({_IS_NON_EMPTY}, number, NULL)) AS number"),
        )
        .withColumn(
            "earlier",
            F.sum("own").over(file_window.orderBy("split", "block")) - col("own"),
        )
        .withColumns(
            {
                "total": F.sum("own").over(file_window),
                "header_at": F.min(first_non_empty_pos).over(file_window),
            }
        )
        .drop("number")
    )


def _join_multiline_records(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Concatenate the lines of each record, returning `file_path`, `is_header` and `line`."""
    cumulative_toggles = F.sum("turns").over(
        Window.partitionBy(_BLOCK_KEYS).orderBy("number")
    )
    # After an unclosed quote, each line is treated as a separate record.
    is_multiline = "(turned % 2 = 1 OR turns = 1) AND turned DIV 2 < total DIV 2"
    tagged_lines = stored(
        lines.repartition(num_partitions, *_BLOCK_KEYS)
        .withColumn("turned", col("earlier") + cumulative_toggles - col("turns"))
        .selectExpr(
            "file_path",
            "is_header",
            "line",
            "struct(split, number) AS at",
            f"IF({is_multiline}, turned DIV 2, NULL) AS run",
        )
    )
    multiline_records = (
        tagged_lines.filter("run IS NOT NULL")
        .repartition(num_partitions, "file_path", "run")
        .groupBy("file_path", "run")
        .agg(
            expr("bool_or(is_header) AS is_header"),
            expr("sort_array(collect_list(struct(at, line))) AS parts"),
        )
        .selectExpr("file_path", "is_header", r"array_join(parts.line, '\n') AS line")
    )
    return (
        tagged_lines.filter("run IS NULL")
        .drop("at", "run")
        .unionByName(multiline_records)
    )
