"""Read drop folders of CSV files with inconsistent headers.

Spark's CSV source applies one header to all files by position, so it silently swaps values in a
file with reordered columns. This module reads each file as one row, parses it with built-in
expressions and aligns it by its own header. Any number of header variants therefore needs a single
scan, in batch or streaming. In batch, large files are instead read line by line in parallel.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract, stack, when

from martwright.functions import lower_case, quoted, text_literal
from martwright.session import create_small_df
from martwright.sources.csv_lines import assemble_records
from martwright.sources.declared import LATE_FILE_OPTIONS
from martwright.sources.files import Folder

# Files for table T are named T/T_*.csv.
DROP_TABLES = ("orders", "customers", "order_items", "products")

# RFC 4180 records and fields. Possessive quantifiers keep matching linear in the input length.
RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n)|")++'
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
BOM = "\N{BYTE ORDER MARK}"
TEXT_WITHOUT_BOM = (
    f"IF(startswith(csv_text, '{BOM}'), substring(csv_text, 2), csv_text)"
)

# Files up to this size are parsed whole, which avoids a shuffle.
SMALL_FILE_BYTES = 8 << 20


class CsvDrops(NamedTuple):
    """A table's file count (including empty files) and its records in `split_records` format."""

    file_count: int
    records: DataFrame


def read_drops(
    spark: SparkSession,
    folder: str,
    table: str,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> CsvDrops:
    """Read a table's CSV files of any size from `folder`, reusing the scan's file listing."""
    drop_folder = require_folder(spark, folder)
    if not drop_folder.exists(table):
        return CsvDrops(
            0,
            split_records(
                create_small_df(spark, [], "file_path string, csv_text string")
            ),
        )
    files = spark.read.load(
        f"{drop_folder.path}/{table}", "binaryFile", pathGlobFilter=f"{table}_*.csv"
    )
    is_small = col("length") <= small_file_bytes
    small_files = files.filter(is_small).selectExpr(
        _file_path_sql(table), "string(content) AS csv_text"
    )
    records = split_records(small_files)
    if large_files := files.filter(~is_small).select("_metadata.file_path").collect():
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for (path,) in large_files
        ]
        lines = spark.read.text(paths, lineSep="\n").selectExpr(
            _file_path_sql(table),
            "_metadata.file_block_start AS split",
            "value AS line",
        )
        records = records.unionByName(
            _with_fields(_parse_header(assemble_records(lines)))
        )
    return CsvDrops(len(files._jdf.inputFiles()), records)


def stream_drops(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new small CSV files as `file_path`, `landed_at` and `csv_text`."""
    drop_folder = require_folder(spark, folder)
    reader = spark.readStream.options(**LATE_FILE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.text(
        f"{drop_folder.path}/{table}", wholetext=True, pathGlobFilter=f"{table}_*.csv"
    )
    mtime_interval = (
        "unix_millis(_metadata.file_modification_time) * INTERVAL 1 MILLISECOND"
    )
    return files.selectExpr(
        _file_path_sql(table),
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {mtime_interval} AS landed_at",
        "value AS csv_text",
    )


def require_folder(spark: SparkSession, folder: str) -> Folder:
    drop_folder = Folder(spark, folder)
    if not drop_folder.exists():
        raise FileNotFoundError(f"The drop folder {folder} does not exist")
    return drop_folder


def _file_path_sql(table: str) -> str:
    return f"concat('{table}/', url_decode(replace(_metadata.file_name, '+', '%2B'))) AS file_path"


def with_table_name(files: DataFrame) -> DataFrame:
    """Add `table_name` from the file path and filter out files that match no table's pattern."""
    pattern = rf"\A({'|'.join(DROP_TABLES)})/\1_[^/]*\.csv\z"
    return files.withColumn(
        "table_name", regexp_extract("file_path", pattern, 1)
    ).filter("table_name != ''")


def _split_fields(record_col: str) -> Column:
    """Split a record into unquoted fields, with a fast path for the common case of no quotes."""
    is_quoted = """length(f) > 1 AND startswith(f, '"') AND endswith(f, '"')"""
    unquote_sql = f"""f -> IF({is_quoted}, replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    raw_fields = f"regexp_extract_all(concat({record_col}, ','), r'{FIELD_PATTERN}', 1)"
    return expr(
        f"""IF(contains({record_col}, '"'), transform({raw_fields}, {unquote_sql}), split({record_col}, ','))"""
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add `header`, the lowercased names in each file's first record (empty for an empty file)."""
    first_record = expr(f"regexp_extract({TEXT_WITHOUT_BOM}, r'{RECORD_PATTERN}', 0)")
    return _parse_header(files.withColumn("header", first_record))


def _parse_header(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("header", lower_case("header"))
        .withColumn("header", when(expr("header != ''"), _split_fields("header")))
        .withColumn("header", expr("coalesce(header, array())"))
    )


def split_records(files: DataFrame) -> DataFrame:
    """Return one row per data record, with `header`, `record`, `fields` and `is_accepted`.

    A record is accepted if it has as many fields as its header. Empty lines are skipped. A file
    with no data records yields one row, with `header` set and the other added columns null.
    """
    records_sql = f"regexp_extract_all({TEXT_WITHOUT_BOM}, r'{RECORD_PATTERN}', 0)"
    record = expr(f"explode_outer(filter({records_sql}, (r, n) -> n > 0))")
    return _with_fields(
        with_header(files).withColumn("record", record).drop("csv_text")
    )


def _with_fields(records: DataFrame) -> DataFrame:
    # `stack` blocks predicate pushdown, which would evaluate the split more than once.
    parsed_df = records.withColumn("fields", stack(lit(1), _split_fields("record")))
    return parsed_df.withColumn(
        "is_accepted", expr("array_size(fields) = array_size(header)")
    )


def select_accepted_rows(
    records: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return accepted records as string columns. Empty fields and missing columns become null."""
    field_template = (
        "nullif(get(fields, int(array_position(header, {})) - 1), '') AS {}"
    )
    return records.filter("is_accepted").selectExpr(
        *passthrough_cols,
        *[field_template.format(text_literal(name), quoted(name)) for name in columns],
    )


def read_aligned(
    spark: SparkSession, folder: str, table: str, columns: Sequence[str]
) -> DataFrame:
    """Read a table's accepted CSV records as `file_path` and the given string columns."""
    return select_accepted_rows(
        read_drops(spark, folder, table).records, columns, "file_path"
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return records with too few or too many fields, along with their source file."""
    return records.filter("NOT is_accepted").selectExpr(
        "file_path",
        "record",
        "size(fields) AS field_count",
        "size(header) AS expected_fields",
    )


def detect_schema_drift(
    files: DataFrame, declared_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report each file's 'missing' and 'unexpected' columns relative to the declared schema."""
    expected_columns = coalesce(
        *[
            when(col("table_name") == t, lit(list(names)))
            for t, names in declared_columns.items()
        ]
    )
    return (
        with_header(with_table_name(files))
        .withColumn("declared", expected_columns)
        .selectExpr(
            "file_path",
            "table_name",
            """explode(map('missing', array_except(declared, header),
                           'unexpected', array_except(header, declared))) AS (drift, names)""",
        )
        .selectExpr("file_path", "table_name", "explode(names) AS column_name", "drift")
    )
