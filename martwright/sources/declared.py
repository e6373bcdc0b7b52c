"""Batch and streaming readers for the declared sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from martwright.functions import quoted
from martwright.sources.files import Folder
from martwright.sources.schemas import SCHEMAS, ddl
from martwright.sources.tables import MissingTableError, Table

# By default, a file stream ignores files more than a week older than the newest file.
LATE_FILE_OPTIONS = {"maxFileAge": "36500d"}


class Sources:
    """Reader for the source tables under a root path.

    A source is either a `<name>.parquet` file or folder, or a table of that name loaded or
    generated by this library.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path

    def read(self, name: str) -> DataFrame:
        """Read a source with its declared schema, filling missing columns with null."""
        if self._folder.exists(f"{name}.parquet"):
            df = self.spark.read.schema(ddl(SCHEMAS[name])).parquet(self._path(name))
        else:
            df = self._stored(name)
        return conform_to_schema(df, name)

    def has(self, name: str) -> bool:
        return self._folder.exists(f"{name}.parquet") or self._folder.exists(
            f"{name}/versions"
        )

    def as_sql(self, name: str) -> str:
        """Return a query for the source's declared columns that any Spark SQL client can run."""
        columns = ", ".join(
            f"CAST({c} AS {dtype}) AS {c}" for c, dtype in SCHEMAS[name].items()
        )
        return f"SELECT {columns} FROM {self._relation(name)}"

    def read_all(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}

    def as_delivered(self, name: str) -> DataFrame:
        """Read a source with its actual schema, for data contract validation."""
        if self._folder.exists(f"{name}.parquet"):
            return self.spark.read.parquet(self._path(name))
        return self._stored(name)

    def stream(self, name: str, bytes_per_batch: int | None = None) -> DataFrame:
        """Stream the source's existing and new Parquet files with the declared schema."""
        path = self._path(name)
        if self._folder.is_file(f"{name}.parquet"):
            # File streams require a folder or a glob, so match a single file with a glob.
            path = f"{self.root}/{name}[.]parquet"
        return (
            self._stream_reader(bytes_per_batch)
            .schema(ddl(SCHEMAS[name]))
            .parquet(path)
        )

    def _stream_reader(self, bytes_per_batch: int | None) -> DataStreamReader:
        reader = self.spark.readStream.options(**LATE_FILE_OPTIONS)
        return (
            reader.option("maxBytesPerTrigger", bytes_per_batch)
            if bytes_per_batch
            else reader
        )

    def _relation(self, name: str) -> str:
        if self._folder.exists(f"{name}.parquet"):
            return "parquet." + quoted(
                f"{self._folder.qualified_path()}/{name}.parquet"
            )
        return f"({Table(self.spark, f'{self.root}/{name}').as_sql()})"

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _stored(self, name: str) -> DataFrame:
        table = Table(self.spark, f"{self.root}/{name}")
        if not table.exists():
            raise MissingTableError(f"There is no source {name} in {self.root}")
        return table.read()


class CatalogSources(Sources):
    """Reader for source tables in a Spark catalog schema, in any format the catalog supports.

    Table names may omit the layer prefix, so `raw_orders` can resolve to `raw.orders`.
    """

    def __init__(self, spark: SparkSession, schema: str):
        self.spark = spark
        self.root = schema

    def read(self, name: str) -> DataFrame:
        return conform_to_schema(self.as_delivered(name), name)

    def as_delivered(self, name: str) -> DataFrame:
        return self.spark.table(self._relation(name))

    def stream(self, name: str, bytes_per_batch: int | None = None) -> DataFrame:
        return conform_to_schema(
            self._stream_reader(bytes_per_batch).table(self._relation(name)), name
        )

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def _relation(self, name: str) -> str:
        if table := self._find(name):
            return table
        raise MissingTableError(f"There is no source {name} in the schema {self.root}")

    def _find(self, name: str) -> str | None:
        names = name, name.removeprefix("raw_").removeprefix("bronze_")
        candidates = (f"{self.root}.{candidate}" for candidate in names)
        return next(filter(self.spark.catalog.tableExists, candidates), None)


def open_sources(spark: SparkSession, location: str) -> Sources:
    """Open the sources in a folder, or in a catalog schema if `location` is 'catalog:<schema>'."""
    if location.startswith("catalog:"):
        return CatalogSources(spark, location.removeprefix("catalog:"))
    return Sources(spark, location)


def conform_to_schema(df: DataFrame, source: str) -> DataFrame:
    """Cast `df` to a source's declared schema. Values that cannot be cast raise an error."""
    declared_schema = SCHEMAS[source]
    if df.dtypes == list(declared_schema.items()):
        return df
    existing_columns = {name.lower() for name in df.columns}
    return df.selectExpr(
        *[
            f"CAST({c if c in existing_columns else 'NULL'} AS {dtype}) AS {c}"
            for c, dtype in declared_schema.items()
        ]
    )
