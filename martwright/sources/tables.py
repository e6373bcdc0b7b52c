"""Versioned Parquet tables with atomic commits and snapshot reads.

Overwriting plain Parquet is not atomic: a job that fails midway leaves a corrupt table. Instead,
each write goes to its own directory and is committed by a small manifest that lists the
directories in the table::

    fact_orders/data/_write=<id>/order_month=2025-01-01/part-....parquet
    fact_orders/versions/0000000007.json

Readers use the latest version and never see a partial write. A table supports one writer at a
time, and writes never delete files. Upserts to a keyed table are stored as separate change files
and merged on read until `compact` merges them into the base files.
"""

import json
import threading
from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructType

from martwright.functions import quoted, text_literal
from martwright.sources.changes import (
    CHANGE_NUMBER,
    latest_changes_sql,
    apply_changes_sql,
)
from martwright.sources.files import Folder
from martwright.sources.scratch import new_scratch_path

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Change directories are compacted into one at this limit, so streams do not accumulate them.
MAX_CHANGE_FOLDERS = 16

# Jobs that share a session also share its temp view names.
_PUBLISH_LOCK = threading.Lock()


class MissingTableError(LookupError):
    """Raised when a required table has not been written yet."""


class Mark(NamedTuple):
    """A writer's high-water mark, committed with the data to make writes idempotent."""

    writer: str
    position: int

    @classmethod
    def of_run(cls, run_at: datetime, writer: str = "run") -> "Mark":
        return cls(writer, (run_at - datetime(1970, 1, 1)) // timedelta(microseconds=1))


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    has_mixed_columns: bool = False
    keys: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)


def _parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.rpartition("=")[2])
    return None if value == NULL_PARTITION or "/" not in folder else value


class Table:
    """A versioned Parquet table. Partition values are strings, or None for the null partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._seen = _Version()

    def exists(self) -> bool:
        return self._latest().number > 0

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._latest().number

    @property
    def partition_by(self) -> str | None:
        return self._latest().partition_by

    def has(self, mark: Mark | None) -> bool:
        """Return whether this write, or a later one from the same writer, has been committed."""
        last_position = None if mark is None else self._latest().marks.get(mark.writer)
        return last_position is not None and last_position >= mark.position

    def read(self, partitions: Iterable[str | None] | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version = self._latest()
        if version.number == 0:
            raise MissingTableError(f"No table has been written at {self.path}")
        schema, folders = StructType.fromJson(version.schema), version.folders
        if filter_col := (partitions is not None and version.partition_by):
            partitions = set(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        df = self._scan(folders, schema)
        if not version.changes:
            return df
        query = apply_changes_sql("{rows}", "{changes}", version.keys, schema.names)
        df = self.spark.sql(query, rows=df, changes=self._changes(version))
        if filter_col:
            value = df[quoted(filter_col)].cast("string")
            is_requested = value.isin(partitions - {None})
            df = df.filter(
                is_requested | value.isNull() if None in partitions else is_requested
            )
        return df

    def read_unmerged(self) -> DataFrame:
        """Read all base and change rows, even superseded ones. Base rows have change number 0."""
        version = self._latest()
        if not version.changes:
            return self.read().selectExpr("*", f"0L AS {CHANGE_NUMBER}")
        base_df = self._scan(version.folders, StructType.fromJson(version.schema))
        return base_df.selectExpr("*", f"0L AS {CHANGE_NUMBER}").union(
            self._changes(version)
        )

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        mark: Mark | None = None,
    ) -> None:
        """Create or overwrite the table."""
        self._write(df, self._latest(), [], partition_by, mark)

    def append(
        self,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        mark: Mark | None = None,
    ) -> None:
        """Append rows. `partition_by` is ignored if the table already exists."""
        self._fold_changes()
        base = self._latest()
        partition_col = base.partition_by if base.number else partition_by
        self._write(df, base, base.folders, partition_col, mark)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[str | None],
        *,
        mark: Mark | None = None,
    ) -> None:
        """Drop the given partitions and append `df`, whose rows may belong to any partition."""
        self._fold_changes()
        base, dropped = self._latest(), set(partitions)
        retained_folders = [
            f for f in base.folders if _parse_partition_value(f) not in dropped
        ]
        self._write(df, base, retained_folders, base.partition_by, mark)

    def add_changes(
        self, df: DataFrame, keys: list[str], *, mark: Mark | None = None
    ) -> None:
        """Upsert `df` on `keys` by writing change files, without scanning the base files."""
        if self.has(mark):
            return
        if self._latest().keys != keys:
            self._fold_changes()
        base = self._latest()
        df = df.select([quoted(column["name"]) for column in base.schema["fields"]])
        self._require_stored_columns(df.schema.toNullable(), base)
        df = df.selectExpr("*", f"{base.number}L AS {CHANGE_NUMBER}")
        prior_changes = base.changes
        if len(prior_changes) >= MAX_CHANGE_FOLDERS:
            union_df = self._changes(base).union(df)
            df = self.spark.sql(latest_changes_sql("{rows}", keys), rows=union_df)
            prior_changes = []
        write_dir = f"_write={uuid4().hex}"
        df.write.parquet(f"{self.path}/data/{write_dir}")
        self._commit(
            replace(base, keys=keys, changes=[*prior_changes, write_dir]), mark
        )

    def compact(self) -> None:
        """Merge pending changes and rewrite partitions that are fragmented across writes."""
        self._fold_changes()
        write_counts = Counter(map(_parse_partition_value, self._latest().folders))
        if fragmented := [
            partition for partition, count in write_counts.items() if count > 1
        ]:
            self.replace_partitions(self.read(fragmented).hint("rebalance"), fragmented)

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct values of this table's partition column in `df`."""
        if self.partition_by is None:
            return [None]
        values_df = df.selectExpr(
            f"CAST({quoted(self.partition_by)} AS STRING)"
        ).distinct()
        return [value for (value,) in values_df.collect()]

    def unused_folders(self) -> list[str]:
        """Return the paths of unreferenced write directories, for a retention job to clean up."""
        version = self._latest()
        referenced = {
            folder.partition("/")[0] for folder in version.folders + version.changes
        }
        return [
            f"{self.path}/data/{d}"
            for d in self._folder.names("data")
            if d not in referenced
        ]

    def as_sql(self) -> str:
        """Return a query for the current snapshot that any Spark SQL client can run."""
        version = self._latest()
        if not version.changes:
            return self._folders_sql(version)
        path_glob = (
            f"{self._folder.qualified_path()}/data/{{{','.join(version.changes)}}}"
        )
        changes = f"(SELECT * FROM parquet.{quoted(path_glob)} WITH (recursiveFileLookup = true))"
        columns = StructType.fromJson(version.schema).names
        return apply_changes_sql(
            f"({self._folders_sql(version)})", changes, version.keys, columns
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = reader.parquet(*[f"{self.path}/data/{folder}" for folder in folders])
        return df.selectExpr(*map(quoted, schema.names))

    def _changes(self, version: _Version) -> DataFrame:
        schema = StructType.fromJson(version.schema).add(CHANGE_NUMBER, LongType())
        return self._scan(version.changes, schema)

    def _fold_changes(self) -> None:
        """Merge pending changes by rewriting the old and new partitions of each changed row."""
        if (base := self._latest()).changes:
            changes = self._changes(base).drop(CHANGE_NUMBER)
            matched = self._scan(base.folders, changes.schema).join(
                changes, base.keys, "left_semi"
            )
            affected = self.partitions_of(matched.unionByName(changes))
            retained_folders = [
                f for f in base.folders if _parse_partition_value(f) not in affected
            ]
            self._write(
                self.read(affected), base, retained_folders, base.partition_by, None
            )

    def _folders_sql(self, version: _Version) -> str:
        data_dir = f"{self._folder.qualified_path()}/data"
        types = {
            quoted(column.name): column.dataType.simpleString()
            for column in StructType.fromJson(version.schema)
        }
        if not version.folders:
            nulls = ", ".join(
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()
            )
            return f"SELECT {nulls} WHERE false"
        columns = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in types.items()
        )
        dirs = {folder.partition("/")[0] for folder in version.folders}
        is_full_write = len(dirs) == 1 and version.folders == self._parts(
            *dirs, version.partition_by
        )
        glob = dirs.pop() if is_full_write else "{" + ",".join(version.folders) + "}"
        options = f"basePath = {text_literal(data_dir)}, mergeSchema = {version.has_mixed_columns}"
        return f"SELECT {columns} FROM parquet.{quoted(f'{data_dir}/{glob}')} WITH ({options})"

    def _write(
        self,
        df: DataFrame,
        base: _Version,
        retained_folders: list[str],
        partition_by: str | None,
        mark: Mark | None,
    ) -> None:
        if self.has(mark):
            return
        schema = df.schema.toNullable()
        if retained_folders:
            self._require_stored_columns(schema, base)
        write_dir = f"_write={uuid4().hex}"
        if partition_by and schema[partition_by].dataType != BooleanType():
            # Rebalance to stop every task writing a small file to every partition, and to split
            # skewed partitions across tasks. Two boolean partitions are not worth the shuffle.
            df = df.hint("rebalance", partition_by)
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(f"{self.path}/data/{write_dir}")

        folders = retained_folders + self._parts(write_dir, partition_by)
        has_mixed_columns = bool(retained_folders) and (
            base.has_mixed_columns or len(schema) != len(base.schema["fields"])
        )
        layout = schema.jsonValue(), partition_by, folders
        self._commit(
            _Version(base.number, *layout, base.marks, has_mixed_columns), mark
        )

    def _commit(self, pending: _Version, mark: Mark | None) -> None:
        """Commit `pending` as the next version. It must carry its base's number and marks."""
        marks = {**pending.marks, mark.writer: mark.position} if mark else pending.marks
        version = replace(pending, number=pending.number + 1, marks=marks)
        self._folder.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self._seen = version

    def _require_stored_columns(self, schema: StructType, base: _Version) -> None:
        """Validate schema evolution: columns may be added, but not dropped or changed in type."""
        new_types = {column.name: column.dataType for column in schema}
        table_schema = StructType.fromJson(base.schema)
        incompatible = [
            col.name for col in table_schema if new_types.get(col.name) != col.dataType
        ]
        if incompatible:
            raise ValueError(
                f"Rows for {self.path} lack or retype the stored columns {incompatible}"
            )

    def _parts(self, write_dir: str, partition_by: str | None) -> list[str]:
        if not partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{d}"
            for d in self._folder.names(f"data/{write_dir}")
            if "=" in d
        ]

    def _latest(self) -> _Version:
        cached_number = self._seen.number
        if cached_number == 0 or self._folder.exists(
            self._version_file(cached_number + 1)
        ):
            if files := [
                name
                for name in self._folder.names("versions")
                if name.endswith(".json")
            ]:
                self._seen = self._load(int(files[-1].removesuffix(".json")))
        return self._seen

    def _load(self, number: int) -> _Version:
        return _Version(
            **json.loads(self._folder.read_text(self._version_file(number)))
        )

    @staticmethod
    def _version_file(number: int) -> str:
        return f"versions/{number:010d}.json"


class Namespace:
    """A directory of tables, optionally exposed to SQL users as a Spark catalog schema."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, *, in_catalog: bool = False
    ) -> "Namespace":
        """Return a new, empty namespace in the cluster's shared scratch directory."""
        schema = f"{label}_{uuid4().hex[:12]}" if in_catalog else None
        return cls(spark, new_scratch_path(spark, label), schema)

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(self.spark, f"{self.root}/{name}")
        return self._tables[name]

    def existing(self, name: str) -> Table:
        """Return the named table, or raise `MissingTableError` if it does not exist."""
        if not self[name].exists():
            raise MissingTableError(
                f"Build {name} first: it does not exist in {self.root}"
            )
        return self[name]

    def table_names(self) -> list[str]:
        return [name for name in self._folder.names() if self[name].exists()]

    def create(self) -> None:
        """Create the directory and the catalog schema if they do not exist."""
        self._folder.create()
        if self.schema:
            location = text_literal(self._folder.qualified_path())
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {location}"
            )

    def publish(self, *names: str) -> None:
        """Point catalog views at the current snapshots of the named tables (default: all)."""
        if not self.schema:
            return
        self.create()
        for name in names or self.table_names():
            view = f"{self.schema}.{quoted(name)}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {self[name].as_sql()}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a session-scoped temp view and return the view as a DataFrame."""
    with _PUBLISH_LOCK:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
