"""Write a corpus as Parquet shards and reshard it with minimal data movement.

A row's size is the UTF-8 byte length of its text plus 1, so null and empty texts count too. Rows
move in blocks keyed by text hash, which co-locates identical texts. Spark computes shard and block
sizes and rewrites the files. Only the plan is built on the driver, and its size depends on the
number of shards, never on the number of rows.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.types import StructType

from martwright.functions import quoted
from martwright.llm.flow import FlowNetwork
from martwright.llm.frames import (
    pack_passthrough_columns,
    broadcast_or_salted_join,
    with_group_position,
)
from martwright.session import create_small_df
from martwright.sources.files import Folder

BLOCKS_PER_SHARD = 512
# Split a group of identical texts if it would overshoot a transfer by more than this many blocks.
TOLERANCE_BLOCKS = 4
MANIFEST_FILE = "_shards.json"

# Source shard -> destination shard -> bytes. A shard's entry for itself is the bytes it retains.
Transfers = dict[int, Counter[int]]


def row_size(text: Column | str) -> Column:
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


@dataclass(frozen=True)
class Shards:
    """A layout listing each shard's Parquet files. Files are immutable, so old layouts stay valid."""

    spark: SparkSession
    schema: StructType
    files: list[list[str]]
    text: str = "text"

    @classmethod
    def write(
        cls, docs: DataFrame, num_shards: int, output_path: str, text: str = "text"
    ) -> "Shards":
        """Write all rows to a new directory, hash-partitioned by text. Use `reshard` to fix skew.

        Duplicate rows and nulls are preserved. Columns named `shard` or `slot` are dropped.
        """
        docs = docs.drop("shard", "slot")
        sharded_df = docs.withColumn(
            "shard", pmod(xxhash64(quoted(text)), lit(num_shards))
        )
        empty_layout = cls(
            docs.sparkSession, docs.schema, [[] for _ in range(num_shards)], text
        )
        return empty_layout._with_rows(
            sharded_df.hint("rebalance", "shard"), output_path
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Shards":
        """Load a layout from the manifest that `write` or `reshard` saved under `path`."""
        manifest = json.loads(Folder(spark, path).read_text(MANIFEST_FILE))
        return cls(
            spark,
            StructType.fromJson(manifest["schema"]),
            manifest["files"],
            manifest["text"],
        )

    def read(self) -> DataFrame:
        """Read all rows with their `shard` and `slot`, a consecutive 0-based index per shard."""
        indexed_df = with_group_position(self._located, "shard")
        return indexed_df.select("row.*", "shard", col("position").alias("slot"))

    def sizes(self) -> list[int]:
        size_by_shard = dict(self._located.groupBy("shard").sum("size").collect())
        return [size_by_shard.get(shard, 0) for shard in range(len(self.files))]

    def reshard(
        self,
        weights: int | Sequence[float],
        output_path: str,
        get_zone: Callable[[int], Hashable] = lambda shard: None,
    ) -> "Shards":
        """Reshard in proportion to `weights`, or into that many equal shards if it is an integer.

        Only shards with outgoing rows are rewritten, to the new directory `output_path` and without
        a shuffle. The others keep their files and gain new ones. Each transfer is accurate to about
        one block or row, and a group of identical texts is split only if it would not fit whole.
        """
        sizes = self.sizes()
        capacities = _compute_shard_capacities(
            sum(sizes), [1] * weights if isinstance(weights, int) else weights
        )
        transfers = plan_transfers(sizes, capacities, get_zone)
        source_shards = {
            shard for shard, routes in transfers.items() if routes.keys() != {shard}
        }
        block_bytes = max(sum(sizes) // (len(capacities) * BLOCKS_PER_SHARD), 1)
        block_counts = [
            (shard, math.ceil(sizes[shard] / block_bytes)) for shard in source_shards
        ]
        source_df = self._joined(
            self._only(source_shards, len(sizes))._located,
            block_counts,
            "shard int, blocks long",
        ).withColumn("block", pmod("text_hash", "blocks"))
        assigned_df = self._with_destinations(source_df, transfers, block_bytes)
        resharded_df = assigned_df.select(
            "row.*", coalesce("destination", "shard").alias("shard")
        )
        retained_layout = self._only(
            set(range(len(sizes))) - source_shards, len(capacities)
        )
        return retained_layout._with_rows(resharded_df, output_path)

    def _with_destinations(
        self, df: DataFrame, transfers: Transfers, block_bytes: int
    ) -> DataFrame:
        """Add a `destination` for rows that move, salting groups too large for any transfer."""
        checked_blocks, salt_counts = set(), []
        while True:
            salted_df = self._joined(
                df, salt_counts, "shard int, text_hash long, pieces long"
            )
            salt = coalesce(pmod(xxhash64("row", "row_index"), "pieces"), lit(0))
            salted_df = salted_df.withColumn("piece", salt)
            block_stats_df = salted_df.groupBy("shard", "block", "piece").agg(
                F.sum("size"), count("*")
            )
            moves, oversized_blocks = _assign_blocks_to_transfers(
                transfers, block_stats_df.collect(), block_bytes
            )
            if oversized_blocks <= checked_blocks:
                schema = "shard int, block long, piece long, destination int"
                return self._joined(salted_df, moves, schema)
            checked_blocks |= oversized_blocks
            oversized_df = create_small_df(
                self.spark, checked_blocks, "shard int, block long"
            )
            salt_counts = (
                broadcast_or_salted_join(
                    df, oversized_df, oversized_df.columns, "left_semi"
                )
                .groupBy("shard", "text_hash")
                .agg(ceil(F.sum("size") / block_bytes).alias("pieces"))
                .filter(col("pieces") > TOLERANCE_BLOCKS)
                .collect()
            )

    def _only(self, shards: set[int], num_shards: int) -> "Shards":
        files = [
            self.files[shard] if shard in shards else [] for shard in range(num_shards)
        ]
        return Shards(self.spark, self.schema, files, self.text)

    @cached_property
    def _located(self) -> DataFrame:
        """Each `row` struct with its `file`, `row_index`, `size`, `text_hash` and `shard`."""
        file_shards = [
            (file, shard) for shard, files in enumerate(self.files) for file in files
        ]
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file, _ in file_shards
        ]
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        df = reader.parquet(*escaped_paths)
        with_metadata_df = df.select(
            pack_passthrough_columns(df),
            regexp_replace("_metadata.file_path", ":///", ":/").alias("file"),
            "_metadata.row_index",
            row_size(quoted(self.text)).alias("size"),
            xxhash64(lit("block"), quoted(self.text)).alias("text_hash"),
        )
        return self._joined(with_metadata_df, file_shards, "file string, shard int")

    def _joined(
        self, df: DataFrame, lookup_rows: Sequence[tuple], schema: str
    ) -> DataFrame:
        """Left join a small lookup table, using all but its last column as the join keys."""
        lookup_df = create_small_df(self.spark, lookup_rows, schema)
        return broadcast_or_salted_join(df, lookup_df, lookup_df.columns[:-1], "left")

    def _with_rows(self, df: DataFrame, output_path: str) -> "Shards":
        """Write additional rows, then commit the new layout by publishing its manifest."""
        df.write.partitionBy("shard").parquet(output_path, compression="zstd")
        files = [list(shard_files) for shard_files in self.files]
        for file in sorted(
            self.spark.read.schema(self.schema).parquet(output_path).inputFiles()
        ):
            shard = int(file.split("/")[-2].removeprefix("shard="))
            files[shard].append(file.replace(":///", ":/"))
        manifest = {
            "schema": self.schema.jsonValue(),
            "files": files,
            "text": self.text,
        }
        Folder(self.spark, output_path).publish_text(
            MANIFEST_FILE, json.dumps(manifest)
        )
        return Shards(self.spark, self.schema, files, self.text)


def _compute_shard_capacities(total_bytes: int, weights: Sequence[float]) -> list[int]:
    if min(weights, default=0) < 0 or not sum(weights):
        raise ValueError("Shard weights must not be negative, and one must be positive")
    cum_weights = list(accumulate(map(Fraction, weights), initial=0))
    return [
        end - start
        for start, end in pairwise(
            total_bytes * w // cum_weights[-1] for w in cum_weights
        )
    ]


def plan_transfers(
    sizes: Sequence[int],
    capacities: Sequence[int],
    get_zone: Callable[[int], Hashable] = lambda shard: None,
) -> Transfers:
    """Plan byte transfers from old shards to new capacities as a minimum-cost flow problem.

    Minimizes bytes moved between shards first, then bytes moved between zones. Transfers pass
    through one hub node per zone, so the network does not need an edge for every pair of shards.
    """
    if (total := sum(sizes)) > sum(capacities):
        raise ValueError(
            f"{total} bytes do not fit into a capacity of {sum(capacities)}"
        )
    network = FlowNetwork()
    local_edges, out_edges, in_edges = {}, {}, {}
    for shard, size in enumerate(sizes):
        network.connect("source", ("old", shard), size)
        local_edges[shard] = network.connect(("old", shard), ("new", shard), size)
        out_edges[shard] = network.connect(
            ("old", shard), ("zone", get_zone(shard)), size, cost=1
        )
    for shard, capacity in enumerate(capacities):
        in_edges[shard] = network.connect(
            ("zone", get_zone(shard)), ("new", shard), capacity
        )
        network.connect(("new", shard), "sink", capacity)
    for zone in dict.fromkeys(map(get_zone, out_edges | in_edges)):
        network.connect(("zone", zone), "backbone", total, cost=1)
        network.connect("backbone", ("zone", zone), total)
    network.send("source", "sink")

    transfers = {
        shard: +Counter({shard: edge.flow}) for shard, edge in local_edges.items()
    }
    surplus, deficit = (
        {s: edge.flow for s, edge in edges.items()} for edges in (out_edges, in_edges)
    )
    for get_hub in (get_zone, lambda shard: "backbone"):
        receivers_by_hub = defaultdict(list)
        for shard in filter(deficit.get, reversed(deficit)):
            receivers_by_hub[get_hub(shard)].append(shard)
        for sender in surplus:
            receivers = receivers_by_hub[get_hub(sender)]
            while surplus[sender] and receivers:
                num_bytes = min(surplus[sender], deficit[receivers[-1]])
                transfers[sender][receivers[-1]] += num_bytes
                surplus[sender] -= num_bytes
                deficit[receivers[-1]] -= num_bytes
                if not deficit[receivers[-1]]:
                    receivers.pop()
    return {shard: routes for shard, routes in transfers.items() if routes}


def _assign_blocks_to_transfers(
    transfers: Mapping[int, Counter[int]],
    block_stats: Sequence[tuple],
    block_bytes: int,
) -> tuple[list[tuple], set[tuple]]:
    """Assign blocks, largest first, to their shard's transfer with the most remaining capacity.

    Returns the blocks to move with their destinations, and the multi-row blocks too large to fit.
    """
    remaining_bytes = {shard: Counter(routes) for shard, routes in transfers.items()}
    moves, oversized_blocks = [], set()
    for shard, block, salt, size, row_count in sorted(
        block_stats, key=lambda b: (-b[3], b)
    ):
        [(destination, capacity)] = remaining_bytes[shard].most_common(1)
        if row_count > 1 and size - capacity > TOLERANCE_BLOCKS * block_bytes:
            oversized_blocks.add((shard, block))
        remaining_bytes[shard][destination] -= size
        if destination != shard:
            moves.append((shard, block, salt, destination))
    return moves, oversized_blocks
