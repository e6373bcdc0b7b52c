"""Downsample or upsample the documents of each source to match target mixture weights.

Each document gets a deterministic sampling hash (`ticket`). A source is repeated for as many full
epochs as fit its target, and the remainder comes from documents whose hash is below a threshold.
The threshold is found with successive histograms of size by hash, each refining only the boundary
bucket of the previous one. Documents are therefore never sorted or shuffled, and a skewed source
costs only one histogram per task. No step collects all sources in one place, so high-cardinality
sources such as web hosts are supported.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    md5,
    shiftright,
    shiftrightunsigned,
    struct,
    try_element_at,
    xxhash64,
)

from martwright.functions import quoted
from martwright.llm.frames import (
    pack_passthrough_columns,
    broadcast_or_salted_join,
    split_words,
)
from martwright.sources.scratch import staged, stored

BUCKET_BITS = 12
LEVELS = 3

# Weights keyed by source name, or a sequence of weights cycled over the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("long")


@dataclass(frozen=True)
class Mixer:
    """Resamples documents by `source` to match `weights`, using each at most `max_epochs` times.

    Sources are sorted by code point, and null is a separate source that sorts last. Sources missing
    from a weight mapping get weight 0. Document size is the `size` column if set, otherwise the
    word count of `text`; null counts as 0. The sampling hash is derived from the `identity` columns
    and `seed`, so runs are reproducible and rows with equal identity get the same number of copies.
    """

    weights: Weights
    max_epochs: int = 3
    source: str = "source"
    text: str = "text"
    size: str | None = None
    identity: Sequence[str] = ("doc_id", "text")
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=0) < 0 or not sum(weights) > 0:
            raise ValueError(
                "Source weights must not be negative, and one must be positive"
            )

    def thresholds(
        self, docs: DataFrame, shares: Sequence[float] = (1.0,)
    ) -> DataFrame:
        """Compute a sampling rule per source and budget (a `share` of the total size of `docs`).

        Returns `source`, `share`, `source_size`, `target`, full `epochs` and `threshold`. Targets
        are capped at `max_epochs` times the source size, and the excess is redistributed by weight.
        A source deviates from its target by at most half the size of the documents sharing one
        sampling hash. Budgets are nested: a larger budget includes every document at least as many
        times as a smaller one.
        """
        size = (
            col(quoted(self.size)).cast("long")
            if self.size
            else word_count(quoted(self.text))
        )
        hashed_df = docs.select(*self._draw(), greatest(size, lit(0)).alias("size"))
        with staged(hashed_df) as doc_hashes:
            sources = doc_hashes.groupBy("source", "key").agg(
                F.sum("size").alias("source_size")
            )
            rules = stored(
                self._with_targets(stored(self._with_weights(sources)), shares)
                .withColumn(
                    "epochs", expr("ifnull(floor(try_divide(target, source_size)), 0)")
                )
                .selectExpr(
                    "*", "target - epochs * source_size AS missing", "0L AS prefix"
                )
            )
            for level in reversed(range(LEVELS)):
                rules = stored(
                    _refine_cutoff_prefixes(rules, doc_hashes, level * BUCKET_BITS)
                )
        # Include the boundary hash itself if that brings the total closer to the target.
        threshold = (
            "IF(target > epochs * source_size, prefix + int(2 * missing > boundary), 0)"
        )
        return rules.selectExpr(
            "source",
            "share",
            "source_size",
            "target",
            "epochs",
            f"{threshold} AS threshold",
        )

    def with_copies(self, docs: DataFrame, rules: DataFrame) -> DataFrame:
        """Add `source_size`, `target` and `copies` using the sampling rules for a single budget.

        Existing columns with these names are replaced. Sources without a rule get zero copies.
        """
        added_columns = "source_size", "target"
        hashed_df = docs.select(
            pack_passthrough_columns(docs, *added_columns, "copies"), *self._draw()
        )
        lookup = rules.select(
            _source_key(col("source")), *added_columns, "epochs", "threshold"
        )
        return broadcast_or_salted_join(hashed_df, lookup, ["key"], "left").selectExpr(
            "row.*",
            *added_columns,
            "int(ifnull(epochs + int(ticket < threshold), 0)) AS copies",
        )

    def mix(self, docs: DataFrame, share: float = 1.0) -> DataFrame:
        """Return the resampled `docs` with all their columns, one row per copy."""
        rules = self.thresholds(docs, [share])
        hashed_df = docs.select(pack_passthrough_columns(docs), *self._draw())
        lookup = rules.select(_source_key(col("source")), "epochs", "threshold")
        repeat_expr = (
            "explode(array_repeat(true, int(epochs) + int(ticket < threshold)))"
        )
        return (
            broadcast_or_salted_join(hashed_df, lookup, ["key"])
            .selectExpr("row", repeat_expr)
            .select("row.*")
        )

    def _draw(self) -> tuple[Column, Column, Column]:
        source = col(quoted(self.source)).cast("string")
        identity_hash = xxhash64(lit(self.seed), *map(quoted, self.identity))
        sampling_hash = shiftrightunsigned(identity_hash, 64 - LEVELS * BUCKET_BITS)
        return (
            source.alias("source"),
            _source_key(source),
            sampling_hash.alias("ticket"),
        )

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weight_map = map_from_arrays(
                array(
                    *(_source_key(lit(name).cast("string")) for name in self.weights)
                ),
                lit([float(weight) for weight in self.weights.values()]),
            )
            weight = coalesce(try_element_at(weight_map, "key"), lit(0.0))
            return sources.withColumn("weight", weight)
        weight_array = lit([float(weight) for weight in self.weights])
        weight = weight_array[col("rank") % len(self.weights)]
        return _rank_sources(sources).select(*sources.columns, weight.alias("weight"))

    def _with_targets(self, sources: DataFrame, shares: Sequence[float]) -> DataFrame:
        budgets = (
            struct(
                lit(share).alias("share"),
                lit(self._level(sources, share)).alias("level"),
            )
            for share in sorted(set(map(float, shares)))
        )
        return (
            sources.select("*", inline(array(*budgets)))
            .withColumn("target", least(self._cap(), col("level") * col("weight")))
            .drop("weight", "level")
        )

    def _level(self, sources: DataFrame, share: float) -> float:
        """Find the size per unit weight at which the targets sum to the budget or are all capped.

        Each iteration redistributes the budget left by capped sources and collects at most two rows
        per distinct weight. It halves either the excess or the uncapped weight, so the loop
        converges quickly.
        """
        size_per_weight = 0.0
        while True:
            grouped = sources.groupBy(
                "weight", self._cap() <= size_per_weight * col("weight")
            )
            totals = sorted(grouped.agg(F.count("*"), F.sum("source_size")).collect())
            remaining_budget = sum(
                size * (share - self.max_epochs * capped)
                for _, capped, _, size in totals
            )
            uncapped_weight = sum(
                weight * count for weight, capped, count, _ in totals if not capped
            )
            if (
                not uncapped_weight
                or remaining_budget / uncapped_weight <= size_per_weight
            ):
                return size_per_weight
            size_per_weight = remaining_budget / uncapped_weight

    def _cap(self) -> Column:
        return (col("source_size") * self.max_epochs).cast("double")


def _rank_sources(sources: DataFrame) -> DataFrame:
    """Add a zero-based `rank` by writing sorted files and windowing only over their row counts."""
    indexed_df = stored(sources.orderBy(asc_nulls_last("source"))).selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index"
    )
    cumulative_count = F.sum("count").over(Window.orderBy(asc_nulls_last("first")))
    file_offsets = (
        indexed_df.groupBy("file")
        .agg(F.min("source").alias("first"), F.count("*").alias("count"))
        .select("file", (cumulative_count - col("count")).alias("earlier"))
    )
    return indexed_df.join(file_offsets, "file").withColumn(
        "rank", col("earlier") + col("row_index")
    )


def _source_key(source: Column) -> Column:
    """Build a non-null join key whose width does not depend on the length of the source name."""
    return coalesce(md5(source), lit("")).alias("key")


def _refine_cutoff_prefixes(
    rules: DataFrame, doc_hashes: DataFrame, lower_bits: int
) -> DataFrame:
    """Extend each rule's hash `prefix` to the bucket where cumulative size passes `missing`."""
    bucket = shiftright("ticket", lower_bits)
    bucketed_df = doc_hashes.select(
        "key",
        shiftright(bucket, BUCKET_BITS).alias("prefix"),
        bucket.alias("bucket"),
        "size",
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("key", "prefix").orderBy("bucket")
    )
    histogram = (
        broadcast_or_salted_join(
            bucketed_df, rules.select("key", "prefix"), ["key", "prefix"], "left_semi"
        )
        .groupBy("key", "prefix", "bucket")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", cumulative_size - col("size"))
        .withColumnsRenamed({"key": "cell_key", "prefix": "cell_prefix"})
    )
    is_boundary = "missing >= before AND missing < before + size"
    return (
        rules.join(
            histogram,
            expr(f"key = cell_key AND prefix = cell_prefix AND {is_boundary}"),
            "left",
        )
        .withColumns(
            {
                "prefix": expr("ifnull(bucket, 0)"),
                "missing": expr("missing - ifnull(before, 0)"),
                "boundary": expr("ifnull(size, 0)"),
            }
        )
        .drop(*histogram.columns)
    )
