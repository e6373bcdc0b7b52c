"""Near-duplicate detection: LSH banding generates candidates, and exact shingle sets verify them.

No step enumerates all pairs in a bucket, and no task holds more than one tile of texts:

1. Sketch every text in one scan. Link texts with identical shingle sets and keep a single
   representative for the remaining steps.
2. Pick the most central member of each LSH bucket as its leader, and merge buckets with the same
   leader into a candidate group. Near duplicates share many buckets but few groups, so a text is
   shuffled once or twice rather than once per band.
3. Verify each candidate group exactly in one task, emitting one edge per member. Split oversized
   groups into blocks and compare each block with the leader.
4. Handle the remaining cross-block pairs of oversized groups. Two texts can only be similar if
   they share one of their rarest shingles (prefix filtering; Xiao et al., WWW 2008). These form
   new buckets, in which shared boilerplate no longer causes collisions. Groups that are still too
   large are compared block by block, skipping pairs of blocks already linked to the leader.
"""

import hashlib
import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, min_by, to_json, xxhash64

from martwright.functions import quoted
from martwright.llm.frames import pack_passthrough_columns, broadcast_or_salted_join
from martwright.llm.shingle_sets import (
    compute_band_keys,
    required_band_count,
    build_exact_shingle_sets,
    build_hashed_shingle_sets,
    find_component_roots,
)
from martwright.llm.tasks import (
    Batches,
    group_bounds,
    map_batches,
    split_batches,
    rebatch_by_group,
)
from martwright.llm.words import get_bytes_and_offsets
from martwright.operators.components import connected_components
from martwright.operators.skew import find_hot_keys, lookup_join
from martwright.sources.scratch import staged, stored

MIN_BLOCK_TEXTS, MAX_BLOCK_TEXTS = 4, 1024
# Fixed size of the shingle frequency table. It affects performance only, never the result.
SHINGLE_FREQUENCY_BUCKETS = 1 << 20

MaterializeFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= `threshold`.

    Texts are split on ASCII whitespace, with A to Z lowercased, and a shingle is `width` words. A
    shorter text has one shingle. A null or blank text has no shingles and never matches.

    There are no false positives. A pair exactly at the threshold is missed with probability at most
    `miss_rate`, and more similar pairs far less often. Each task compares at most two blocks of
    `block_bytes`.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and a threshold lies above 0 and up to 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component, and that document is `kept`.
    Rows that share an id count as one document, which can match through any of their texts. A row
    with a null id has no edges and no component, and is kept. Other columns are ignored.
    """
    texts = docs.selectExpr(
        f"bigint({quoted(id_column)}) AS doc_id", f"{quoted(text)} AS text"
    )
    # Look up texts by the surrogate key `handle` to avoid skew from duplicate ids. Edges use ids.
    texts = texts.withColumn("handle", xxhash64("doc_id", "text"))
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        schema = "doc_id long, handle long, size long, weight long, keys array<long>, digest binary"
        sketches = materialize(
            map_batches(texts, partial(_sketch_batches, similarity), schema)
        )
        components = connected_components(
            _find_duplicate_edges(texts, sketches, similarity, materialize)
        )
        members = materialize(components.selectExpr("node AS doc_id", "component"))
        joined_df = broadcast_or_salted_join(
            sketches.select("doc_id", "size"), members, ["doc_id"], "left"
        )
        return stored(
            joined_df.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "ifnull(component, doc_id) AS component_id",
                "ifnull(component = doc_id, true) AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as kept, with all their columns.

    Kept rows with the same id and text are deduplicated to the one whose JSON form sorts first.
    """
    groups = near_duplicate_groups(docs, similarity, id_column=id_column, text=text)
    ids_to_dedupe = stored(
        groups.filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    packed_df = docs.select(
        pack_passthrough_columns(docs),
        col(quoted(id_column)).cast("long").alias("doc_id"),
    )
    deduped_df = broadcast_or_salted_join(
        packed_df, ids_to_dedupe.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row")
    if not (repeated_ids := ids_to_dedupe.filter("kept").select("doc_id")).isEmpty():
        repeated_df = broadcast_or_salted_join(
            packed_df, repeated_ids, ["doc_id"], "left_semi"
        )
        first_row = min_by("row", to_json("row")).alias("row")
        deduped_df = deduped_df.union(
            repeated_df.groupBy("doc_id", f"row.{quoted(text)}")
            .agg(first_row)
            .select("row")
        )
    return deduped_df.select("row.*")


def _find_duplicate_edges(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return id pairs that connect all near duplicates, with at most a few edges per document."""
    sketches = sketches.filter("doc_id IS NOT NULL AND size > 0")
    representatives = materialize(
        sketches.groupBy("digest")
        .agg(
            expr("min(struct(doc_id, handle, size, weight, keys)) first"),
            expr("count(*) n"),
        )
        .select("digest", "first.*", "n")
    )
    duplicate_digests = representatives.filter("n > 1").selectExpr(
        "digest", "doc_id AS root"
    )
    edges = broadcast_or_salted_join(
        sketches.select("digest", "doc_id"), duplicate_digests, ["digest"]
    ).drop("digest")

    members = _group_candidates(
        representatives.withColumn("label", col("handle")), similarity, materialize
    )
    candidate_handles = materialize(members.select("handle").distinct())
    candidates = materialize(
        broadcast_or_salted_join(
            texts, candidate_handles, ["handle"], "left_semi"
        ).distinct()
    )
    block_ids = (
        "IF(handle = leader, sequence(0L, blocks - 1), array(pmod(handle, blocks)))"
    )
    blocks = members.selectExpr("*", f"explode({block_ids}) AS place")
    verified_edges = materialize(_verify_candidates(blocks, candidates, similarity))
    edges = edges.unionByName(verified_edges.select(edges.columns))

    if not (oversized_groups := blocks.filter("blocks > 1")).isEmpty():
        prefix_keys = materialize(
            _build_prefix_filter_keys(
                oversized_groups, candidates, verified_edges, similarity
            )
        )
        tiles = _assign_block_pairs(
            _group_candidates(prefix_keys, similarity, materialize)
        )
        verified_edges = materialize(_verify_candidates(tiles, candidates, similarity))
        edges = edges.unionByName(verified_edges.select(edges.columns))
    return edges.filter("doc_id != root")


def _group_candidates(
    keyed_df: DataFrame, similarity: SimilarityConfig, materialize: MaterializeFn
) -> DataFrame:
    """Group texts by `leader` so that any two sharing one of their `keys` share a group.

    Texts with the same `label` are already connected, so buckets with a single label are skipped.
    Members with the leader's label are marked `settled`. Each row also carries its group's number
    of `blocks`, the `open_blocks` needed for unsettled members, and the `smallest` set size.
    """
    entries = keyed_df.select(
        explode("keys").alias("key"), "handle", "label", "size", "weight"
    )
    skew_join = partial(
        lookup_join, how="inner", hot=find_hot_keys(entries, "key"), spread_by="handle"
    )
    buckets = (
        entries.groupBy("key")
        .agg(expr("count(*) AS company"), expr("min(label) != max(label) AS is_mixed"))
        .filter("is_mixed")
    )
    centrality = F.sum("company").over(Window.partitionBy("handle"))
    scored_entries = materialize(
        skew_join(entries, "key", buckets).withColumn("centrality", centrality)
    )
    leaders = scored_entries.groupBy("key").agg(
        expr("max(struct(centrality, handle, label)) AS best")
    )
    members = materialize(
        skew_join(scored_entries, "key", leaders)
        .selectExpr(
            "best.handle leader",
            "handle",
            "size",
            "weight",
            "label = best.label settled",
        )
        .distinct()
    )
    group_stats = members.groupBy("leader").agg(
        expr(f"ceil(sum(weight) / {similarity.block_bytes}) AS blocks"),
        expr(
            f"ceil(sum(IF(settled, 0, weight)) / {similarity.block_bytes}) AS open_blocks"
        ),
        expr("min(size) AS smallest"),
    )
    return broadcast_or_salted_join(members, materialize(group_stats), ["leader"])


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Assign each member a block pair (`place`) for every block it may not be connected to yet."""
    num_open_blocks = "IF(blocks = 1, 1, open_blocks)"
    num_blocks = "IF(blocks = 1, 1, blocks + 1)"
    block_id = (
        "CASE WHEN blocks = 1 THEN 0 WHEN NOT settled THEN pmod(handle, open_blocks)"
        " ELSE open_blocks + pmod(handle, blocks + 1 - open_blocks) END"
    )
    paired_blocks = f"sequence(0L, IF(block < {num_open_blocks}, {num_blocks}, {num_open_blocks}) - 1)"
    return (
        members.selectExpr("*", f"{block_id} AS block")
        .selectExpr("*", f"explode({paired_blocks}) AS partner")
        .filter("partner != block OR blocks = 1")
        .selectExpr(
            "*", "array(least(block, partner), greatest(block, partner)) AS place"
        )
    )


def _build_tiles(assignments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Partition texts into one contiguous `tile` per leader and `place`, with the leader first."""
    tile_members = assignments.selectExpr(
        "handle", "xxhash64(leader, place) tile", "handle != leader follows"
    )
    return (
        broadcast_or_salted_join(candidates, tile_members, ["handle"])
        .repartition("tile")
        .sortWithinPartitions("tile", "follows", "doc_id")
        .select("tile", "doc_id", "text")
    )


def _verify_candidates(
    assignments: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each matched `doc_id` per tile, with the size of its component there as `reached`.

    `root` is the component's smallest id. `label` is its first id, which is the leader's if the
    component contains the leader.
    """
    schema = "doc_id long, root long, label long, reached long"
    return map_batches(
        _build_tiles(assignments, candidates),
        partial(_verify_batches, similarity),
        schema,
    )


def _build_prefix_filter_keys(
    oversized_groups: DataFrame,
    candidates: DataFrame,
    verified_edges: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Key texts in oversized groups by their rarest shingles, labelled by largest component."""
    frequent_shingles = map_batches(
        _build_tiles(oversized_groups, candidates),
        partial(_count_frequent_shingles, similarity),
        "cell long, count long",
    )
    buckets, counts = frequent_shingles.groupBy("cell").sum("count").toArrow().columns
    frequencies = np.zeros(SHINGLE_FREQUENCY_BUCKETS, np.float32)
    frequencies[buckets.to_numpy()] = counts.to_numpy()
    broadcast_frequencies = oversized_groups.sparkSession.sparkContext.broadcast(
        frequencies
    )

    min_sizes = oversized_groups.groupBy("handle").agg(
        F.min("smallest").alias("smallest")
    )
    labels = verified_edges.groupBy("doc_id").agg(
        expr("max(struct(reached, label)).label AS label")
    )
    joined_df = broadcast_or_salted_join(
        broadcast_or_salted_join(candidates, min_sizes, ["handle"]),
        labels,
        ["doc_id"],
        "left",
    )
    return map_batches(
        joined_df.selectExpr(
            "handle", "ifnull(label, doc_id) AS label", "smallest", "text"
        ),
        partial(_select_prefix_shingles, similarity, broadcast_frequencies),
        "handle long, label long, size long, weight long, keys array<long>",
    )


def _compute_block_weights(texts: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    """Return each text's byte length, clipped to bound both the bytes and texts per block."""
    min_weight, max_weight = (
        similarity.block_bytes // n or 1 for n in (MAX_BLOCK_TEXTS, MIN_BLOCK_TEXTS)
    )
    return np.clip(np.diff(get_bytes_and_offsets(texts)[1]), min_weight, max_weight)


def _sketch_batches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    num_bands = required_band_count(similarity.threshold, similarity.miss_rate)
    for batch in split_batches(batches):
        sets = build_hashed_shingle_sets(batch["text"], similarity.width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "handle": batch["handle"],
                "size": [len(shingles) for shingles in sets],
                "weight": _compute_block_weights(batch["text"], similarity),
                "keys": list(compute_band_keys(sets, num_bands).view(np.int64)),
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ],
            }
        )


def _verify_batches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    threshold = similarity.fraction
    for batch in rebatch_by_group(split_batches(batches), ["tile"]):
        sets = build_exact_shingle_sets(batch["text"], similarity.width)
        tile_bounds = pairwise(group_bounds(batch, ["tile"]))
        roots = np.concatenate(
            [
                start + find_component_roots(sets[start:end], threshold)
                for start, end in tile_bounds
            ]
        )
        ids = batch["doc_id"].to_numpy()
        component_sizes = np.bincount(roots)[roots]
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        edges = pa.record_batch(
            {
                "doc_id": ids,
                "root": min_ids[roots],
                "label": ids[roots],
                "reached": component_sizes,
            }
        )
        yield edges.filter(component_sizes > 1)


def _count_frequent_shingles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Count shingles found in more than two texts and over 1% of each batch of complete tiles."""
    for batch in rebatch_by_group(split_batches(batches), ["tile"]):
        sets = build_hashed_shingle_sets(batch["text"], similarity.width)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        is_frequent = counts > max(2, len(sets) // 100)
        buckets = (shingles[is_frequent] % SHINGLE_FREQUENCY_BUCKETS).view(np.int64)
        yield pa.record_batch({"cell": buckets, "count": counts[is_frequent]})


def _select_prefix_shingles(
    similarity: SimilarityConfig, commonness: Broadcast, batches: Batches
) -> Batches:
    """Select enough of each set's rarest shingles that the rest alone cannot meet the threshold."""
    threshold = similarity.fraction
    for batch in split_batches(batches):
        sets, keys = build_hashed_shingle_sets(batch["text"], similarity.width), []
        for shingles, min_set_size in zip(sets, batch["smallest"].to_pylist()):
            min_match_size = max(min_set_size, threshold * len(shingles))
            min_overlap = math.ceil(
                (len(shingles) + min_match_size) * threshold / (1 + threshold)
            )
            order = np.argsort(
                commonness.value[shingles % SHINGLE_FREQUENCY_BUCKETS], kind="stable"
            )
            keys.append(
                shingles[order[: len(shingles) - min_overlap + 1]].view(np.int64)
            )
        yield pa.record_batch(
            {
                "handle": batch["handle"],
                "label": batch["label"],
                "size": [len(shingle_set) for shingle_set in sets],
                "weight": _compute_block_weights(batch["text"], similarity),
                "keys": keys,
            }
        )
