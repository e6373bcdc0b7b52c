from itertools import combinations

import pytest

from martwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from martwright.llm.queries import near_copy_components
from martwright.plain_sql import render_sql
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    random_text,
    reference_shingles,
)
from tests.support import assert_same_rows, data_dir, expected_rows, collect_sorted


def brute_force_clusters(rows, config):
    shingle_sets = [
        (doc_id, reference_shingles(text, config.width)) for doc_id, text in rows
    ]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, x), (b, y) in combinations(shingle_sets, 2):
        if None not in (a, b) and (intersection_size := len(x & y)):
            if intersection_size >= config.fraction * (
                len(x) + len(y) - intersection_size
            ):
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingles), min(clusters[i]), min(clusters[i]) == i)
        for i, shingles in shingle_sets
    ]


def test_corpus_clusters_match_reference_sql(spark):
    result = near_copy_components(spark, data_dir("sf0.01"))
    sql = render_sql("llm/near_copy_components")
    assert_same_rows(
        result.collect(), expected_rows(sql, data_dir("sf0.01"), result.columns)
    )
    assert not result.filter("NOT kept").isEmpty()


@pytest.mark.parametrize("width, threshold", [(3, 0.85), (5, 0.8)])
def test_clusters_exceeding_block_size_match_brute_force(spark, width, threshold):
    base = random_text("base", 150)
    passage = random_text("passage", 120)
    chain = random_text("chain", 700).split()
    texts = [mutate_text(base, n % 9, n) for n in range(240)]
    texts += [
        " ".join(mutate_text(base, n % 4, -n).split()[n % 30 :]) for n in range(90)
    ]
    texts += [
        mutate_text(f"{passage} {random_text(n // 2, 12 + n // 12)}", n % 3, n)
        for n in range(240)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 600, 7)]
    texts += [base] * 300
    rows = [(n * 7919 % 1009 - 500, text) for n, text in enumerate(texts)]
    config = SimilarityConfig(width, threshold, block_bytes=12_000)
    result = near_duplicate_groups(documents(spark, rows), config)
    assert_same_rows(result.collect(), brute_force_clusters(rows, config))


EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    (20, "ONE"),
    (21, "TWO\twords\n"),
    (22, "words two"),
    *[(23, "said again"), (23, "said again"), (23, "same id, other text")],
    *[(24, "same id, other text"), (None, "said again")],
    *[
        (30, LONG_TEXT),
        (31, f"{LONG_TEXT} and more"),
        (32, LONG_TEXT[: len(LONG_TEXT) // 2]),
    ],
    # Sharing 80 of 100 shingles meets the Jaccard threshold exactly; 79 of 100 falls below it.
    *[
        (40, random_text(1, 104)),
        (41, random_text(1, 84)),
        (42, random_text(2, 104)),
        (43, random_text(2, 83)),
    ],
]


def test_handles_edge_case_rows_with_broadcast_disabled(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("martwright.llm.frames.MAX_BROADCAST_ROWS", -1)
    result = near_duplicate_groups(documents(spark, EDGE_CASE_ROWS))
    assert_same_rows(
        result.collect(), brute_force_clusters(EDGE_CASE_ROWS, SimilarityConfig())
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [None, *range(10), 22, 23, 23, 30, 32, 40, 42, 43]
    assert collect_sorted(deduplicated, "doc_id", "handle") == [
        (doc_id, "own handle") for doc_id in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
