import random
from collections import Counter, defaultdict

import pytest

from martwright.llm.mixing import Mixer
from martwright.llm.queries import source_mix
from martwright.session import create_small_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    uses_python_worker,
    with_conflicting_columns,
    reference_words,
)
from tests.support import data_dir, read_source, collect_sorted


def make_documents_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, source string, text string")
    )


def reference_targets(sizes: dict, share: float = 1) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights, capped_targets = {
        name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)
    }, {}
    while True:
        budget = share * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            name: budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        if not (
            over_cap := [
                name for name in uncapped_weights if targets[name] > 3 * sizes[name]
            ]
        ):
            return targets | capped_targets
        capped_targets |= {name: 3 * sizes[name] for name in over_cap}
        uncapped_weights = {
            name: weight
            for name, weight in uncapped_weights.items()
            if name not in over_cap
        }


def assert_near_targets(rows, share=1):
    """Assert that each source is sampled to within half its largest document of its target.

    Each row is (source, size, source_size, target, copies).
    """
    by_source = defaultdict(list)
    for source, *rest in rows:
        by_source[source].append(rest)
    sizes = {
        source: sum(row[0] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes, share).items():
        source_rows = by_source[source]
        assert all(
            row[1:3] == [sizes[source], pytest.approx(target)] for row in source_rows
        )
        assert (
            abs(sum(r[0] * r[3] for r in source_rows) - target)
            <= max(r[0] for r in source_rows) / 2 + 1e-6
        )
        copies = [row[3] for row in source_rows]
        assert max(copies) <= min(3, min(copies) + 1)


def test_corpus_mix_meets_source_targets(spark):
    result = source_mix(spark, data_dir("sf0.01"))
    assert_near_targets(
        collect_sorted(result, "source", "size", "source_size", "target", "copies")
    )
    docs = read_source(data_dir("sf0.01"), "documents")
    sizes = sorted(
        (doc["doc_id"], len(reference_words(doc["text"])), True) for doc in docs
    )
    assert collect_sorted(result, "doc_id", "size", "taken = size * copies") == sizes
    assert not uses_python_worker(result)


def test_samples_are_nested_and_meet_budgets_with_skewed_source(spark):
    rng = random.Random(0)
    names = ["hot"] * 30 + ["a", "a", "B", "é", "￿", "😀", "", None]
    rows = [(n, rng.choice(names), "w " * rng.randrange(9)) for n in range(30_000)]
    rows += [(-1 - n, "odd", text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "blank", "")
    ]
    docs = make_documents_df(spark, rows)
    mixer = Mixer((5, 2, 1))
    thresholds = mixer.thresholds(docs.repartition(3), [0.1, 1, 4])
    copies_per_share = []
    for share in (0.1, 1, 4):
        result = mixer.with_copies(docs, thresholds.filter(thresholds.share == share))
        actual = collect_sorted(
            result, "doc_id", "source", "text", "source_size", "target", "copies"
        )
        assert_near_targets(
            [(r[1], len(reference_words(r[2])), *r[3:]) for r in actual], share
        )
        copies_per_share.append([row[-1] for row in actual])
    assert all(
        small <= medium <= large for small, medium, large in zip(*copies_per_share)
    )


def test_mix_upsamples_full_rows_using_named_weights(spark):
    rows = [
        (1, "long", LONG_TEXT),
        *[(2, None, "said twice")] * 2,
        (3, "unnamed", "gone"),
    ]
    docs = make_documents_df(spark, rows)
    mixed = Mixer({"long": 1, None: 1, "absent": 9}).mix(docs)
    assert mixed.columns == docs.columns and not uses_python_worker(mixed)
    copies = Counter(collect_sorted(mixed, "doc_id", "ticket"))
    assert copies == {(1, "own ticket"): 1, (2, "own ticket"): 6}
    assert Mixer((5, 2, 1)).mix(docs.limit(0)).collect() == []


def test_assigns_weights_in_order_to_thousands_of_sources_across_files(spark):
    rng = random.Random(1)
    names = [None, *(f"{rng.choice('aZé😀')}{n}" for n in range(3000))]
    rows = [
        (n, name, "w " * int(rng.paretovariate(1) - 1))
        for n, name in enumerate(names * 2)
    ]
    docs = make_documents_df(spark, rows)
    mixer = Mixer((5, 2, 1))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 500)
    try:
        thresholds = mixer.thresholds(docs, [2.5])
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    result = mixer.with_copies(docs, thresholds)
    actual = collect_sorted(result, "source", "text", "source_size", "target", "copies")
    assert_near_targets(
        [(row[0], len(reference_words(row[1])), *row[2:]) for row in actual], 2.5
    )


@pytest.mark.parametrize("weights", [(), (0, 0), (3, -1), {}, {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Mixer(weights)
