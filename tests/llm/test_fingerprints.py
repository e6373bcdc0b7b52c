import pytest
from pyspark.sql.functions import lit

from martwright.llm import fingerprints as fp
from martwright.session import create_small_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    mutate_text,
    random_text,
    uses_python_worker,
    reference_shingles,
    with_conflicting_columns,
)


def compute_estimates(spark, pairs):
    df = create_small_df(spark, pairs, "a string, b string")
    return df.select(
        fp.fingerprint("a").alias("a"), fp.fingerprint("b").alias("b")
    ).select(
        fp.estimate_jaccard_similarity("a", "b"),
        fp.estimate_containment("a", "b"),
        fp.estimate_distinct_shingles("a"),
    )


def reference_metrics(left, right):
    a, b = (reference_shingles(text, 5, lower=False) for text in (left, right))
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 100),
        mutate_text(random_text(1, 100), 4, 0),
        "la la la " * 50,
    ]
    pairs = [(left, right) for left in texts for right in texts]
    result = compute_estimates(spark, pairs)
    assert list(map(tuple, result.collect())) == [
        reference_metrics(*pair) for pair in pairs
    ]
    assert not uses_python_worker(result)
    assert compute_estimates(spark, []).collect() == []


def test_long_text_estimates_are_within_tolerance_without_truncation(spark):
    base = random_text(2, 3000)
    pairs = [
        (base, mutate_text(base, changes, changes)) for changes in (0, 30, 200, 900)
    ]
    pairs += [
        (LONG_TEXT[len(LONG_TEXT) // 2 :], LONG_TEXT),
        (base, random_text(3, 3000)),
    ]
    for pair, (jaccard, containment, count) in zip(
        pairs, compute_estimates(spark, pairs).collect()
    ):
        expected = reference_metrics(*pair)
        assert (jaccard, containment) == pytest.approx(expected[:2], abs=0.14)
        assert count == pytest.approx(expected[2], rel=0.27)


def test_merged_fingerprints_of_overlapping_chunks_match_full_text(spark):
    words = random_text(4, 1000).split()
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 1000, 100)]
    full_fingerprint, merged, hex_string = (
        spark.range(1)
        .select(
            full_fingerprint := fp.fingerprint(lit(" ".join(words))),
            fp.merge_fingerprints(
                lit(None), *(fp.fingerprint(lit(chunk)) for chunk in chunks)
            ),
            fp.as_hex(full_fingerprint),
        )
        .first()
    )
    assert (
        merged == full_fingerprint == sorted(full_fingerprint)
        and len(full_fingerprint) == fp.SKETCH_SIZE
    )
    assert hex_string == "".join(f"{value:016X}" for value in full_fingerprint)

    rows = [("book", chunk) for chunk in chunks * 2] + [(None, None)]
    fingerprints_df = with_conflicting_columns(
        create_small_df(spark, rows, "hash string, text string")
    ).withColumn("fingerprint", fp.fingerprint("text"))
    assert dict(fp.merge_fingerprints_by_key(fingerprints_df, "hash").collect()) == {
        "book": full_fingerprint,
        None: [],
    }
