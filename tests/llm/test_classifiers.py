import math

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import ftrl
from martwright.llm.quality import train_quality
from martwright.llm.queries import quality_scores, read_table, toxicity_scores
from martwright.llm.toxicity import ToxicityFeatures, train_toxicity
from martwright.session import create_small_df
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, random_text
from tests.support import data_dir, read_source, collect_sorted


def make_labelled_data(spark, texts, labels):
    return documents(spark, texts), create_small_df(
        spark, labels, "doc_id long, toxic int"
    )


def score_texts(spark, model, texts):
    scored = model.classify(documents(spark, texts), 0.5)
    return [score for _, score in collect_sorted(scored, "doc_id", "score")]


@pytest.mark.parametrize(
    "query, label, least_accuracy",
    [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.9)],
)
def test_balanced_accuracy_on_held_out_documents(spark, query, label, least_accuracy):
    labels = {
        row["doc_id"]: row[label] for row in read_source(data_dir("sf0.1"), "labels")
    }
    rows = query(spark, data_dir("sf0.1")).collect()
    assert len(rows) == read_table(spark, data_dir("sf0.1"), "documents").count()
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    recalls = [np.mean([p == y for y, p in held_out if y == value]) for value in (0, 1)]
    assert np.mean(recalls) >= least_accuracy


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, tmp_path):
    source_dir = data_dir("sf0.001")
    docs = read_table(spark, source_dir, "documents").repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels = read_table(spark, source_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted(toxicity_scores(spark, str(tmp_path))) == collect_sorted(
        toxicity_scores(spark, source_dir)
    )


def test_learns_skip_gram_and_detects_it_at_end_of_long_text(spark):
    # "zorp ... blat" is a synthetic insult; neither word is toxic on its own.
    def make_text(n):
        gap = random_text(-n, 1 + n % 2 if n % 3 == 0 else 9)
        return f"{random_text(n, 30)} zorp {gap} blat"

    labels = [(n, int(n % 3 == 0)) for n in range(300)]
    model = train_toxicity(
        *make_labelled_data(spark, map(make_text, range(300)), labels)
    )
    assert 0 < len(model.weights) < 50
    texts = [make_text(900), f"{LONG_TEXT} ZORP, you blat!", make_text(901), LONG_TEXT]
    assert [score > 0.5 for score in score_texts(spark, model, texts)] == [
        True,
        True,
        False,
        False,
    ]


def test_stem_repeated_in_two_examples_generalises_to_unseen_inflections(spark):
    # "zqxwv" is the stem of a synthetic insult.
    def make_text(n, insult_count):
        return " ".join(
            [
                random_text(n, 40),
                *(f"zqxwv{random_text(f'{n}/{i}', 1)}" for i in range(insult_count)),
            ]
        )

    texts = [make_text(n, 3 * (n < 2)) + " zorp" * (2 <= n < 30) for n in range(200)]
    model = train_toxicity(
        *make_labelled_data(spark, texts, [(n, int(n < 30)) for n in range(200)])
    )
    assert [
        score > 0.5
        for score in score_texts(spark, model, [make_text(900, 3), make_text(901, 0)])
    ] == [1, 0]


def test_document_toxicity_is_max_passage_score():
    features = ToxicityFeatures()

    def get_feature_indices(*texts):
        words = features.words(pa.array(texts))
        return features.vectors(words, words.owners)[1]

    def is_toxic(*texts):
        model = ftrl.Classifier(
            features, np.flatnonzero(weights), weights[weights > 0], -5
        )
        return [
            score > 0.5
            for score in next(model.score_columns([pa.array(texts)])).to_pylist()
        ]

    # Both the insult "zorp blat" and the mildly toxic words are synthetic.
    mildly_toxic_words = random_text("rude", 200).split()
    weights = np.zeros(ftrl.FEATURE_COUNT)
    weights[get_feature_indices(*mildly_toxic_words)] = 0.05
    weights[
        np.setdiff1d(
            get_feature_indices("zorp blat"), get_feature_indices("zorp", "blat")
        )
    ] = 9
    long_doc = (" and" * 1000 + " ").join(mildly_toxic_words)
    cross_boundary_doc = "and " * (features.passage_words - 1) + f"zorp blat {long_doc}"
    assert is_toxic(long_doc, None, cross_boundary_doc, "", "zorp") == [
        False,
        False,
        True,
        False,
        False,
    ]
    features.passage_words = len(long_doc)
    assert is_toxic(long_doc) == [True]


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
def test_handles_edge_case_rows(spark, train):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, (3, "one"), (None, "no id")]
    labels = [*((n, n % 2) for n in range(9)), (3, 0), (4, None), (None, 1)]
    docs, labels = make_labelled_data(spark, texts, labels)
    result = train(docs, labels, "toxic").classify(docs, 0.5)
    assert {name.lower() for name in docs.columns} | {"predicted"} == set(
        result.columns
    )
    rows = result.collect()
    assert len(rows) == len(texts)
    assert all(
        (0 < row.score < 1) if (row.text or "").strip() else row.score == 0
        for row in rows
    )

    untrained_model = train(docs, labels.limit(0), "toxic")
    assert score_texts(spark, untrained_model, ["some words", None]) == [0.5, 0]
    assert score_texts(spark, untrained_model, []) == []


@pytest.mark.parametrize("label_weight", [1, 4])
def test_fit_matches_published_ftrl_update_rule(label_weight):
    config = ftrl.TrainingConfig(
        standard_errors=0, l1=0.8 * label_weight, label_weight=label_weight
    )
    rng = np.random.default_rng(0)
    feature_masks = rng.random((200, 8)) < 0.4
    examples = [
        (float(mask[0] > mask[1]), np.flatnonzero(mask), np.ones(mask.sum()))
        for mask in feature_masks
    ]
    scales = [*ftrl._compute_log_odds_scales(examples, config)[:8].tolist(), 1]
    z, n = [0.0] * 9, [0.0] * 9

    def compute_weight(i, passes):
        thresholded_z = max(abs(z[i]) - (config.l1 * passes if i < 8 else 0), 0)
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return -math.copysign(thresholded_z, z[i]) / denominator

    for step, (label, features, _) in enumerate(examples * config.passes):
        w = {i: compute_weight(i, step / 200) for i in [*features, 8]}
        error = 1 / (1 + math.exp(-sum(w[i] * scales[i] for i in w))) - label
        for i in w:
            g = error * scales[i] * (config.label_weight if label else 1)
            z[i] += (
                g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / config.alpha * w[i]
            )
            n[i] += g * g
    weights, bias = ftrl.fit(examples, config)
    expected = [compute_weight(i, config.passes) * scales[i] for i in range(9)]
    assert [*weights[:8], bias] == pytest.approx(expected)
    assert weights[0] > 0 > weights[1] and not weights[2:].any()
