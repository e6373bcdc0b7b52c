from collections import Counter

import corpus_pipeline
from martwright.llm.queries import read_table
from martwright.session import create_small_df
from martwright.sources.scratch import stored
from tests.llm.corpus import EDGE_CASE_TEXTS, mutate_text, with_conflicting_columns
from tests.support import data_dir, read_source, collect_sorted


def test_stages_drop_injected_bad_records_and_keep_clean_documents(spark):
    source_dir = data_dir("sf0.01")
    texts = {doc["doc_id"]: doc["text"] for doc in read_source(source_dir, "documents")}
    labels = read_source(source_dir, "labels")
    eligible_texts = {
        texts[row["doc_id"]] for row in labels if row["quality"] and not row["toxic"]
    }
    clean_texts = sorted(text for text in eligible_texts if len(text) > 1500)[::12]
    # Synthetic low-quality, toxic and duplicate documents.
    injected_texts = {
        100: "$$$ ".join(clean_texts[0].split()),
        101: f"{clean_texts[1]} You stupid idiot, you pathetic loser.",
        102: clean_texts[2],
        103: mutate_text(clean_texts[3], 2, 0),
        **dict(enumerate(EDGE_CASE_TEXTS[:3], start=104)),
    }
    rows = [
        (n, text, ["a", "b", None][n % 3])
        for n, text in [*enumerate(clean_texts), *injected_texts.items()]
    ]
    schema = "doc_id long, text string, source string"
    docs = with_conflicting_columns(create_small_df(spark, rows + rows[:1], schema))
    columns = docs.columns
    stage_counts = [Counter(row.doc_id for row in docs.collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir))
        assert docs.columns == columns
        stage_counts.append(Counter(row.doc_id for row in docs.collect()))
    dropped_ids = [
        set(before - after) for before, after in zip(stage_counts, stage_counts[1:4])
    ]
    assert dropped_ids == [{100, 104, 105, 106}, {101}, {0, 102, 103}]
    assert max(stage_counts[4].values()) in (2, 3) and set(stage_counts[4]) < set(
        stage_counts[3]
    )

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, source_dir)
    assert (
        Counter(
            doc_id for (doc_id,) in collect_sorted(chunks.filter("start = 0"), "doc_id")
        )
        == stage_counts[4]
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    for name in ("documents", "labels"):
        empty_df = read_table(spark, data_dir("sf0.001"), name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
