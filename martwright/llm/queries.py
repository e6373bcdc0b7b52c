"""Predefined corpus jobs over a directory's `documents`, `labels` and `embeddings` tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from martwright.llm.ftrl import Classifier
from martwright.llm.licenses import scan_licenses
from martwright.llm.mixing import Mixer, word_count
from martwright.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from martwright.llm.neighbours import nearest_neighbours
from martwright.llm.packing import pack_documents
from martwright.llm.quality import QUALITY_THRESHOLD, train_quality
from martwright.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity
from martwright.sources.scratch import new_scratch_path, stored

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _read_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return read_table(spark, data_dir, "documents"), labels


def quality_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Train the quality classifier, excluding the holdout split."""
    return train_quality(*_read_training_tables(spark, data_dir))


def toxicity_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Train the toxicity classifier, excluding the holdout split."""
    return train_toxicity(*_read_training_tables(spark, data_dir))


def _score_documents(docs: DataFrame, model: Classifier, threshold: float) -> DataFrame:
    scored_df = model.classify(docs, threshold)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read_table(spark, data_dir, "documents")
    return _score_documents(docs, quality_model(spark, data_dir), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    docs = read_table(spark, data_dir, "documents")
    return _score_documents(docs, toxicity_model(spark, data_dir), TOXICITY_THRESHOLD)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every license notice or grant in the documents, with its coverage and spans."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, including repeats, in a corpus-sized mixture."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = stored(docs.select("doc_id", "source", word_count("text").alias("size")))
    mixer = Mixer(SOURCE_WEIGHTS, size="size", identity=("doc_id", "size"))
    return mixer.with_copies(sizes_df, mixer.thresholds(sizes_df)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a similarity threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(width=3, threshold=0.85))


def build_packed_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 4096 tokens, each with a checksum of its token IDs.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    sequences_df = pack_documents(
        docs,
        str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE),
        new_scratch_path(docs.sparkSession, "sequences"),
        end_id=END_OF_DOCUMENT,
        word_by_word=True,
    )
    return sequences_df.selectExpr(
        *("doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "batch", "token_ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document chunk in the training sequences."""
    return build_packed_sequences(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours among all embeddings for each `vec_id` divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 100 = 0"), embeddings, k=10)
