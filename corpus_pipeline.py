"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

`sf_dir` is a directory with the Parquet tables `documents` and `labels`. The classifiers are trained
on these tables and then score the `docs` passed to their stage. Every stage except the last
preserves its input columns. See each operator's docstring for edge cases; in particular, the
quality stage drops texts without words, while the toxicity stage keeps them.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.mixing import Mixer
from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.quality import QUALITY_THRESHOLD
from martwright.llm.queries import (
    SOURCE_WEIGHTS,
    build_packed_sequences,
    quality_model,
    read_table,
    toxicity_model,
)
from martwright.llm.toxicity import TOXICITY_THRESHOLD
from martwright.sources.scratch import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score is at or above the threshold."""
    return docs.filter(quality_model(spark, sf_dir).score("text") >= QUALITY_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold."""
    return docs.filter(toxicity_model(spark, sf_dir).score("text") < TOXICITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingles, 0.8 similarity), keeping each cluster's lowest ID."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights 5, 2, 1 in turn. Each document appears zero to three times."""
    return Mixer(SOURCE_WEIGHTS).mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into token sequences of power-of-two lengths."""
    return build_packed_sequences(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
