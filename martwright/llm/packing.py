"""Pack documents into power-of-two-length token sequences that never cross document boundaries.

Implements dataset decomposition (Pouransari et al., NeurIPS 2024). Each document is chunked by the
binary decomposition of its length, and chunks are bucketed by length. Each chunk is its own
sequence, so no padding is needed and batches have the same token count in every bucket.
"""

import os
from array import array
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from martwright.functions import quoted
from martwright.llm.frames import with_group_position
from martwright.llm.tasks import SLICE_BYTES, Batches, map_batches, split_batches
from martwright.llm.word_cache import WordCache
from martwright.llm.words import (
    Words,
    to_binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

MAX_LENGTH = 4096
BATCH_TOKENS = 1 << 19
WORDS_PER_LINE, WORD_MARK = 32, "~"
PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, token_ids binary, length long"


def pack_documents(
    docs: DataFrame, tokenizer_file: str, output_path: str, **kwargs
) -> DataFrame:
    """Write `tokenize_and_chunk` output to a new directory and return the numbered sequences.

    The output is partitioned by length, without a shuffle. See `read_sequences` for the columns.
    """
    tokenize_and_chunk(docs, tokenizer_file, **kwargs).write.partitionBy(
        "length"
    ).parquet(output_path)
    return read_sequences(docs.sparkSession, output_path)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    max_length: int = MAX_LENGTH,
    word_by_word: bool = False,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document in full, append `end_id`, and split it into chunks, longest first.

    Returns `doc_id`, `start` (the chunk's token offset in the document), `doc_tokens`, `token_ids`
    (little-endian uint32) and `length`. A null or empty text yields the single token `end_id`.
    Duplicate rows and null IDs are packed like any other row, and other columns are ignored.

    `word_by_word` encodes each distinct word once per worker, which is several times faster. It
    requires a tokenizer that splits on whitespace and discards it; others raise `ValueError`.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(
            f"The greatest length must be a power of two, not {max_length}"
        )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if word_by_word and not _Encoder(definition).ignores_white_space():
        raise ValueError(
            f"{tokenizer_file} encodes white space, so it cannot go word by word"
        )
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    input_df = docs.select(
        col(quoted(id_column)).cast("long").alias("doc_id"),
        col(quoted(text)).alias("text"),
    )
    return map_batches(
        input_df,
        partial(_chunk_batches, broadcast_definition, word_by_word, end_id, max_length),
        PIECE_SCHEMA,
    )


def read_sequences(
    spark: SparkSession, path: str, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """Read packed chunks from `path` and add `sequence_id`, `offset` and `batch` columns.

    Sequence IDs are consecutive from 0, longest sequences first. Each chunk fills its sequence,
    so its offset is always 0. Batches of `batch_tokens` tokens are numbered per length bucket.
    """
    chunks_df = spark.read.schema(PIECE_SCHEMA).parquet(path)
    with_metadata_df = chunks_df.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index"
    )
    bucket_counts = chunks_df.groupBy("length").count().collect()
    id_offset_expr = " + ".join(
        f"IF(length < {length}, {count}L, 0)" for length, count in bucket_counts
    )
    return with_group_position(with_metadata_df, "length").selectExpr(
        *chunks_df.columns,
        f"position + {id_offset_expr or 0} AS sequence_id",
        "0L AS offset",
        f"position * length DIV {batch_tokens} AS batch",
    )


class _Encoder:
    """Tokenizer wrapper that encodes a text column as flat token IDs and per-text offsets."""

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = WordCache(self._encode_words)

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(
            self._encode(texts.cast(pa.large_binary()).fill_null(b""))
        )
        return data.view(np.uint32), offsets // 4

    def word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts, lower=False)
        encoded = words.encoded()
        data, offsets = get_bytes_and_offsets(
            self._known.values_of(encoded.dictionary).take(encoded.indices)
        )
        return data.view(np.uint32), offsets[words.bounds] // 4

    def _encode_words(self, words: pa.Array) -> pa.Array:
        has_delimiter = pc.match_substring(words, WORD_MARK).to_numpy(
            zero_copy_only=False
        )
        plain_idx = np.flatnonzero(~has_delimiter)
        fallback_idx = np.flatnonzero(has_delimiter)
        token_ids = [
            self._encode_in_lines(words.take(plain_idx)),
            self._encode(words.take(fallback_idx)),
        ]
        return pa.concat_arrays(token_ids).take(
            np.argsort(np.concatenate((plain_idx, fallback_idx)))
        )

    def _encode_in_lines(self, words: pa.Array) -> pa.Array:
        """Encode words using `WORD_MARK` as a delimiter. The words must not contain it.

        Words are joined into lines because the per-text overhead exceeds the cost of a word.
        """
        delimiter_ids = self._tokenizer.encode(WORD_MARK, add_special_tokens=False).ids
        if len(delimiter_ids) == 1:
            join_args = (pa.scalar(part, words.type) for part in (WORD_MARK, "", " "))
            data, offsets = get_bytes_and_offsets(
                pc.binary_join_element_wise(words, *join_args)
            )
            lines = to_binary_column(
                data, np.append(offsets[:-1:WORDS_PER_LINE], len(data))
            )
            token_ids = get_bytes_and_offsets(self._encode(lines))[0].view(np.uint32)
            if len(word_ends := np.flatnonzero(token_ids == delimiter_ids[0])) == len(
                words
            ):
                lengths = np.diff(word_ends, prepend=-1) - 1
                return to_binary_column(
                    np.delete(token_ids, word_ends), 4 * lengths_to_offsets(lengths)
                )
        return self._encode(words)

    def ignores_white_space(self) -> bool:
        sample = pa.array([" Two  words, it's\n\n12 more\t. "])
        return np.array_equal(self.whole(sample)[0], self.word_by_word(sample)[0])

    def _encode(self, texts: pa.Array, batch_size: int = 256) -> pa.Array:
        token_ids, offsets = array("I"), array("q", [0])
        for start in range(0, len(texts), batch_size):
            raw_texts = texts[start : start + batch_size].to_numpy(zero_copy_only=False)
            decoded = [raw_text.decode(errors="replace") for raw_text in raw_texts]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                token_ids.fromlist(encoding.ids)
                offsets.append(4 * len(token_ids))
        return to_binary_column(token_ids, offsets)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> _Encoder:
    """Return one encoder per worker so that its word cache is reused across tasks."""
    return _Encoder(definition)


def _chunk_batches(
    definition: Broadcast,
    word_by_word: bool,
    end_id: int,
    max_length: int,
    batches: Batches,
) -> Batches:
    encoder = _get_cached_encoder(definition.value)
    encode = encoder.word_by_word if word_by_word else encoder.whole
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    for batch in split_batches(batches, 2 * SLICE_BYTES):
        token_ids, doc_offsets = encode(batch["text"])
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(doc_offsets) + 1
        chunk_counts = doc_lengths[:, None] // bucket_lengths
        chunk_counts[:, 1:] %= 2
        chunk_lengths = np.repeat(
            np.tile(bucket_lengths, len(doc_lengths)), chunk_counts.ravel()
        )
        doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
        chunk_offsets = lengths_to_offsets(chunk_lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": chunk_offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_idx],
                "doc_tokens": doc_lengths[doc_idx],
                "token_ids": to_binary_column(token_ids, 4 * chunk_offsets).cast(
                    pa.binary()
                ),
                "length": chunk_lengths,
            }
        )
