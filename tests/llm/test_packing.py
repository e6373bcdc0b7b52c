import os
import struct
import zlib
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from martwright.llm.packing import tokenize_and_chunk, pack_documents, read_sequences
from martwright.llm.queries import TOKENIZER_FILE, packed_pieces
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, get_executed_plan
from tests.support import assert_same_rows, data_dir, read_source, collect_sorted

TRICKY_TEXTS = [
    "It's ΟΔΟΣ İ é ́x 12,5 !'s",
    "a<|endoftext|>b <|endoftext|>",
    "a b\x85c",
]
TRICKY_TEXTS += ["~ a~b ~~ ~. c", "\u2003 \u0301 \u0338 \xa0"]


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_chunks(rows, tokenizer_path, max_length=4096):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            content = struct.pack(f"<{length}I", *ids[start : start + length])
            yield doc_id, start, length, len(ids), zlib.crc32(content)
            start += length


def test_corpus_chunks_match_reference_and_have_contiguous_ids(spark):
    rows = [
        (d["doc_id"], d["text"]) for d in read_source(data_dir("sf0.001"), "documents")
    ]
    result = packed_pieces(spark, data_dir("sf0.001"))
    chunks = collect_sorted(
        result, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    )
    assert_same_rows(chunks, reference_chunks(rows, tokenizer_file()))
    lengths = sorted((chunk[2] for chunk in chunks), reverse=True)
    expected = [(sequence_id, 0, length) for sequence_id, length in enumerate(lengths)]
    assert collect_sorted(result, "sequence_id", "offset", "length") == expected
    assert "Exchange hash" not in get_executed_plan(result)


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_handles_edge_case_rows(spark, tmp_path, name, by_word):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *TRICKY_TEXTS, LONG_TEXT[:300_000]]),
        (3, "one"),
        (None, "x"),
    ]
    tokenizer_path = tokenizer_file(name)
    output_dir = f"{tmp_path}/packed"
    result = pack_documents(
        documents(spark, rows),
        tokenizer_path,
        output_dir,
        end_id=2,
        max_length=256,
        word_by_word=by_word,
    )
    chunks = collect_sorted(
        result, "doc_id", "start", "length", "doc_tokens", "crc32(token_ids)"
    )
    assert_same_rows(chunks, reference_chunks(rows, tokenizer_path, 256))
    batch_sizes = Counter(
        collect_sorted(
            read_sequences(spark, output_dir, 1024).filter("length = 256"), "batch"
        )
    )
    assert all(
        batch_sizes[(batch_id,)] == 4 for batch_id in range(len(batch_sizes) - 1)
    )


def test_preserves_word_boundaries_when_unknown_words_share_token_id(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "known": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(tokenizer_path := f"{tmp_path}/two_words.json")
    rows = list(enumerate(["known other ~ known", "more known"]))
    result = tokenize_and_chunk(
        documents(spark, rows), tokenizer_path, end_id=2, word_by_word=True
    )
    chunks = collect_sorted(
        result, "doc_id", "start", "length", "doc_tokens", "crc32(token_ids)"
    )
    assert_same_rows(chunks, reference_chunks(rows, tokenizer_path))


def test_handles_empty_input_and_rejects_invalid_settings(spark, tmp_path):
    docs = documents(spark, [])
    assert (
        pack_documents(docs, tokenizer_file(), f"{tmp_path}/packed", end_id=2).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_chunk(docs, tokenizer_file(), end_id=2, max_length=100)
    with pytest.raises(ValueError, match="white space"):
        tokenize_and_chunk(
            docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, word_by_word=True
        )
