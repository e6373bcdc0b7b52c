"""Detect license text in documents, tolerating rewrapped lines and small edits.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) and stored in
an inverted index. Every n-gram of a document is looked up in the index, and each hit gives a
candidate template and start position. Word-level alignment runs only on those candidates, within a
band around that position.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.functions import quoted
from martwright.llm.license_templates import TEMPLATES, LicenseTemplate
from martwright.llm.tasks import Batches, map_to_rows, split_batches
from martwright.llm.words import (
    SPLIT_DROP_PUNCTUATION,
    Words,
    get_bytes_and_offsets,
    concat_ranges,
)

GRAM_WORDS = 3
WINDOW_GRAMS = 4
MIN_BAND, MAX_BAND = 4, 32
MATCH_SCORE, EDIT_COST = 2, 1
_FILTER_BITS = 20


class Match(NamedTuple):
    """A template alignment and the positions of its matched words."""

    score: int
    coverage: float
    template: int
    words: np.ndarray


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Scan each document in full and return one row per license match, without a shuffle.

    Returns the id, `license`, `form`, `coverage` (the fraction of template words matched in
    order), `start` and `end` (exclusive) in code points, `matched_text`, and the `spans` that match
    the template exactly. Matching ignores case, punctuation and line breaks. When matches overlap,
    the best one is kept, with ties broken by template order.

    Documents without a match, including null or empty ones, produce no rows. Duplicate rows and
    rows with null ids are scanned as usual. Other columns are ignored.
    """
    texts_df = docs.select(
        col(quoted(id_column)).alias("id"), col(quoted(text)).alias("text")
    )
    schema = (
        f"{quoted(id_column)} {texts_df.dtypes[0][1]}, license string, form string, coverage double,"
        " start long, end long, matched_text string, spans array<struct<start: long, end: long>>"
    )
    return map_to_rows(
        texts_df, partial(_scan, LicenseIndex(templates, min_coverage)), schema
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each sliding window."""
    offsets_from_right = sliding_window_view(hashes, window)[:, ::-1].argmin(axis=1)
    return np.unique(
        np.arange(len(offsets_from_right)) + window - 1 - offsets_from_right
    )


class LicenseIndex:
    """Inverted index from winnowed n-gram hashes to template and position, sorted by hash.

    A text that shares six consecutive words with a template is guaranteed a hit. Short templates
    use smaller winnowing windows, so that a single changed word does not cause a miss.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self.templates = tuple(templates)
        self.min_coverage = min_coverage
        self.words, self.required, entries = [], [], []
        for template_idx, template in enumerate(self.templates):
            words = Words.of(pa.array([template.text]), SPLIT_DROP_PUNCTUATION)
            if len(words.hashes) < GRAM_WORDS:
                raise ValueError(
                    f"A template needs {GRAM_WORDS} words: {template.text!r}"
                )
            required = Words.of(pa.array([template.required]), SPLIT_DROP_PUNCTUATION)
            self.words.append(words.hashes)
            self.required.append(np.isin(words.hashes, required.hashes))
            ngrams = words.grams(words.hashes, GRAM_WORDS)[: 1 - GRAM_WORDS]
            window = np.clip(len(ngrams) // WINDOW_GRAMS, 1, WINDOW_GRAMS)
            entries += [
                (ngrams[pos], template_idx, pos) for pos in winnow(ngrams, window)
            ]
        self.entries = np.array(
            sorted(entries), [("hash", "u8"), ("template", "i8"), ("at", "i8")]
        )

    def matches(self, words: Words) -> list[Match]:
        """Return the best non-overlapping matches, ordered by text and position."""
        alignments = filter(
            None, (self._align(words, *hit) for hit in self._candidates(words))
        )
        is_covered = np.zeros(len(words.hashes), bool)
        selected = []
        for match in sorted(
            alignments, key=lambda m: (-m.score, -m.coverage, m.template, m.words[0])
        ):
            span = slice(match.words[0], match.words[-1] + 1)
            if not is_covered[span].any():
                is_covered[span] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.words[0])

    def _candidates(self, words: Words) -> list[list[int]]:
        """Return the distinct [text index, template index, start position] of all index hits."""
        ngrams = words.grams(words.hashes, GRAM_WORDS)
        hashes = self.entries["hash"]
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[hashes >> (64 - _FILTER_BITS)] = True
        probes = np.flatnonzero(
            prefilter[(ngrams >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        starts, ends = (
            np.searchsorted(hashes, ngrams[probes], side) for side in ("left", "right")
        )
        positions = np.repeat(probes, ends - starts)
        hits = self.entries[concat_ranges(starts, ends - starts)]
        candidates = np.column_stack(
            (words.owners[positions], hits["template"], positions - hits["at"])
        )
        return np.unique(candidates, axis=0).tolist()

    def _align(
        self, words: Words, text_idx: int, template_idx: int, start: int
    ) -> Match | None:
        template_hashes = self.words[template_idx]
        band = min(max(len(template_hashes) // 4, MIN_BAND), MAX_BAND)
        positions = (
            start
            + np.arange(len(template_hashes))[:, None]
            + np.arange(-band, band + 1)
        )
        clipped = np.clip(
            positions, words.bounds[text_idx], words.bounds[text_idx + 1] - 1
        )
        is_match = (words.hashes[clipped] == template_hashes[:, None]) & (
            clipped == positions
        )
        if not self._is_enough(template_idx, is_match.any(axis=1)):
            return None
        score, aligned = align_in_band(is_match)
        if not self._is_enough(template_idx, aligned.any(axis=1)):
            return None
        return Match(
            score,
            float(aligned.sum() / len(template_hashes)),
            template_idx,
            positions[aligned],
        )

    def _is_enough(self, template_idx: int, matched: np.ndarray) -> bool:
        return (
            matched[self.required[template_idx]].all()
            and matched.mean() >= self.min_coverage
        )


def align_in_band(is_match: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the score and match mask of the best banded Smith-Waterman local alignment.

    `is_match[i, d]` is true if template word `i` equals the document word on diagonal `d`.
    """
    match_scores = np.where(is_match, MATCH_SCORE, -EDIT_COST)
    scores = np.zeros((is_match.shape[0] + 1, is_match.shape[1] + 1), np.int64)
    gap_costs = EDIT_COST * np.arange(is_match.shape[1])
    for i, row_scores in enumerate(match_scores):
        best = np.maximum(
            np.maximum(scores[i, :-1] + row_scores, scores[i, 1:] - EDIT_COST), 0
        )
        # A running maximum scores all insertion runs in the row in one vectorized pass.
        scores[i + 1, :-1] = np.maximum.accumulate(best + gap_costs) - gap_costs

    aligned = np.zeros_like(is_match)
    i, d = np.unravel_index(scores.argmax(), scores.shape)
    while scores[i, d] > 0:
        if scores[i, d] == scores[i - 1, d] + match_scores[i - 1, d]:
            i -= 1
            aligned[i, d] = is_match[i, d]
        elif scores[i, d] == scores[i - 1, d + 1] - EDIT_COST:
            i, d = i - 1, d + 1
        else:
            d -= 1
    return int(scores.max()), aligned


def _scan(index: LicenseIndex, batches: Batches) -> Iterator[tuple]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"], SPLIT_DROP_PUNCTUATION)
        data, offsets = get_bytes_and_offsets(batch["text"])
        utf8_continuations = np.flatnonzero(data >> 6 == 0b10)
        for match in index.matches(words):
            row = words.owners[match.words[0]]
            runs = np.split(match.words, np.flatnonzero(np.diff(match.words) > 1) + 1)
            byte_spans = np.array(
                [(words.starts[run[0]], words.ends[run[-1]]) for run in runs]
            )
            char_spans, doc_start = (
                b - utf8_continuations.searchsorted(b)
                for b in (byte_spans, offsets[row])
            )
            spans = list(map(tuple, (char_spans - doc_start).tolist()))
            matched_text = (
                data[byte_spans[0, 0] : byte_spans[-1, 1]]
                .tobytes()
                .decode(errors="replace")
            )
            template = index.templates[match.template]
            metadata = (
                batch["id"][row].as_py(),
                template.license,
                template.form,
                match.coverage,
            )
            yield *metadata, spans[0][0], spans[-1][1], matched_text, spans
