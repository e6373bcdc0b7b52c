import re

import numpy as np
import pytest

from martwright.llm.license_templates import TEMPLATES, LicenseTemplate
from martwright.llm.licenses import align_in_band, scan_licenses, winnow
from martwright.llm.queries import license_matches
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
)
from tests.support import data_dir, read_source, collect_sorted

MIT_GRANT = next(t.text for t in TEMPLATES if (t.license, t.form) == ("MIT", "grant"))


def test_every_template_matches_its_own_text(spark):
    texts = [
        f"é😀 {random_text(t.text, 20)}\n{t.text.upper()}\n{random_text(0, 20)}"
        for t in TEMPLATES
    ]
    result = scan_licenses(documents(spark, texts))
    matches = sorted(result.collect())
    assert [(r.license, r.form, r.coverage) for r in matches] == [
        (t.license, t.form, 1) for t in TEMPLATES
    ]
    for row, text, template in zip(matches, texts, TEMPLATES):
        assert (
            text[row.start : row.end]
            == row.matched_text
            == template.text.upper().strip(".\n")
        )
    assert "Exchange" not in get_executed_plan(result)


def test_reports_coverage_and_spans_for_modified_grant(spark):
    words = re.findall(r"\w+", MIT_GRANT)
    segments = [
        " ".join(segment)
        for segment in (words[:20], words[21:40], words[40:60], words[63:])
    ]
    text = f"{segments[0]} changed {segments[1]} three new words {segments[2]} {segments[3]}"
    [row] = scan_licenses(documents(spark, [text, segments[0]])).collect()
    assert (row.doc_id, row.license, row.coverage) == (
        0,
        "MIT",
        (len(words) - 4) / len(words),
    )
    assert [text[start:end] for start, end in row.spans] == [
        *segments[:2],
        f"{segments[2]} {segments[3]}",
    ]


def test_handles_edge_case_rows_and_near_misses(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (20, "Released under the Other License."),
        (21, "x all rights"),
        (22, "reserved y"),
        (23, f"{LONG_TEXT} “All rights reserved.” Licensed under CC BY-NC 4.0"),
        *[(None, "all rights reserved")] * 2,
    ]
    reserved = "LicenseRef-All-Rights-Reserved"
    expected = [
        (None, reserved),
        (None, reserved),
        (23, "CC-BY-NC-4.0"),
        (23, reserved),
    ]
    assert (
        collect_sorted(scan_licenses(documents(spark, rows)), "doc_id", "license")
        == expected
    )
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("X", "notice", "too short")]
        )


def test_winnowing_selects_minimum_hash_per_window():
    hashes = np.random.default_rng(0).integers(0, 20, 200)
    windows = (range(start, start + 4) for start in range(197))
    assert set(winnow(hashes, 4)) == {
        min(w, key=lambda i: (hashes[i], -i)) for w in windows
    }


def test_wide_band_score_matches_full_alignment():
    rng = np.random.default_rng(1)
    for _ in range(50):
        template = rng.integers(0, 4, 12)
        text = rng.integers(0, 4, 15)
        full_scores = np.zeros((13, 16), int)
        for i, j in np.ndindex(12, 15):
            diagonal = full_scores[i, j] + (2 if template[i] == text[j] else -1)
            full_scores[i + 1, j + 1] = max(
                0, diagonal, full_scores[i, j + 1] - 1, full_scores[i + 1, j] - 1
            )
        positions = np.arange(12)[:, None] + np.arange(-15, 16)
        match_mask = (text[positions.clip(0, 14)] == template[:, None]) & (
            positions == positions.clip(0, 14)
        )
        score, aligned = align_in_band(match_mask)
        assert score == full_scores.max()
        assert match_mask[aligned].all() and (np.diff(positions[aligned]) > 0).all()


def test_detects_corpus_notices_without_false_positives(spark):
    notices = {
        "MIT": "the MIT License",
        "GPL-3.0": "General Public License, version 3",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    texts = {
        row["doc_id"]: row["text"]
        for row in read_source(data_dir("sf0.01"), "documents")
    }
    matches = set(
        collect_sorted(license_matches(spark, data_dir("sf0.01")), "doc_id", "license")
    )
    exact_matches = {
        (i, name)
        for i, text in texts.items()
        for name, s in notices.items()
        if s in text
    }
    assert exact_matches and exact_matches <= matches
    assert all(re.search("(?i)license|reserved|released", texts[i]) for i, _ in matches)
