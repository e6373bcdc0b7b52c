import hashlib
import random

import pytest

from martwright.llm.chat import ChatTemplate, audit_conversations, format_conversations
from martwright.session import create_small_df
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, with_conflicting_columns

HEADER_TEMPLATE = ChatTemplate("<|head|>", "<|body|>\n\n", "<|end|>")


def make_turns_df(spark, rows):
    """Build a DataFrame of chat turns. All turns in this file are synthetic."""
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_small_df(spark, rows, schema))


def test_formats_single_conversation(spark):
    rows = [(1, 1, "assistant", "né </turn>"), (1, 0, "user", "a\\b")]
    [row] = format_conversations(make_turns_df(spark, rows)).collect()
    assert (
        row.text
        == "<turn>user<text>a\\\\b</turn>\n<turn>assistant<text>né <\\/turn></turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["né <\\/turn>"]
    assert (row.part, row.n_parts, row.n_turns) == (0, 1, 2)


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_adversarial_edge_case_and_duplicate_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [*template.markers, "\\", "\n", "<", "turn>", "é", "😀", "assistant"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(400)]
    roles = ["user", "assistant", "assistant", None, *texts[:2]]
    rows = [
        (
            rng.choice([None, 1, 1, n % 60]),
            rng.choice([None, 0, n % 13 - 2]),
            rng.choice(roles),
            t,
        )
        for n, t in enumerate([*texts, *EDGE_CASE_TEXTS, LONG_TEXT])
    ]
    rows += [*rows[:30], (99, 0, "assistant", "alone")]
    formatted = format_conversations(
        make_turns_df(spark, rows), template, turns_per_part=4
    )
    parts = formatted.collect()
    audits = {
        row[0]: row[1:] for row in audit_conversations(formatted, template).collect()
    }
    assert max(part.n_turns for part in parts) == 4
    assert audits.keys() == {row[0] for row in rows}

    for conv_id, audit in audits.items():
        input_turns = [
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        ]
        turns = [turn[2:] for turn in sorted(input_turns)]
        conv_parts = sorted(
            (part for part in parts if part.conv_id == conv_id), key=lambda p: p.part
        )
        assert [(p.part, p.n_parts) for p in conv_parts] == [
            (n, len(conv_parts)) for n in range(len(conv_parts))
        ]
        text = "".join(part.text for part in conv_parts)
        assert template.parse(text) == turns
        assert all(text.count(marker) == len(turns) for marker in template.markers)
        transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
        loss_text = "".join(content for role, content in turns if role == "assistant")
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (transcript, loss_text)
        ]
        assert audit == (len(turns), digests[0], len(loss_text), digests[1], len(text))


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )


@pytest.mark.parametrize("marker", ["#", "###", "<a\\b>", "<text>", "<te"])
def test_rejects_markers_vulnerable_to_injection(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_start=marker)
