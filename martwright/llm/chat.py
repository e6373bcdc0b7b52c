"""Format conversations with a chat template and compute the spans for the loss mask."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    floor,
    lit,
    row_number,
    struct,
)

from martwright.llm.tasks import (
    SLICE_BYTES,
    Batches,
    iter_rows,
    group_bounds,
    map_batches,
    map_to_rows,
    split_batches,
    rebatch_by_group,
)
from martwright.llm.words import (
    to_binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

TURNS_PER_PART = 1024
ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `turn_start`, the role, `text_start`, the text, `turn_end` and a newline.

    Roles and texts are escaped by doubling every backslash and inserting one after the first
    character of each marker. No literal marker remains, so a text cannot inject a turn or a
    control token.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        suffix_chars = "".join(marker[1:] for marker in self.markers)
        for marker in self.markers:
            is_unique = sum(other.startswith(marker) for other in self.markers) == 1
            if (
                len(marker) < 2
                or ESCAPE in marker
                or marker[0] in suffix_chars
                or not is_unique
            ):
                raise ValueError(
                    f"The marker {marker!r} is too short or could overlap another"
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, ESCAPE, 2 * ESCAPE)
        for marker in self.markers:
            texts = pc.replace_substring(texts, marker, marker[0] + ESCAPE + marker[1:])
        return texts

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one (role, text) pair per turn."""
        turns = (
            turn.removeprefix(self.turn_start).split(self.text_start)
            for turn in formatted_text.split(self.turn_end + "\n")[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`. Other columns are ignored.

    Returns `conv_id`, `part`, `n_parts`, `n_turns`, `text` and `loss_spans`. Each span gives the
    `start` and exclusive `end` offset, in code points, of a trained role's text. Conversations are
    split at turn numbers that are multiples of `turns_per_part`, which spreads very long ones
    across tasks and caps the turns per row. Concatenating the parts in order gives the full text.

    No rows are dropped. Null turn numbers sort last, and ties are broken by role, then text. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    """
    keyed_df = turns.select(
        struct("conv_id", floor(col("turn") / turns_per_part).alias("range")).alias(
            "key"
        ),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    conv_window = Window.partitionBy("key.conv_id")
    part_count = ceil(col("count") / turns_per_part)
    cumulative_parts = F.sum(part_count).over(
        conv_window.orderBy(asc_nulls_last("key.range"))
    )
    turn_ranges = (
        keyed_df.groupBy("key")
        .count()
        .select(
            "key",
            (cumulative_parts - part_count).alias("first_part"),
            F.sum(part_count).over(conv_window).alias("n_parts"),
        )
    )
    sort_keys = asc_nulls_last("turn"), "role", "text"
    rank = row_number().over(Window.partitionBy("key").orderBy(*sort_keys)) - 1
    sorted_df = (
        keyed_df.join(turn_ranges, "key")
        .withColumn("part", col("first_part") + floor(rank / turns_per_part))
        .sortWithinPartitions("key", *sort_keys)
        .select("key.conv_id", "part", "n_parts", "role", "text")
    )
    return map_batches(
        sorted_df,
        partial(_format_batches, template),
        f"conv_id {sorted_df.dtypes[0][1]}, part long, n_parts long, n_turns long, text string,"
        " loss_spans array<struct<start: long, end: long>>",
    )


def _format_batches(template: ChatTemplate, batches: Batches) -> Batches:
    for turns in rebatch_by_group(split_batches(batches), ("conv_id", "part")):
        yield _assemble_conversations(turns, template)


def _assemble_conversations(
    turns: pa.RecordBatch, template: ChatTemplate
) -> pa.RecordBatch:
    """Write each turn's five segments into one buffer, with a vectorised copy per segment type."""
    segments = (
        pa.repeat(template.turn_start, turns.num_rows),
        template.escape(turns["role"]),
        pa.repeat(template.text_start, turns.num_rows),
        template.escape(turns["text"]),
        pa.repeat(template.turn_end + "\n", turns.num_rows),
    )
    n_segments, text_index = len(segments), 3
    byte_offsets, char_offsets = (
        lengths_to_offsets(
            np.column_stack([length_fn(segment) for segment in segments]).ravel()
        )
        for length_fn in (pc.binary_length, pc.utf8_length)
    )
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    for index, segment in enumerate(segments):
        _scatter(
            segment, np.frombuffer(buffer, np.uint8), byte_offsets[index:-1:n_segments]
        )

    bounds = group_bounds(turns, ("conv_id", "part"))
    part_starts = np.repeat(char_offsets[bounds[:-1] * n_segments], np.diff(bounds))
    trained_roles = pa.array(template.trained_roles, turns["role"].type)
    loss_turns = np.flatnonzero(pc.is_in(turns["role"], trained_roles))
    spans = pa.StructArray.from_arrays(
        [
            char_offsets[loss_turns * n_segments + text_index + end]
            - part_starts[loss_turns]
            for end in (0, 1)
        ],
        ["start", "end"],
    )
    return pa.record_batch(
        {
            **{
                name: turns[name].take(bounds[:-1])
                for name in ("conv_id", "part", "n_parts")
            },
            "n_turns": np.diff(bounds),
            "text": to_binary_column(buffer, byte_offsets[bounds * n_segments]).cast(
                pa.string()
            ),
            "loss_spans": pa.ListArray.from_arrays(
                np.searchsorted(loss_turns, bounds), spans
            ),
        }
    )


def _scatter(values: pa.Array, target: np.ndarray, target_offsets: np.ndarray) -> None:
    """Copy each value into `target` at its offset.

    Copies in chunks to bound memory, since the index array takes eight bytes per byte of data.
    """
    data, offsets = get_bytes_and_offsets(values)
    for start in range(0, len(data), SLICE_BYTES):
        end = min(start + SLICE_BYTES, len(data))
        shifts = np.repeat(
            target_offsets - offsets[:-1], np.diff(np.clip(offsets, start, end))
        )
        target[np.arange(start, end) + shifts] = data[start:end]


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums for verifying that the text and loss mask round-trip.

    Returns per `conv_id`: `n_turns`; `turns_sha256` over every role and text, each followed by a
    newline; `loss_chars` and `loss_sha256` of the unescaped text in the loss spans; and
    `formatted_chars`. Only multi-part conversations are shuffled, and their parts are streamed.
    """
    single_part_df = formatted_df.filter("n_parts = 1")
    multi_part_df = formatted_df.filter("n_parts > 1").repartition("conv_id")
    audit = partial(
        map_to_rows,
        work=partial(_audit_conversation_batches, template),
        schema=f"conv_id {formatted_df.dtypes[0][1]}, n_turns long, turns_sha256 string,"
        " loss_chars long, loss_sha256 string, formatted_chars long",
    )
    return audit(single_part_df).unionByName(
        audit(multi_part_df.sortWithinPartitions("conv_id", "part"))
    )


def _audit_conversation_batches(
    template: ChatTemplate, batches: Batches
) -> Iterator[tuple]:
    for conv_id, parts in groupby(
        iter_rows(split_batches(batches)), itemgetter("conv_id")
    ):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for role, text in template.parse(part["text"]):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in part["loss_spans"]:
                loss_text = template.unescape(part["text"][span["start"] : span["end"]])
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
