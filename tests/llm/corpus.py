"""Synthetic test documents and pure-Python reference tokenization and shingling."""

import random
import re
import string

from pyspark.sql.functions import lit

from martwright.session import create_small_df

LONG_TEXT = " ".join(f"w{i}" for i in range(250_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "two words",
    "née ÉTÉ 😀 \x00 漢字\x0bx\x1cy",
    "x" * 9000,
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "ticket",
    "size",
    "Score",
    "handle",
    "file",
    "length",
    "part",
    "a.b c",
)


def random_text(seed, num_words: int) -> str:
    """Generate a string of `num_words` random synthetic words."""
    rng = random.Random(seed)
    letters = (
        rng.choices("aeioubdklmnrst", k=rng.randint(2, 11)) for _ in range(num_words)
    )
    return " ".join(map("".join, letters))


def mutate_text(text: str, num_edits: int, seed) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, rows):
    """Build a DataFrame from `(doc_id, text)` tuples or plain texts, adding conflicting columns.

    Plain texts use their index as `doc_id`.
    """
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_shingles(text: str | None, width: int, lower: bool = True) -> set[tuple]:
    if lower and text:
        text = text.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    words = reference_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
