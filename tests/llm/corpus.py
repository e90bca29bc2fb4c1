"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# The operators' output and intermediate column names, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "id row size root kept matches measures count n_tokens piece length offset sequence_id slot shard language "
    "held_out score value leader part columns rank node"
).split() + ["odd.name"]

_SYLLABLES = {
    "en": "th he an er ing on re ly wh sh ou ed".split(),
    "de": "sch ein ung keit ach pf ber ü ä zu tz ich".split(),
    "fr": "eau è é ou ment que ç oi aux elle eux ê".split(),
}


def prose(seed, words=80, language="en"):
    """Generate deterministic synthetic text from the given language's syllables."""
    rng = random.Random(f"{language}{seed}")
    generated_words = (
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(
        word + rng.choice([""] * 8 + [",", "."]) for word in generated_words
    )


def apply_random_edits(text, n_edits, seed=0):
    """Apply `n_edits` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"new{seed}x{i}"], [words[pos], f"new{seed}x{i}"]]
        )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï\N{NO-BREAK SPACE}côdé 😀 e\N{COMBINING ACUTE ACCENT} \x00 中文\N{IDEOGRAPHIC SPACE} ΟΔΟΣ İ\x1c\x85 ",
    "it's  <|endoftext|>'s\n\n<|startoftext|>  \n\n x., 12,345.6 ▁a ",
    "x" * 3000,
    "again " * 300,
    "a line\n\na line\n \n \nother\r\na line",
]


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    """Add any `CONFLICTING_COLUMNS` not already in `df`, each with its own name as a literal value."""
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_by_id(df, id_column="doc_id"):
    """Collect rows into a dict keyed by `id_column`, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def split_on_whitespace(text):
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    """Split the text into words, lowercasing ASCII letters only."""
    return split_on_whitespace((text or "").encode().lower().decode())


def min_passage_edit_distance(item_words, text_words):
    """Return the minimum edit distance from `item_words` to any span of `text_words`, by dynamic programming."""
    row = [0] * (len(text_words) + 1)
    for i, item_word in enumerate(item_words, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text_words):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)
