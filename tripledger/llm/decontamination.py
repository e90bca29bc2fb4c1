"""Detect and remove documents that contain exact or near-duplicate copies of benchmark items.

Texts are compared as sequences of lowercase words, ignoring case, punctuation and whitespace. A document is
contaminated if any passage is within the word-level edit distance limit of a complete item. ``cgk`` generates
candidates from item-sized windows and verifies them exactly, so there are no false positives. The benchmark is
broadcast to avoid shuffling the documents.

Documents are searched independently, so ids may be null or duplicated. Null or empty text is considered clean.
Benchmark items are deduplicated, and those with a null id, null text or too few words are ignored.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.columns import column, quote_identifiers
from tripledger.llm.cgk import PassageIndex
from tripledger.llm.tasks import select_id_and_text, batched_udf, to_valid_text
from tripledger.llm.words import NOT_ALPHANUMERIC, WordSpans, split_words
from tripledger.scratch import materialize

# Non-ASCII punctuation and whitespace from the Latin-1, General Punctuation and CJK Symbols and Punctuation blocks.
_NON_ASCII_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_MATCHES_SCHEMA = "array<struct<edit_distance: int, item_id: long, end_word: long>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {"edit_distance": pa.int32(), "item_id": pa.int64(), "end_word": pa.int64()}
    )
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and search settings for contamination detection."""

    max_edit_percent: int = 20
    """Maximum word substitutions, insertions and deletions, as a percentage of the item's length."""
    min_item_words: int = 5
    """Minimum item length in words. Shorter items, such as bare answers, would match clean documents by chance."""
    recall: float = 0.99
    """Target recall for passages at the maximum edit distance. Exact copies are always found."""
    block_bytes: int = 2 << 20
    """Approximate bytes of benchmark text indexed and broadcast per block. Each block needs a pass over the data."""


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, a ``contaminated`` flag and ``matches`` for each input row.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. ``matches`` has one entry per matched item, sorted by
    distance and then item, with ``edit_distance``, ``item_id`` and ``end_word`` (the exclusive end offset in words).
    """
    matches_df = _with_matches(
        docs_df, column(id_column), text_column, benchmark_df, rule
    )
    return matches_df.select(
        F.col("row").alias(id_column),
        (F.size("matches") > 0).alias("contaminated"),
        "matches",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all input columns."""
    matches_df = _with_matches(
        docs_df,
        F.struct(*quote_identifiers(docs_df.columns)),
        text_column,
        benchmark_df,
        rule,
    )
    return matches_df.filter(F.size("matches") == 0).select("row.*")


def _with_matches(
    docs_df: DataFrame,
    row_col: Column,
    text_column: str,
    benchmark_df: DataFrame,
    rule: ContaminationConfig,
) -> DataFrame:
    items_df = (
        select_id_and_text(benchmark_df, "item_id", "text")
        .filter("id IS NOT NULL")
        .distinct()
    )
    n_blocks = math.ceil(
        (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / rule.block_bytes
    )
    df = docs_df.select(
        row_col.alias("row"),
        to_valid_text(text_column).alias("text"),
        F.array().cast(_MATCHES_SCHEMA).alias("matches"),
    )
    for block in range(n_blocks):
        matches = _build_matches_column(
            items_df.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block),
            rule,
        )
        # Materialize between blocks so that each task holds only one index at a time.
        df = (materialize(df) if block else df).withColumn(
            "matches", F.sort_array(F.concat("matches", matches))
        )
    return df


def _build_matches_column(items_df: DataFrame, rule: ContaminationConfig) -> Column:
    table = items_df.toArrow()
    words = _split_normalized_words(table["text"].combine_chunks())
    sequences = np.split(words.hashes(), words.bounds[1:-1])
    valid_indices = np.flatnonzero(np.diff(words.bounds) >= max(rule.min_item_words, 1))
    if not len(valid_indices):
        return F.array().cast(_MATCHES_SCHEMA)
    index = PassageIndex(
        [sequences[i] for i in valid_indices], rule.max_edit_percent, rule.recall
    )
    broadcast_index = items_df.sparkSession.sparkContext.broadcast(
        (index, table["id"].take(valid_indices).to_pylist())
    )
    return batched_udf(
        items_df.sparkSession,
        partial(_find_matches, shared=broadcast_index),
        _MATCHES_SCHEMA,
    )("text")


def _find_matches(texts: pa.Array, shared: Broadcast) -> pa.Array:
    index, item_ids = shared.value
    words = _split_normalized_words(texts)
    results = index.search(words.hashes(), words.bounds)
    return pa.array(
        [
            [(m.distance, item_ids[m.item], m.end) for m in matches]
            for matches in results
        ],
        _MATCHES_ARROW_TYPE,
    )


def _split_normalized_words(texts: pa.Array) -> WordSpans:
    return split_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")),
        NOT_ALPHANUMERIC,
    )
