"""Quality rules that reject short and repetitive documents.

Repetition is detected with a word-level suffix array, which finds repeats of any length, including those that span
lines. Words are split on ASCII whitespace and compared exactly. Metrics are computed independently for each
document, so there is no shuffle, and duplicate rows or null ids need no special handling.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.columns import column, quote_identifiers
from tripledger.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_row_indices,
    reduce_rows,
    row_sums,
    to_struct_array,
)
from tripledger.llm.suffix_array import find_maximal_repeats
from tripledger.llm.tasks import batched_udf, to_valid_text
from tripledger.llm.words import WordSpans, isin_bytes, split_words

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    covered_chars long, longest_repeat long
"""
_SPAN_METRICS = ("covered_chars", "longest_repeat")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. All thresholds are inclusive."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    """Maximum percentage of words covered by repeated word trigrams."""
    min_span_words: int = 5
    """Minimum length of a repeated span, in words. Shorter repeats are ordinary phrases and do not add to coverage."""
    max_covered_percent: int = 30
    """Maximum percentage of word characters covered by the union of repeated spans."""
    max_repeat_words: int = 200
    """Maximum length of a repeated span, in words."""

    def base_failed(self, metrics: Column) -> Column:
        """Return whether the document is too short or consists mostly of repeated word trigrams."""
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_word_percent * n_words
        )

    def kept(self, metrics: Column) -> Column:
        """Return whether the document meets every threshold."""
        within_coverage_limit = (
            100 * metrics["covered_chars"]
            <= self.max_covered_percent * metrics["word_chars"]
        )
        return (
            ~self.base_failed(metrics)
            & within_coverage_limit
            & (metrics["longest_repeat"] <= self.max_repeat_words)
        )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Return one row per input row with the id, the metrics below, ``base_failed`` and ``kept``.

    ``n_words`` and ``word_chars`` count words and their code points, and ``n_symbols`` counts the characters
    ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words in trigrams that occur at least twice. ``covered_chars`` counts the code points of words in
    repeated spans, including first occurrences, and ``longest_repeat`` is in words. Occurrences may overlap.

    Null or blank text has zero for every metric and is rejected as too short. Long texts are not truncated.
    """
    metrics = F.col("measures")
    with_metrics = docs.select(
        column(id_column).alias("id"),
        _build_metrics_column(docs, rules, text_column).alias("measures"),
    )
    flags = rules.base_failed(metrics).alias("base_failed"), rules.kept(metrics).alias(
        "kept"
    )
    assessed = with_metrics.select(F.col("id").alias(id_column), "measures.*", *flags)
    return assessed.select(
        *quote_identifiers(assessed.drop(*_SPAN_METRICS).columns), *_SPAN_METRICS
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, preserving all columns."""
    return docs.filter(rules.kept(_build_metrics_column(docs, rules, text_column)))


def _build_metrics_column(
    docs: DataFrame, rules: QualityRules, text_column: str
) -> Column:
    metrics_fn = partial(_compute_metrics, min_span_words=rules.min_span_words)
    return batched_udf(docs.sparkSession, metrics_fn, _METRICS_SCHEMA)(
        to_valid_text(text_column)
    )


def _compute_metrics(texts: pa.Array, min_span_words: int) -> pa.Array:
    words = split_words(texts)
    strings = words.strings()
    char_offsets = lengths_to_offsets(pc.utf8_length(strings).to_numpy())
    starts, lengths = _measure_repeated_spans(strings, words.bounds)

    def compute_coverage(min_words: int, cumulative_weights: np.ndarray) -> np.ndarray:
        """Sum the weights over the union of spans, skipping each span's overlap with the previous one."""
        is_long_enough = lengths >= min_words
        span_starts = starts[is_long_enough]
        span_ends = starts[is_long_enough] + lengths[is_long_enough]
        clipped_starts = np.maximum(span_starts, np.append(0, span_ends)[:-1])
        return row_sums(
            cumulative_weights[span_ends] - cumulative_weights[clipped_starts],
            np.searchsorted(span_starts, words.bounds),
        )

    text_bytes, text_offsets = flatten_bytes(texts)
    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=np.diff(char_offsets[words.bounds]),
        n_symbols=np.diff(
            np.searchsorted(
                np.flatnonzero(isin_bytes(text_bytes, _SYMBOLS)), text_offsets
            )
        ),
        n_dup_lines=_count_duplicate_lines(texts, words),
        n_repeat_words=compute_coverage(_WINDOW_WORDS, np.arange(len(strings) + 1)),
        covered_chars=compute_coverage(min_span_words, char_offsets),
        longest_repeat=reduce_rows(
            np.maximum, lengths, np.searchsorted(starts, words.bounds)
        ),
    )


def _measure_repeated_spans(
    words: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeated word spans.

    All texts can share one suffix array because each has a disjoint alphabet and ends in a unique sentinel.
    """
    text_indices = np.arange(len(offsets) - 1)
    starts, lengths = find_maximal_repeats(
        np.insert(_factorize_per_text(words, offsets), offsets[1:], -1 - text_indices)
    )
    return starts - np.searchsorted(offsets[1:] + text_indices, starts), lengths


def _count_duplicate_lines(texts: pa.Array, words: WordSpans) -> np.ndarray:
    lines = split_words(texts, b"\n")
    has_word = np.searchsorted(
        words.starts, lines.starts + lines.lengths
    ) > np.searchsorted(words.starts, lines.starts)
    is_duplicate = np.ones(len(has_word), bool)
    is_duplicate[
        np.unique(
            _factorize_per_text(lines.strings(), lines.bounds), return_index=True
        )[1]
    ] = False
    return row_sums(has_word & is_duplicate, lines.bounds)


def _factorize_per_text(strings: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Encode strings as integer codes that match only for equal strings within the same text."""
    return (
        offsets_to_row_indices(offsets) * len(strings)
        + strings.dictionary_encode().indices.to_numpy()
    )
