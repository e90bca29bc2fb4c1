"""Naive Bayes model that scores text per language using hashed byte trigrams of its letters."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.arrays import flatten_bytes, to_list_array, row_sums
from tripledger.llm.tasks import prepare_session, iter_batch_slices, to_valid_text

# The standard code for an undetermined language.
UNKNOWN_LANGUAGE = "und"

# Limits the size of the model, which is broadcast. Training on more languages raises an error.
MAX_LANGUAGES = 512

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS

# Minimum probability mass reserved for arbitrary trigrams, such as names and quotations in other scripts.
_FOREIGN_SHARE = 0.02

# Lowercases ASCII letters and maps every other ASCII character to a space.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()


class LetterModel(NamedTuple):
    """Per-language log probabilities of each trigram bucket. The last language is ``und``, which is uniform."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return each text's per-language log likelihoods minus their maximum; all zero if it has no letters."""
        buckets, offsets = _hash_trigrams(texts)
        # Each byte appears in three trigrams, so divide by three to avoid overcounting.
        scores = np.stack(
            [
                row_sums(log_probs.take(buckets), offsets) / 3
                for log_probs in self.log_probabilities
            ],
            axis=1,
        )
        relative_scores = scores - scores.max(axis=1, keepdims=True)
        return to_list_array(
            relative_scores.ravel(), np.arange(len(texts) + 1) * len(self.languages)
        )


def parse_language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as ``en-GB`` or ``DE_at``; null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(tag), r"^\s*([a-z]+)", 1), F.lit(""))


def train_letter_model(
    labelled_df: DataFrame, *, language_column: str = "lang", text_column: str = "text"
) -> LetterModel:
    """Train on trigram counts from rows with a language label. If there are none, the model contains only ``und``."""
    prepare_session(labelled_df.sparkSession)
    label = parse_language_code(to_valid_text(language_column)).alias("language")
    train_df = labelled_df.select(
        label, to_valid_text(text_column).alias("text")
    ).filter(F.col("language") != UNKNOWN_LANGUAGE)
    if train_df.select("language").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{language_column} names more than {MAX_LANGUAGES} languages")
    partial_counts_df = train_df.mapInArrow(
        _count_trigrams, "language string, bucket long, count long"
    )
    totals = (
        partial_counts_df.groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(totals["language"].unique().to_pylist())
    counts = np.zeros((len(languages) + 1, _NUM_BUCKETS))
    language_indices = pc.index_in(
        totals["language"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    # Witten-Bell smoothing: a higher ratio of distinct trigrams reserves more probability mass for unseen ones.
    n_distinct = np.count_nonzero(counts, axis=1, keepdims=True)
    n_trigrams = counts.sum(axis=1, keepdims=True)
    unseen_mass = np.maximum(
        (n_distinct + 1) / (n_distinct + n_trigrams + 1), _FOREIGN_SHARE
    )
    probabilities = (1 - unseen_mass) * counts / np.maximum(
        n_trigrams, 1
    ) + unseen_mass / _NUM_BUCKETS
    # Pad with an extra bucket for word separators, which do not contribute to the score.
    return LetterModel(
        [*languages, UNKNOWN_LANGUAGE],
        np.pad(np.log(probabilities), ((0, 0), (0, 1))).astype(np.float32),
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: defaultdict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NUM_BUCKETS + 1, np.int64)
    )
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for row_slice in iter_batch_slices(texts):
                counts[language] += np.bincount(
                    _hash_trigrams(texts[row_slice])[0], minlength=_NUM_BUCKETS + 1
                )
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts[:_NUM_BUCKETS])
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": bucket_counts[buckets],
            }
        )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte, and the text offsets."""
    data, offsets = flatten_bytes(texts)
    current_bytes = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    prev_bytes = np.roll(current_bytes, 1)
    next_bytes = np.roll(current_bytes, -1)
    is_nonempty = np.diff(offsets) > 0
    prev_bytes[offsets[:-1][is_nonempty]] = next_bytes[offsets[1:][is_nonempty] - 1] = (
        32
    )
    hashes = prev_bytes.astype(np.uint32)
    for byte in (current_bytes, next_bytes):
        hashes <<= 8
        hashes |= byte
    hashes *= np.uint32(0x9E3779B1)
    hashes >>= 32 - _BUCKET_BITS
    return (
        np.maximum(hashes, (current_bytes == 32) * np.uint32(_NUM_BUCKETS)).astype(
            np.int64
        ),
        offsets,
    )
