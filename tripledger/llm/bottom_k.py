"""Shingling, bottom-k sketches and near-duplicate clustering within a bounded block of texts.

All shingles are hashed with one function, and a set's sketch is its k smallest hashes. The k smallest hashes
across two sketches are a random sample of the sets' union, so the fraction present in both sketches estimates the
Jaccard similarity (Broder, "On the resemblance and containment of documents", 1997).
"""

import itertools
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripledger.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
)
from tripledger.llm.words import split_words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch accuracy settings for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 75
    """Minimum Jaccard similarity of a near-duplicate pair, as a percentage."""
    sketch_size: int = 64
    miss_rate: float = 1e-6
    """False negative rate of the sketch filter at the similarity threshold. It drops sharply above the threshold."""

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.min_overlap < 1
        ):
            raise ValueError(
                f"sketches of this size cannot keep to this miss rate: {self}"
            )

    @cached_property
    def min_overlap(self) -> int:
        """Number of shared hashes to require in a full union sketch without exceeding ``miss_rate``."""
        size = self.sketch_size
        prob = self.min_percent / 100
        pmf = (
            math.comb(size, count) * prob**count * (1 - prob) ** (size - count)
            for count in range(size)
        )
        return sum(cdf <= self.miss_rate for cdf in itertools.accumulate(pmf))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A short, non-empty text yields one shingle."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    offsets = lengths_to_offsets(np.maximum(word_counts, shingle_words))
    padded_hashes = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
    shingles = np.zeros(offsets[-1], np.uint64)
    for position in range(shingle_words):
        shingles *= _MULTIPLIER
        shingles += padded_hashes[position : position + len(shingles)]
    shingles = mix64(shingles)
    sizes = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return [
        _distinct(shingles[start : start + size])
        for start, size in zip(offsets.tolist(), sizes.tolist())
    ]


def cluster_block(
    sets: list[np.ndarray],
    labels: np.ndarray,
    rule: SimilarityConfig,
    probes: int | None = None,
) -> np.ndarray:
    """Cluster near-duplicate sets and return the smallest label in each set's cluster. Sets must be non-empty.

    If ``probes`` is given, only the first ``probes`` sets are compared with the rest. Pairs already in the same
    cluster are skipped, so a block of near duplicates needs only one exact comparison per set.
    """
    sketches = [values[: rule.sketch_size] for values in sets]
    sizes = np.array([len(values) for values in sets])
    offsets = lengths_to_offsets(np.array([len(sketch) for sketch in sketches]))
    hashes = np.concatenate(sketches)
    set_indices = offsets_to_row_indices(offsets)
    sort_order = np.argsort(hashes)
    sorted_hashes = hashes[sort_order]

    labels = labels.copy()
    for i in range(len(sets) - 1 if probes is None else probes):
        eligible = 100 * np.minimum(sizes, sizes[i]) >= rule.min_percent * np.maximum(
            sizes, sizes[i]
        )
        eligible &= labels != labels[i]
        eligible[: probes or i] = False
        if not eligible.any():
            continue
        starts = np.searchsorted(sorted_hashes, sketches[i])
        postings = sort_order[
            concat_ranges(
                starts, np.searchsorted(sorted_hashes, sketches[i], "right") - starts
            )
        ]
        overlaps = np.bincount(set_indices[postings], minlength=len(sets))
        candidates = np.flatnonzero(
            eligible & (overlaps >= _needed(sizes + sizes[i] - overlaps, rule))
        )
        for j in _filter_by_estimated_jaccard(
            sketches[i], candidates, hashes, offsets, rule
        ):
            if labels[j] != labels[i] and _meets_jaccard_threshold(
                sets[i], sets[j], rule.min_percent
            ):
                min_label, max_label = sorted(labels[[i, j]])
                labels[labels == max_label] = min_label
    return labels


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _needed(union_sizes: np.ndarray, rule: SimilarityConfig) -> np.ndarray:
    """Return the overlap required for a match. For unions below the sketch size, the sketches are the full sets."""
    return np.where(
        union_sizes < rule.sketch_size,
        -(-union_sizes * rule.min_percent // 100),
        rule.min_overlap,
    )


def _filter_by_estimated_jaccard(
    sketch: np.ndarray,
    candidates: np.ndarray,
    hashes: np.ndarray,
    offsets: np.ndarray,
    rule: SimilarityConfig,
) -> list[int]:
    """Return the candidates whose union sketch with ``sketch`` has enough shared hashes, most similar first."""
    if not len(candidates):
        return []
    ranks = np.arange(rule.sketch_size)
    lengths = np.diff(offsets)[candidates]
    candidate_sketches = hashes.take(offsets[candidates, None] + ranks, mode="clip")
    insertion_points = np.searchsorted(sketch, candidate_sketches)
    is_shared = (sketch.take(insertion_points, mode="clip") == candidate_sketches) & (
        ranks < lengths[:, None]
    )
    union_ranks = ranks + insertion_points - (np.cumsum(is_shared, axis=1) - 1)
    overlaps = (is_shared & (union_ranks < rule.sketch_size)).sum(axis=1)
    meets_threshold = overlaps >= _needed(
        len(sketch) + lengths - is_shared.sum(axis=1), rule
    )
    return candidates[meets_threshold][np.argsort(-overlaps[meets_threshold])].tolist()


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, min_percent: int
) -> bool:
    intersection_size = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * intersection_size >= min_percent * (
        len(left) + len(right) - intersection_size
    )
