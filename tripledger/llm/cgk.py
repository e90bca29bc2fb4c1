"""Approximate passage search by word-level edit distance, using the CGK embedding and bit-sampling LSH.

The embedding follows Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding and computing edit
distance in the low distance regime" (2016). At each step, a random walk emits the current word and advances by a
random bit derived from the step and the word. Walks over similar sequences resynchronize after each edit, so a small
edit distance maps to a small Hamming distance. As in Zhang and Zhang, "EmbedJoin" (2017), each hash table is keyed by
a few sampled positions of one walk. The number of walks is calibrated by simulation to reach the target recall.
"""

import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from tripledger.llm.arrays import lengths_to_offsets, mix64, concat_ranges

# Items are split into pieces of up to 64 words. Each piece uses the largest window size that fits within it.
_PIECE_WORDS = 64
_WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 27, 33, 40, 48, 58)

_SAMPLED_PLACES = 3
_TABLES_PER_WALK = 4
_MAX_WALKS = 4096
_TRIALS = 2000
_EMBEDDING_BATCH_SIZE = 1 << 20


class Match(NamedTuple):
    """An item's best match in a text, with its edit distance and exclusive end offset in words."""

    item: int
    distance: int
    end: int


class HashFilter:
    """A Bloom-style membership filter for 64-bit hashes, with no false negatives and few false positives."""

    def __init__(self, hashes: np.ndarray):
        self._shift = 64 - min(max((128 * len(hashes)).bit_length(), 10), 24)
        self._present = np.zeros(1 << (64 - self._shift), bool)
        self._present[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for hashes that are definitely not in the set."""
        return self._present.take((hashes >> self._shift).view(np.int64))


class RandomWalkHasher:
    """Computes LSH keys for fixed-size windows by sampling positions from random-walk embeddings."""

    def __init__(self, size: int, walk_ids: range):
        self.size, self._steps = size, 2 * size
        rngs = [np.random.default_rng([size, walk_id]) for walk_id in walk_ids]
        shape = (_TABLES_PER_WALK, _SAMPLED_PLACES)
        self._coins = np.stack(
            [rng.integers(1 << 32, size=self._steps, dtype=np.uint32) for rng in rngs],
            axis=1,
        )
        # Sample one position from each third of the walk so that samples rarely land on the same word.
        strata_offsets = np.concatenate(
            [rng.random(shape) for rng in rngs]
        ) + np.arange(_SAMPLED_PLACES)
        self._places = (strata_offsets * self._steps / _SAMPLED_PLACES).astype(np.int64)
        self._weights = (
            np.concatenate(
                [rng.integers(1 << 64, size=shape, dtype=np.uint64) for rng in rngs]
            )
            | 1
        )
        self.windows_at_once = max(1, _EMBEDDING_BATCH_SIZE // self._coins.size)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed windows of word hashes as a (step, walk, window) array, zero-padded past the end of each window."""
        padded = np.zeros((len(windows), self.size + 1), np.uint32)
        padded[:, :-1] = (windows >> 32) | 1
        pointers = np.tile(
            np.arange(len(windows)) * (self.size + 1), (self._coins.shape[1], 1)
        )
        embedded = np.empty((self._steps, *pointers.shape), np.uint32)
        for symbols, multipliers in zip(embedded, self._coins):
            padded.take(pointers, out=symbols, mode="clip")
            pointers += (symbols * multipliers[:, None]) >> 31
        return embedded

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH keys as a (table, window) array."""
        walk_indices = np.arange(len(self._places)) // _TABLES_PER_WALK
        sampled = self.embed(windows)[self._places, walk_indices[:, None]]
        return (sampled * self._weights[:, :, None]).sum(axis=1)


@lru_cache(maxsize=1024)
def walks_for_recall(size: int, edits: int, recall: float) -> int:
    """Estimate by simulation the minimum number of walks that reaches ``recall`` after ``edits`` random edits.

    Each trial tests a single window. A real search also tests windows shifted by a word, so actual recall is higher.
    """
    rng = np.random.default_rng([size, edits])
    originals = rng.integers(1 << 64, size=(_TRIALS, size), dtype=np.uint64)
    edited, positions = originals, np.arange(size)
    for _ in range(edits):
        edit_pos = rng.integers(size, size=(_TRIALS, 1))
        shift = rng.integers(-1, 2, size=(_TRIALS, 1))
        indices = np.where(
            (positions == edit_pos) & (shift <= 0),
            size,
            positions + shift * (positions >= edit_pos),
        )
        new_words = rng.integers(1 << 64, size=(_TRIALS, 1), dtype=np.uint64)
        edited = np.take_along_axis(np.hstack([edited, new_words]), indices, axis=1)
    for walk_id in range(_MAX_WALKS):
        hasher = RandomWalkHasher(size, range(walk_id, walk_id + 1))
        missed = (hasher.keys(originals) != hasher.keys(edited)).all(axis=0)
        originals = originals[missed]
        edited = edited[missed]
        if len(originals) <= (1 - recall) * _TRIALS:
            return walk_id + 1
    raise ValueError(
        f"{_MAX_WALKS} walks do not reach a recall of {recall} with {edits} edits in {size} words"
    )


class _Piece(NamedTuple):
    item: int
    offset: int
    edits: int


class _WindowIndex:
    """An LSH index over pieces that share a window size."""

    def __init__(
        self,
        size: int,
        pieces: list[_Piece],
        items: Sequence[np.ndarray],
        recall: float,
    ):
        self.size = size
        self.edits = max(piece.edits for piece in pieces)
        self._hasher = RandomWalkHasher(
            size, range(walks_for_recall(size, self.edits, recall))
        )
        words = np.stack(
            [items[piece.item][piece.offset : piece.offset + size] for piece in pieces]
        )
        step = self._hasher.windows_at_once
        keys = np.hstack(
            [self._hasher.keys(words[i : i + step]) for i in range(0, len(words), step)]
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = (order % len(pieces)).astype(np.int32)
        self._pieces = np.array(pieces)
        self._filter = HashFilter(keys)

    def collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (window start, item index, piece offset) for each window and piece that share an LSH key."""
        for i in range(0, len(starts), self._hasher.windows_at_once):
            batch = starts[i : i + self._hasher.windows_at_once]
            keys = self._hasher.keys(
                words[batch[:, None] + np.arange(self.size)]
            ).ravel()
            hits = np.flatnonzero(self._filter.may_hold(keys))
            left = np.searchsorted(self._keys, keys[hits])
            counts = np.searchsorted(self._keys, keys[hits], "right") - left
            pairs = (
                np.repeat(hits % len(batch), counts) * len(self._pieces)
                + self._owners[concat_ranges(left, counts)]
            )
            window_ids, piece_ids = np.divmod(np.unique(pairs), len(self._pieces))
            yield from zip(
                batch[window_ids].tolist(), *self._pieces[piece_ids, :2].T.tolist()
            )


class PassageIndex:
    """An index for fuzzy matching of items in texts. Both are sequences of 64-bit word hashes."""

    def __init__(
        self, items: Sequence[np.ndarray], max_edit_percent: int, recall: float
    ):
        self._items = items
        self._edits = [len(words) * max_edit_percent // 100 for words in items]
        pieces_by_size = defaultdict(list)
        for item, words in enumerate(items):
            # By the pigeonhole principle, at least one piece has no more than the average number of edits.
            n_pieces = -(-len(words) // _PIECE_WORDS)
            stride = len(words) // n_pieces
            size = max(size for size in _WINDOW_SIZES if size <= stride)
            pieces_by_size[size] += [
                _Piece(item, i * stride, self._edits[item] // n_pieces)
                for i in range(n_pieces)
            ]
        self._indexes = [
            _WindowIndex(size, pieces, items, recall)
            for size, pieces in pieces_by_size.items()
        ]
        self._word_pairs = HashFilter(
            np.concatenate([_hash_bigrams(words) for words in items])
        )

    def search(self, words: np.ndarray, offsets: np.ndarray) -> list[list[Match]]:
        """Return each text's matches within the per-item edit limits, closest first. Distances are exact."""
        text_offsets = offsets.tolist()
        candidates = defaultdict(set)
        # Pad each text: a passage with deletions is shorter than its window, which may run past the end of the text.
        padding = _WINDOW_SIZES[-1] * np.arange(len(offsets))
        padded = np.zeros(offsets[-1] + padding[-1], np.uint64)
        padded[concat_ranges((offsets + padding)[:-1], np.diff(offsets))] = words
        padded_offsets = (offsets + padding).tolist()
        cumulative_hits = lengths_to_offsets(
            self._word_pairs.may_hold(_hash_bigrams(padded)) & (padded[1:] > 0)
        ).astype(np.int32)
        for index in self._indexes:
            window_starts = _find_candidate_windows(
                cumulative_hits, index.size, index.edits
            )
            for start, item, offset in index.collisions(padded, window_starts):
                text_idx = bisect.bisect_right(padded_offsets, start) - 1
                candidates[text_idx, item].add(
                    start - padded_offsets[text_idx] - offset
                )

        matches_by_text: list[list[Match]] = [[] for _ in text_offsets[1:]]
        for (text_idx, item), starts in candidates.items():
            text_words, edits = (
                words[text_offsets[text_idx] : text_offsets[text_idx + 1]],
                self._edits[item],
            )
            regions = _merge_regions(
                sorted(starts), edits, len(self._items[item]) + edits
            )
            distance, end = min(
                _find_closest_in_range(self._items[item], text_words, *region)
                for region in regions
            )
            if distance <= edits:
                matches_by_text[text_idx].append(Match(item, distance, end))
        return [
            sorted(matches, key=lambda match: (match.distance, match.item))
            for matches in matches_by_text
        ]


def find_closest_passage(item: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from ``item`` to any passage of ``text``, and the earliest such end offset.

    Uses the bit-parallel algorithm of Myers (1999), which stores each distance matrix column as +1/-1 delta vectors.
    """
    position_masks: defaultdict[object, int] = defaultdict(int)
    for position, word in enumerate(item):
        position_masks[word] |= 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    v_pos, v_neg, distance = full_mask, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        equal = position_masks.get(word, 0) | v_neg
        diag_zero = (((equal & v_pos) + v_pos) ^ v_pos) | equal
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _find_closest_in_range(
    item: np.ndarray, text: np.ndarray, start: int, stop: int
) -> tuple[int, int]:
    distance, end = find_closest_passage(item.tolist(), text[start:stop].tolist())
    return distance, start + end


def _merge_regions(starts: list[int], before: int, after: int) -> list[list[int]]:
    """Expand sorted positions into ``[start - before, start + after)`` intervals and merge those that overlap."""
    regions: list[list[int]] = []
    for start in starts:
        if not regions or start - before > regions[-1][1]:
            regions.append([max(start - before, 0), 0])
        regions[-1][1] = start + after
    return regions


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return mix64(words[:-1]) + words[1:]


def _find_candidate_windows(
    cumulative_hits: np.ndarray, size: int, edits: int
) -> np.ndarray:
    """Return the starts of windows with enough bigram hits. An edit breaks at most two bigrams, so no match is lost."""
    hit_counts = (
        cumulative_hits[size - 1 :] - cumulative_hits[: len(cumulative_hits) - size + 1]
    )
    return np.flatnonzero(hit_counts >= size - 1 - 2 * edits)
