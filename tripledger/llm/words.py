"""Vectorized word splitting and hashing, with words represented as UTF-8 byte spans."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tripledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
)

WHITESPACE = b" \t\n\v\f\r"

# Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Spans up to this length use vectorized hashing, eight bytes per step. Longer spans are hashed individually.
_SHORT_SPAN_BYTES = 32


class WordSpans(NamedTuple):
    """Word ``i`` spans ``lengths[i]`` bytes of ``data`` from ``starts[i]``. Text ``t`` starts at word ``bounds[t]``."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.lengths)
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> WordSpans:
    """Split texts into non-empty words on the given ASCII separators."""
    data, text_offsets = flatten_bytes(texts)
    in_word = ~isin_bytes(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return WordSpans(
        data, in_word, starts, lengths, np.searchsorted(starts, text_offsets)
    )


def isin_bytes(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``values``."""
    lookup_table = bytes(byte in values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    u64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = mix64(
        mix64(lengths.astype(np.uint64))
        ^ (u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                u64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), lengths[pending].tolist())
    hashes[pending] = np.array(
        [xxhash.xxh3_64_intdigest(data[pos : pos + size]) for pos, size in spans],
        np.uint64,
    )
    return hashes
