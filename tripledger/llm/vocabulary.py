"""Pretrained tokenizers for Spark tasks: ``tokenizers`` for .json files, ``sentencepiece`` for .model files."""

from __future__ import annotations

import itertools
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    batch_by_size,
)
from tripledger.llm.tasks import prepare_session
from tripledger.llm.words import hash_spans, isin_bytes

# Caps the broadcast size.
MAX_FILE_BYTES = 64 << 20

# Each worker caches up to 2**21 segments, backed by a pool of this many token IDs.
_SLOT_BITS, _POOL_IDS = 21, 1 << 23

# The tokenizers library uses on the order of 100 bytes of memory per input byte in a call.
_ENCODING_BATCH_SIZE = 1 << 12

_LETTERS = bytes(byte for byte in range(128) if chr(byte).isalpha())

# Lead bytes of all UTF-8 characters that may be whitespace.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"

# One sample from each character class that pre-tokenizer patterns distinguish.
_CHARACTER_CLASS_SAMPLES = (
    "s",
    "A",
    "é",
    "7",
    "'",
    ".",
    ",",
    " ",
    "\n",
    "\N{COMBINING ACUTE ACCENT}",
)


class TokenBatch(NamedTuple):
    """Concatenated token IDs for a batch of texts, with the offsets that delimit each text."""

    ids: np.ndarray
    bounds: np.ndarray


class TokenSegments(NamedTuple):
    """Token IDs for one text, with each segment's token and character offsets. Tokens never span segments."""

    ids: np.ndarray
    first_tokens: np.ndarray
    first_chars: np.ndarray


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the tokenizer file's path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


class BroadcastTokenizer:
    """A tokenizer file that is read on the driver and broadcast, so executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        path = Path(path)
        if (
            path.suffix not in (".json", ".model")
            or path.stat().st_size > MAX_FILE_BYTES
        ):
            raise ValueError(
                f"{path} is not a .json or .model file of up to {MAX_FILE_BYTES} bytes"
            )
        prepare_session(spark)
        self._file = spark.sparkContext.broadcast(
            _TokenizerFile(path.suffix, path.read_bytes())
        )

    def encoder(self) -> JsonEncoder | PieceEncoder:
        """Return this process's encoder. Workers cache it across tasks until a task does not use this broadcast."""
        return self._file.value.encoder


@dataclass
class _TokenizerFile:
    suffix: str
    content: bytes

    @cached_property
    def encoder(self) -> JsonEncoder | PieceEncoder:
        return (
            JsonEncoder(self.content)
            if self.suffix == ".json"
            else PieceEncoder(self.content)
        )


class JsonEncoder:
    """Caching encoder that matches ``tokenizers`` output without adding special tokens, truncating or padding.

    Most words in a corpus repeat, so texts are split at boundaries the tokenizer would use anyway and segments are
    cached by 64-bit hash. Only cache misses are passed to the library. If the tokenizer does not split at those
    boundaries, texts are encoded whole.
    """

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.size = self._tokenizer.get_vocab_size()
        self.special_strings = [token.content for token in added_tokens]
        self._not_after_cut = _WHITESPACE_LEAD_BYTES + bytes(
            text.encode()[0] for text in self.special_strings
        )
        self._may_cut = not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        self._may_cut = self._may_cut and self._cuts_alike()
        self._hashes = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._spans = np.zeros((1 << _SLOT_BITS, 2), np.int32)
        self._pool = np.empty(_POOL_IDS, np.int32)
        self._used = 0

    def encode(self, texts: pa.Array) -> TokenBatch:
        """Encode a batch of texts into token IDs."""
        data, text_offsets = flatten_bytes(texts)
        segment_offsets = self._cuts(data, text_offsets)
        if self._used > _POOL_IDS - len(data):
            self._hashes[:], self._used = 0, 0
        hashes = hash_spans(data, segment_offsets[:-1], np.diff(segment_offsets))
        slots = (hashes >> (64 - _SLOT_BITS)).astype(np.int64)
        spans = self._spans.take(slots, axis=0)
        cache_misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        unique_misses = cache_misses[first_indices]
        new_spans = self._add_to_pool(
            to_binary_array(data, segment_offsets).view(pa.string()).take(unique_misses)
        )
        spans[cache_misses] = new_spans[inverse]
        self._hashes[slots[unique_misses]], self._spans[slots[unique_misses]] = (
            hashes[unique_misses],
            new_spans,
        )
        ids = self._pool[concat_ranges(spans[:, 0], spans[:, 1])]
        return TokenBatch(
            ids,
            lengths_to_offsets(spans[:, 1])[
                np.searchsorted(segment_offsets, text_offsets)
            ],
        )

    def encode_units(self, text: str) -> TokenSegments:
        """Encode a text and return its token IDs with pre-token offsets."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        first_tokens = np.flatnonzero(
            np.diff(np.array(encoding.word_ids, np.int64), prepend=-1)
        )
        first_chars = [
            encoding.token_to_chars(token)[0] for token in first_tokens.tolist()
        ]
        return TokenSegments(
            np.array(encoding.ids, np.int32),
            first_tokens,
            np.array(first_chars, np.int64),
        )

    def decode(self, ids: list[int]) -> str:
        """Decode token IDs into text."""
        return self._tokenizer.decode(ids, skip_special_tokens=False)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find splits: text boundaries, the last space or newline before a word, and periods or commas after letters."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut and len(data):
            is_boundary[:-2] = isin_bytes(data[:-1], b" \n") & ~isin_bytes(
                data[1:], self._not_after_cut
            )
            is_boundary[text_offsets[1:] - 1] = False
            is_boundary[1:-1] |= isin_bytes(data[:-1], _LETTERS) & isin_bytes(
                data[1:], b".,"
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _cuts_alike(self) -> bool:
        """Check that splitting preserves special tokens and the pre-tokenization of all character class trigrams."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        def split_segments(text: str) -> list[str]:
            data, offsets = flatten_bytes(pa.array([text]))
            return (
                to_binary_array(data, self._cuts(data, offsets))
                .view(pa.string())
                .to_pylist()
            )

        if pre_tokenizer is None or any(
            len(split_segments(text)) > 1 for text in self.special_strings
        ):
            return False
        sample = "".join(
            itertools.chain.from_iterable(
                itertools.product(_CHARACTER_CLASS_SAMPLES, repeat=3)
            )
        )
        return pre_tokenize(sample) == [
            piece
            for segment in split_segments(sample)
            for piece in pre_tokenize(segment)
        ]

    def _add_to_pool(self, segments: pa.Array) -> np.ndarray:
        """Encode segments into the pool and return each segment's pool offset and token count."""
        base_offset = self._used
        counts = np.zeros(len(segments), np.int64)
        for row_slice in batch_by_size(
            np.diff(flatten_bytes(segments)[1]), _ENCODING_BATCH_SIZE
        ):
            ids, offsets = self._encode_apart(segments[row_slice].to_pylist())
            counts[row_slice] = np.diff(offsets)
            start, self._used = self._used, self._used + len(ids)
            if self._used > len(self._pool):
                self._pool = np.resize(self._pool, 2 * self._used)
            self._pool[start : self._used] = ids
        return np.stack([base_offset + lengths_to_offsets(counts)[:-1], counts], axis=1)

    def _encode_apart(self, segments: list[str]) -> TokenBatch:
        """Encode segments independently, joining them with a special token where possible to reduce call overhead."""
        if self._may_cut and self.special_strings:
            separator = min(self.special_strings, key=len)
            [encoding] = self._tokenizer.encode_batch_fast(
                [separator.join(segments)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            separator_indices = np.flatnonzero(
                ids == self._tokenizer.token_to_id(separator)
            )
            if len(separator_indices) == len(segments) - 1:
                ends = np.append(separator_indices, len(ids)) - np.arange(len(segments))
                return TokenBatch(np.delete(ids, separator_indices), np.append(0, ends))
        return _concatenate_token_ids(
            [
                self._tokenizer.encode(segment, add_special_tokens=False).ids
                for segment in segments
            ]
        )


class PieceEncoder:
    """Encoder backed by ``sentencepiece``. Adds no BOS or EOS and treats special token strings as plain text."""

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        self.size = self._processor.get_piece_size()
        self.special_strings: list[str] = []

    def encode(self, texts: pa.Array) -> TokenBatch:
        """Encode a batch of texts into token IDs."""
        return _concatenate_token_ids(
            [self._processor.encode(text) for text in texts.to_pylist()]
        )

    def encode_units(self, text: str) -> TokenSegments:
        """Encode a text and return its token IDs with word offsets. Each word includes its leading spaces."""
        ids = self._processor.encode(text)
        pieces = self._processor.id_to_piece(ids)
        is_start = [
            curr.startswith("▁") and not prev.endswith("▁")
            for prev, curr in zip(["", *pieces], pieces)
        ]
        first_chars = [
            i - 1
            for i, (prev, curr) in enumerate(zip(f"_ {text}", f" {text}"))
            if curr == " " != prev
        ]
        if sum(is_start) != len(first_chars):
            # The model normalized the whitespace, so offsets are unknown. Treat the whole text as one segment.
            return TokenSegments(
                np.array(ids, np.int32), np.zeros(1, np.int64), np.zeros(1, np.int64)
            )
        return TokenSegments(
            np.array(ids, np.int32),
            np.flatnonzero(is_start),
            np.array(first_chars, np.int64),
        )

    def decode(self, ids: list[int]) -> str:
        """Decode token IDs into text."""
        return self._processor.decode(ids)


def _concatenate_token_ids(sequences: list[list[int]]) -> TokenBatch:
    ids = np.fromiter(itertools.chain.from_iterable(sequences), np.int32)
    return TokenBatch(
        ids,
        lengths_to_offsets(
            np.array([len(sequence) for sequence in sequences], np.int64)
        ),
    )
