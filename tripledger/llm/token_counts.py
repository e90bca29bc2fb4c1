"""Exact token counts for documents of any length, computed by aligning overlapping chunks.

A tokenizer uses hundreds of bytes of memory per character and a single thread per text. Large documents are
therefore split into overlapping chunks, which are distributed across the cluster and encoded with offsets. Tokens
near a chunk's edges are unreliable, so adjacent chunks are merged at a *stable boundary* in their overlap, where:

* both chunks start a pre-token at that character (tokens never cross a pre-token boundary);
* both have the same spans and token IDs for the pre-tokens on either side;
* those pre-tokens touch neither edge, and are further from each edge than the length of the longest special token.

Up to such a boundary, the left chunk tokenizes the same as the full text. Left-to-right pre-tokenization carries no
state across it, so the right chunk matches from there on. If any overlap has no stable boundary, the document is
retried with wider overlaps. In the worst case, such as one very long word, it is processed as a single chunk.
"""

from collections.abc import Iterator
from functools import partial, reduce
from os import PathLike

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.tasks import select_id_and_text, batched_udf
from tripledger.llm.vocabulary import TokenSegments, BroadcastTokenizer
from tripledger.operators.sizes import get_shuffle_partitions
from tripledger.scratch import materialize

_WIDENING_FACTOR = 8
_CHUNKS_SCHEMA = "row long, chunk long, is_last boolean, text string"
_ENCODED_SCHEMA = (
    "row long, chunk long, n_tokens long, head map<long, long>, tail map<long, long>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | PathLike,
    *,
    limit: int = 2048,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ID, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and ``n_chunks`` for each input row.

    Counts match encoding the full text without adding special tokens, regardless of chunk and overlap size. Null or
    empty texts have zero tokens. Rows are counted independently, so IDs may be null or duplicated.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and at most half a chunk")
    vocabulary = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    needs_chunking = (F.col("n_bytes") > chunk_chars) & (F.length("text") > chunk_chars)

    count_udf = batched_udf(
        docs.sparkSession,
        partial(_count_unchunked_tokens, vocabulary=vocabulary),
        "long",
    )
    unchunked_columns = count_udf("text").alias("n_tokens"), F.lit(1).cast(
        "long"
    ).alias("n_chunks")
    counts = [texts.filter(~needs_chunking).select("id", "n_bytes", *unchunked_columns)]

    pending = materialize(
        texts.filter(needs_chunking).withColumn("row", F.monotonically_increasing_id())
    )
    while True:
        merged = materialize(
            _merge_chunk_counts(
                _encode_chunks(pending, vocabulary, chunk_chars, overlap_chars)
            )
        )
        counts.append(
            pending.join(merged.filter("aligned"), "row").select(
                "id", "n_bytes", "n_tokens", "n_chunks"
            )
        )
        unaligned = merged.filter("NOT aligned")
        if unaligned.isEmpty():
            break
        pending = materialize(pending.join(unaligned, "row", "left_semi"))
        overlap_chars *= _WIDENING_FACTOR
        chunk_chars = max(chunk_chars, 4 * overlap_chars)

    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    all_counts = reduce(DataFrame.unionByName, counts)
    return all_counts.select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", over_limit, "n_chunks"
    )


def _count_unchunked_tokens(
    texts: pa.Array, vocabulary: BroadcastTokenizer
) -> pa.Array:
    return pa.array(np.diff(vocabulary.encoder().encode(texts).bounds))


def _encode_chunks(
    texts: DataFrame, vocabulary: BroadcastTokenizer, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and, per overlap boundary, the number of tokens to drop if merged there."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_id, value in zip(batch["row"].to_pylist(), batch["text"]):
                text = value.as_py()
                for chunk, start in enumerate(
                    range(0, max(len(text) - overlap, 1), chunk_chars - overlap)
                ):
                    end = start + chunk_chars
                    record = {
                        "row": row_id,
                        "chunk": chunk,
                        "is_last": end >= len(text),
                        "text": text[start:end],
                    }
                    yield pa.RecordBatch.from_pylist([record])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        map_type = pa.map_(pa.int64(), pa.int64())
        margin = max(map(len, encoder.special_strings), default=0)
        for batch in batches:
            token_counts, heads, tails = [], [], []
            for chunk, is_last, text in zip(
                batch["chunk"].to_pylist(), batch["is_last"].to_pylist(), batch["text"]
            ):
                segments = encoder.encode_units(text.as_py())
                tail = _iter_overlap_boundaries(
                    segments, chunk_chars - overlap, overlap, margin
                )
                token_counts.append(len(segments.ids))
                heads.append(
                    list(_iter_overlap_boundaries(segments, 0, overlap, margin))
                    if chunk
                    else None
                )
                tails.append(
                    None
                    if is_last
                    else [
                        (digest, len(segments.ids) - n_before)
                        for digest, n_before in tail
                    ]
                )
            columns = {
                "n_tokens": token_counts,
                "head": pa.array(heads, map_type),
                "tail": pa.array(tails, map_type),
            }
            yield pa.record_batch(
                {"row": batch["row"], "chunk": batch["chunk"], **columns}
            )

    chunks = texts.select("row", "text").mapInArrow(split_into_chunks, _CHUNKS_SCHEMA)
    return chunks.repartition(get_shuffle_partitions(texts), "row", "chunk").mapInArrow(
        encode, _ENCODED_SCHEMA
    )


def _iter_overlap_boundaries(
    segments: TokenSegments, start: int, overlap: int, margin: int
) -> Iterator[tuple[int, int]]:
    """For each interior boundary, yield a hash of its position and adjacent pre-tokens, and its token offset."""
    first, stop = np.searchsorted(
        segments.first_chars, [start + margin + 1, start + overlap - margin]
    )
    for i in range(max(first, 1) + 1, min(stop, len(segments.first_chars) - 1) - 1):
        left, boundary, right = segments.first_tokens[i - 1 : i + 2].tolist()
        char_offsets = segments.first_chars[i - 1 : i + 2] - start
        if char_offsets[0] < char_offsets[1] < char_offsets[2]:
            yield xxhash.xxh3_64_intdigest(
                char_offsets.tobytes() + segments.ids[left:right].tobytes()
            ) >> 1, boundary


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum tokens per document, excluding overlap duplicates, and flag whether every overlap has a stable boundary."""
    overlap_sides = chunks.selectExpr(
        "row",
        """inline(array(
            named_struct('seam', chunk, 'n_tokens', n_tokens, 'head', head, 'tail', NULL),
            named_struct('seam', chunk + 1, 'n_tokens', NULL, 'head', NULL, 'tail', tail)))""",
    )
    agg_exprs = (
        F.any_value(name, True).alias(name) for name in ("n_tokens", "head", "tail")
    )
    overlaps = (
        overlap_sides.groupBy("row", "seam")
        .agg(*agg_exprs)
        .filter("n_tokens IS NOT NULL")
    )
    stable_boundary = F.array_min(
        F.array_intersect(F.map_keys("head"), F.map_keys("tail"))
    )
    n_dropped = F.when(F.col("seam") == 0, 0).otherwise(
        F.col("head")[stable_boundary] + F.col("tail")[stable_boundary]
    )
    return overlaps.groupBy("row").agg(
        F.sum(F.col("n_tokens") - n_dropped).alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        F.bool_and(n_dropped.isNotNull()).alias("aligned"),
    )
