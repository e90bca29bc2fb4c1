"""Pack tokenized documents into fixed-length sequences using hierarchical best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling",
2024). The pieces are hash-partitioned across the leaves of a tree, so every leaf gets the same length distribution.
Each node runs best-fit decreasing and closes the bins that are nearly full. Underfilled bins become items in the
parent node, which repacks them with those of its other children. No node holds much more than ``node_rows`` pieces.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.columns import column, quote_identifiers
from tripledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    to_struct_array,
)
from tripledger.llm.tasks import apply_to_groups, select_id_and_text, batched_udf
from tripledger.llm.vocabulary import BroadcastTokenizer
from tripledger.operators.hot_keys import join_lookup
from tripledger.scratch import materialize

_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"

# Sequence id layout, from high to low bits: tree level, node index, bin index within the node.
_NODE_BITS, _BIN_BITS = 30, 27


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str | PathLike,
    *,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity`` tokens; the first may be shorter.

    Output columns: the id, zero-based ``piece``, ``start`` in the document, ``length``, and ``ids`` as little-endian
    32-bit integers. Null or empty text yields one piece with only the end token. Duplicate rows yield duplicate pieces.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    split_fn = partial(
        _tokenize_and_split,
        vocabulary=BroadcastTokenizer(docs.sparkSession, tokenizer),
        capacity=capacity,
        end_id=end_id,
    )
    pieces = batched_udf(docs.sparkSession, split_fn, _PIECES_SCHEMA)("text")
    return select_id_and_text(docs, id_column, text_column).select(
        F.col("id").alias(id_column), F.inline(pieces)
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int,
    key: Sequence[str] = ("doc_id", "piece"),
    full_share: float = 0.99,
    node_rows: int = 16_384,
    fan_in: int = 4,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, replacing input columns of those names.

    Every row is assigned once, offsets are contiguous, and no sequence exceeds ``capacity``. Each row's ``length``
    must be from 1 to ``capacity``. ``key`` partitions the rows and breaks ties, so the result is independent of the
    input partitioning; it may be null or duplicated. A bin is closed once its fill ratio reaches ``full_share``. If
    the parent cannot hold all underfilled bins, it takes the emptiest and the rest are closed as they are.
    """
    if fan_in < 2 or node_rows < fan_in:
        raise ValueError(
            "a node must have at least two children and room for a row of each"
        )
    is_valid_length = F.col("length").between(1, capacity)
    length = F.when(is_valid_length, F.col("length")).otherwise(
        F.raise_error(F.lit(f"lengths must be from 1 to {capacity}"))
    )
    rows = materialize(
        pieces.select(
            F.struct(
                *quote_identifiers(pieces.drop("sequence_id", "offset").columns)
            ).alias("piece"),
            length.cast("long").alias("length"),
            F.xxhash64(*map(column, key), "length").alias("rank"),
            F.monotonically_increasing_id().alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
            F.lit(False).alias("closed"),
        )
    )
    n_nodes = max(1, math.ceil(rows.count() / node_rows))
    rows = _assign_leaf_nodes(rows, n_nodes)
    closed_by_level = []
    for level in itertools.count():
        parent_row_limit = node_rows // fan_in if n_nodes > 1 else 0
        pack_fn = partial(
            _pack_node,
            level=level,
            capacity=capacity,
            full=full_share * capacity,
            parent_room=parent_row_limit,
        )
        rows = materialize(
            apply_to_groups(
                rows.repartitionById(n_nodes, "node").groupBy("node"),
                pack_fn,
                rows.schema,
            )
        )
        closed_by_level.append(rows.filter("closed"))
        if n_nodes == 1:
            return reduce(DataFrame.unionByName, closed_by_level).select(
                "piece.*", "sequence_id", "offset"
            )
        n_nodes = math.ceil(n_nodes / fan_in)
        rows = rows.filter("NOT closed").withColumn("node", F.col("node") % n_nodes)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the ``piece_lengths`` for an attention mask."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place items, longest first, into the fullest bin that fits them, and return each item's bin and offset."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_free_space: defaultdict[int, list[int]] = defaultdict(list)
    free_space_mask, n_bins = (
        0,
        0,
    )  # Bit r of the mask is set while some bin has space for exactly r more tokens.
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            best_bin = n_bins
            n_bins = n_bins + 1
        bins[item], offsets[item] = best_bin, capacity - free_space
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _tokenize_and_split(
    texts: pa.Array, vocabulary: BroadcastTokenizer, capacity: int, end_id: int
) -> pa.Array:
    tokens = vocabulary.encoder().encode(texts)
    token_ids = np.insert(tokens.ids, tokens.bounds[1:], end_id).astype("<u4")
    doc_lengths = np.diff(tokens.bounds) + 1
    offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_row_indices(offsets)
    piece_indices = np.arange(offsets[-1]) - offsets[doc_indices]
    ends = (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    token_ids = to_binary_array(token_ids, lengths_to_offsets(lengths))
    return to_list_array(
        to_struct_array(
            piece=piece_indices.astype(np.int32),
            start=ends - lengths,
            length=lengths,
            ids=token_ids,
        ),
        offsets,
    )


def _assign_leaf_nodes(rows: DataFrame, n_leaves: int) -> DataFrame:
    """Assign each row a leaf ``node`` by key hash. Rows with duplicate keys hash their materialized row ids instead."""
    duplicate_keys = materialize(rows.groupBy("rank").count().filter("count > 1"))
    if duplicate_keys.isEmpty():
        return rows.withColumn("node", F.pmod("rank", F.lit(n_leaves)).cast("int"))
    partition_hash = F.when(F.col("count").isNull(), F.col("rank")).otherwise(
        F.xxhash64("sequence_id")
    )
    with_counts = join_lookup(rows, duplicate_keys, ["rank"], "left")
    return with_counts.withColumn(
        "node", F.pmod(partition_hash, F.lit(n_leaves)).cast("int")
    ).drop("count")


def _pack_node(
    rows: pa.Table, *, level: int, capacity: int, full: float, parent_room: int
) -> pa.Table:
    """Repack a node's rows, treating rows already in the same sequence as a single item."""
    rows = rows.sort_by("rank")
    lengths = rows["length"].to_numpy()
    item_indices = (
        np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)[1]
        if level
        else np.arange(len(rows))
    )
    bins, offsets = (
        values[item_indices]
        for values in best_fit_decreasing(
            np.bincount(item_indices, lengths).astype(np.int64), capacity
        )
    )

    bin_loads = np.bincount(bins, lengths)
    emptiest_first = np.argsort(bin_loads, kind="stable")
    is_closed = bin_loads >= full
    is_closed[
        emptiest_first[np.cumsum(np.bincount(bins)[emptiest_first]) > parent_room]
    ] = True

    base_id = (level << _NODE_BITS | rows["node"][0].as_py()) << _BIN_BITS
    updates = {
        "sequence_id": base_id + bins,
        "offset": rows["offset"].to_numpy() + offsets,
        "closed": is_closed[bins],
    }
    return pa.table({name: updates.get(name, rows[name]) for name in rows.column_names})
