"""Tests that sequence packing is lossless and uses about as few sequences as global best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, read_table
from tripledger.llm import queries
from tripledger.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
)
from tripledger.llm.vocabulary import resolve_tokenizer_path

PIECE_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.BYTE_TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def reference_best_fit_fills(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def validate_and_get_fills(rows, capacity):
    fills = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == fills[row["sequence_id"]]
        fills[row["sequence_id"]] += row["length"]
    assert all(fill <= capacity for fill in fills.values())
    return sorted(fills.values())


@given(st.lists(st.integers(1, 20), max_size=40))
@settings(deadline=None)
def test_best_fit_matches_reference_implementation(lengths):
    placements = zip(*best_fit_decreasing(np.array(lengths, np.int64), 20), lengths)
    rows = [
        dict(zip(("sequence_id", "offset", "length"), placement))
        for placement in placements
    ]
    assert validate_and_get_fills(rows, 20) == reference_best_fit_fills(lengths, 20)


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        prose(0, 5000),
        *(prose(seed, seed) for seed in range(40)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    pieces_df = split_into_pieces(
        docs_df, resolve_tokenizer_path(queries.BYTE_TOKENIZER), capacity=64, end_id=2
    )
    packed_df = pack_pieces(pieces_df, capacity=64, node_rows=64)
    sequences = collect_by_id(assemble_sequences(packed_df), "sequence_id")
    rows = packed_df.orderBy("piece").collect()
    assert validate_and_get_fills(rows, 64) == sorted(
        sum(sequence["piece_lengths"]) for sequence in sequences.values()
    )
    restored_ids = defaultdict(list)
    for row in rows:
        assert row.start == len(restored_ids[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        token_ids = np.frombuffer(sequences[row.sequence_id]["ids"], "<u4").tolist()
        restored_ids[row.doc_id] += token_ids[row.offset : row.offset + row.length]
    assert restored_ids == dict(enumerate(map(ids_of, texts)))


def test_tree_packing_is_close_to_global_best_fit_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, min(int(rng.lognormvariate(4, 0.8)) + 1, 256))
        for doc_id in range(3000)
    ]
    pieces_df = create_df(spark, rows, PIECE_SCHEMA)
    packed_df = pack_pieces(pieces_df, capacity=256, node_rows=200)
    reference_fills = reference_best_fit_fills([length for *_, length in rows], 256)
    assert len(validate_and_get_fills(packed_df.collect(), 256)) <= 1.01 * len(
        reference_fills
    )
    assert to_multiset(packed_df) == to_multiset(
        pack_pieces(pieces_df.repartition(3, "length"), capacity=256, node_rows=200)
    )


def test_packs_all_duplicate_rows_when_bins_stay_underfilled(spark):
    rows = [(7, 0, 60)] * 500 + [(None, None, 55)] * 100
    packed_df = pack_pieces(
        with_conflicting_columns(create_df(spark, rows, PIECE_SCHEMA)),
        capacity=100,
        node_rows=50,
    )
    assert to_multiset(packed_df, "doc_id", "piece", "length") == Counter(rows)
    assert len(validate_and_get_fills(packed_df.collect(), 100)) == 600
    assert set(to_multiset(packed_df, "rank", "node")) == {("rank", "node")}


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(PySparkException, match="from 1 to 100"):
        pack_pieces(create_df(spark, [(1, 0, length)], PIECE_SCHEMA), capacity=100)


def test_handles_empty_input(spark):
    assert queries.build_packing_manifest(documents(spark, [])).count() == 0


def test_query_returns_correct_checksum_for_each_piece(spark, small_data, ids_of):
    token_ids = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in read_table(small_data, "documents")
    }
    rows = queries.packed_documents(spark, small_data).collect()
    assert sum(validate_and_get_fills(rows, 1024)) == sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
