"""Test that injected benchmark items are detected at the target recall with no false positives."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    min_passage_edit_distance,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, get_physical_plan, read_table
from tripledger.llm import queries
from tripledger.llm.cgk import RandomWalkHasher, find_closest_passage, walks_for_recall
from tripledger.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    flag_contamination,
)

ITEM = "item_id long, text string"


def plain(text):
    return text.lower().replace(",", " ").replace(".", " ").split()


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=70),
)
@settings(deadline=None)
def test_bit_parallel_edit_distance_matches_dynamic_programming(item, text):
    distance, end = find_closest_passage(item, text)
    assert (
        distance
        == min_passage_edit_distance(item, text)
        == min_passage_edit_distance(item, text[:end])
    )


def test_random_walks_resynchronize_after_shift():
    windows = np.random.default_rng(0).integers(
        1 << 64, size=(200, 41), dtype=np.uint64
    )
    hasher = RandomWalkHasher(40, range(8))
    mismatch_rates = (
        hasher.embed(windows[:, 1:]) != hasher.embed(windows[:, :-1])
    ).mean(axis=0)
    assert np.median(mismatch_rates) < 0.2


def test_walk_count_increases_with_edits_and_target_recall():
    assert (
        1
        == walks_for_recall(40, 0, 0.99)
        < walks_for_recall(40, 8, 0.9)
        < walks_for_recall(40, 8, 0.99)
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 8000])
def test_fuzzy_matches_agree_with_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = [
        prose(f"item{item_id}", n_words)
        for item_id, n_words in enumerate([*range(5, 66, 2), 130, 400])
    ]
    texts, expected = [], set()
    for doc_id in range(600):
        item_id = doc_id % len(items)
        item_words = plain(items[item_id])
        passage = apply_random_edits(
            items[item_id],
            round(len(item_words) * rng.choice([0, 0.1, 0.2, 0.2, 0.4])),
            doc_id,
        )
        texts.append(
            f"{prose(doc_id, rng.choice([0, 30]))} {passage} {prose(-doc_id, rng.choice([0, 30]))}"
        )
        if (distance := min_passage_edit_distance(item_words, plain(texts[-1]))) <= len(
            item_words
        ) // 5:
            expected.add((doc_id, item_id, distance))
    benchmark_df = create_df(spark, list(enumerate(items)), ITEM)
    flagged_df = flag_contamination(
        documents(spark, texts),
        benchmark_df,
        ContaminationConfig(block_bytes=block_bytes),
    )
    actual = set(
        to_multiset(
            flagged_df.selectExpr("doc_id", "inline(matches)"),
            "doc_id",
            "item_id",
            "edit_distance",
        )
    )
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 350
    assert all(distance > 0 for *_, distance in expected - actual)


def test_handles_edge_case_documents_and_items(spark):
    item = prose("item", 30)
    reformatted_item = "“" + " —\n".join(plain(item)).upper() + "”"
    halves = " ".join(item.split()[:15]), " ".join(item.split()[15:])
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, *halves]),
        (None, prose(1)),
        (50, prose(2)),
        (50, prose(2)),
    ]
    contaminated_rows = [
        (None, item),
        (50, reformatted_item),
        (60, f"{prose(3, 200_000)} {item}"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, clean_rows + contaminated_rows, DOCUMENT_SCHEMA)
    ).coalesce(1)
    items = [
        (2, item),
        (1, item),
        (1, item),
        (3, None),
        (4, ""),
        (5, "one"),
        (None, prose(1)),
    ]
    benchmark_df = with_conflicting_columns(create_df(spark, items, ITEM))
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and to_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(clean_rows)
    assert "Exchange" not in get_physical_plan(clean_df)
    matches = (
        flag_contamination(docs_df, benchmark_df).filter("doc_id = 60").first().matches
    )
    assert [tuple(match) for match in matches] == [(0, 1, 200_030), (0, 2, 200_030)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contamination(
            documents(spark, []), create_df(spark, [(1, prose(0))], ITEM)
        ).count()
        == 0
    )
    for items in [], [(1, "too short")]:
        assert (
            drop_contaminated(
                documents(spark, ["too short"]), create_df(spark, items, ITEM)
            ).count()
            == 1
        )


def test_query_flags_documents_containing_benchmark_items(spark, medium_data):
    items = [
        " ".join(plain(row["text"])) for row in read_table(medium_data, "benchmark")
    ]
    results_by_id = collect_by_id(queries.benchmark_contamination(spark, medium_data))
    for document in read_table(medium_data, "documents"):
        row, words = results_by_id[document["doc_id"]], plain(document["text"])
        if row["contaminated"]:
            assert (
                min_passage_edit_distance(items[row["item_id"]].split(), words)
                <= row["edit_distance"]
            )
        else:
            assert not any(map(" ".join(words).__contains__, items))
