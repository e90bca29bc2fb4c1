"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    split_lowercase_words,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    to_multiset,
    create_df,
    run_sql,
    session_settings,
)
from tripledger.llm import near_duplicates, queries
from tripledger.llm.bottom_k import SimilarityConfig
from tripledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def shingles(text):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_groups(texts):
    shingle_sets, roots = list(map(shingles, texts)), list(range(len(texts)))
    for (left_id, left), (right_id, right) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        if (
            roots[left_id] != roots[right_id]
            and left
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = [min_root if root == max_root else root for root in roots]
    return to_multiset(
        [
            (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
            for doc_id, root in enumerate(roots)
        ]
    )


def make_numbered_text(prefix, num_words):
    return " ".join(f"{prefix}{i}" for i in range(num_words))


def make_near_duplicate_texts():
    """Generate clusters near the similarity threshold, a transitive chain, templated texts and edge cases."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b C",
        "a  B\nc",
        "a b c d",
        "É b c",
        "é b c",
    ]
    for cluster_id, num_words in enumerate([12, 40, 70, 150, 150, 900]):
        texts += [
            apply_random_edits(
                prose(cluster_id, num_words), rng.randint(0, num_words // 20 + 1), seed
            )
            for seed in range(30)
        ]
    texts += [
        " ".join(prose("chain", 500).split()[start : start + 100])
        for start in range(0, 400, 10)
    ]
    texts += [
        f"{prose('template', 100)} {prose(f'own{seed}', rng.randint(5, 40))}"
        for seed in range(60)
    ]
    for size in (3, 30, 300):
        texts += [
            make_numbered_text(f"at{size}-", size + 4),
            make_numbered_text(f"at{size}-", size * 4 // 3 + 4),
        ]
        texts += [
            make_numbered_text(f"below{size}-", size + 4),
            make_numbered_text(f"below{size}-", size * 4 // 3 + 5),
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_shingles", [1 << 20, 700])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_shingles):
    texts = make_near_duplicate_texts()
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts)), block_shingles=block_shingles
    )
    assert to_multiset(groups_df) == brute_force_groups(texts)


def test_work_is_linear_for_heavily_duplicated_and_templated_documents(
    spark, monkeypatch
):
    copies = [prose("copy")] * 1500
    near_copies = [
        apply_random_edits(prose("near", 200), 1, seed) for seed in range(1500)
    ]
    templated = [
        f"{prose('template', 100)} {make_numbered_text(f'own{seed}-', 20)}"
        for seed in range(1500)
    ]
    group_sizes = []
    original_apply = near_duplicates.apply_to_groups

    def record_group_sizes(grouped_data, *args):
        group_sizes.extend(row["count"] for row in grouped_data.count().collect())
        return original_apply(grouped_data, *args)

    monkeypatch.setattr(near_duplicates, "apply_to_groups", record_group_sizes)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups_df = find_near_duplicate_groups(
            documents(spark, copies + near_copies + templated), block_shingles=10_000
        )
        assert to_multiset(groups_df, "component_id") == {
            (0,): 1500,
            (1500,): 1500,
            **{(doc_id,): 1 for doc_id in range(3000, 4500)},
        }
    assert max(group_sizes) < 150 and sum(group_sizes) < 3 * 4500


def test_keeps_one_row_per_group(spark):
    long_text = prose("long", 100_000)
    rows = [
        (5, prose(0)),
        (3, prose(0)),
        (3, prose(0)),
        (4, apply_random_edits(prose(0), 1)),
        (None, prose(0)),
    ]
    rows += [
        (7, None),
        (8, None),
        (9, ""),
        (11, long_text),
        (10, apply_random_edits(long_text, 50)),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and not to_multiset(
        deduplicated_df
    ) - to_multiset(docs_df)
    assert to_multiset(deduplicated_df, "doc_id") == {
        (doc_id,): 1 for doc_id in (3, None, 7, 8, 9, 10)
    }


def test_duplicate_id_tie_break_is_independent_of_row_order(spark):
    rows = [
        (1, None, "a"),
        (1, "short", "a"),
        (1, "longer b", "a"),
        (1, "longer a", "c"),
        (1, "longer a", "b"),
    ]
    for ordered_rows in rows, rows[::-1]:
        docs_df = create_df(
            spark, ordered_rows, f"{DOCUMENT_SCHEMA}, source string"
        ).selectExpr("*", "map('a', 1) AS tags")
        assert to_multiset(drop_near_duplicates(docs_df), "text", "source") == {
            ("longer a", "b"): 1
        }


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_sketch_size_too_small_for_false_negative_rate():
    assert SimilarityConfig().min_overlap == 30
    with pytest.raises(ValueError):
        SimilarityConfig(sketch_size=4)


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_sql(medium_data, queries.NEAR_DUPLICATE_DOCUMENTS_SQL)
    assert_same_table(
        queries.near_duplicate_documents(spark, medium_data).toArrow(), expected
    )
