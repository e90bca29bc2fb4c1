"""Tests for suffix arrays and repetition rules against brute force, reference SQL and labeled data."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import (
    assert_same_table,
    to_multiset,
    create_df,
    get_physical_plan,
    read_table,
    run_sql,
)
from tripledger.llm import queries
from tripledger.llm.quality import assess_quality, filter_by_quality
from tripledger.llm.suffix_array import build_lcp_array, build_suffix_array


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, -1]
    suffix_array = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == expected


def find_repeated_positions(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(ngram_size)
    }


def test_quality_metrics_match_brute_force(spark):
    rng = np.random.default_rng(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choice(["a ", "bé ", "#|\n"], size)) for size in range(0, 90, 3)
    ]
    for doc_id, row in collect_by_id(
        assess_quality(with_conflicting_columns(documents(spark, texts)))
    ).items():
        text = texts[doc_id] or ""
        words, lines = split_on_whitespace(text), [
            line for line in text.split("\n") if split_on_whitespace(line)
        ]
        assert (row["n_words"], row["word_chars"]) == (len(words), len("".join(words)))
        assert row["n_symbols"] == sum(map(text.count, "#*$%&|<>"))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(find_repeated_positions(words, 3))
        assert row["covered_chars"] == sum(
            len(words[i]) for i in find_repeated_positions(words, 5)
        )
        assert not find_repeated_positions(words, row["longest_repeat"] + 1)
        assert row["longest_repeat"] == 0 or find_repeated_positions(
            words, row["longest_repeat"]
        )


def test_each_rule_rejects_documents_independently(spark):
    long_words = " ".join(f"extraordinarily{i}" for i in range(20))
    texts = [
        prose(0, 50),
        prose(0, 49),
        prose(1, 30) + " buy it now" * 11,
        f"{long_words} {prose(2, 60)} {long_words}",
        f"{prose(3, 201)} {prose(4, 2000)} {prose(3, 201)}",
        f"{prose(3, 200)} {prose(4, 2000)} {prose(3, 200)}",
    ]
    rows_by_id = collect_by_id(assess_quality(documents(spark, texts)))
    assert [rows_by_id[doc_id]["base_failed"] for doc_id in range(6)] == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]
    assert [rows_by_id[doc_id]["kept"] for doc_id in range(6)] == [
        True,
        False,
        False,
        False,
        False,
        True,
    ]


def test_long_text_is_assessed_without_truncation(spark):
    [row] = assess_quality(
        documents(spark, [f"{prose(0, 300)} {prose(1, 300_000)} {prose(0, 300)}"])
    ).collect()
    assert (row.n_words, row.longest_repeat, row.kept) == (300_600, 300, False)


def test_filter_preserves_columns_and_duplicate_rows_in_single_pass(spark):
    valid_rows = [(1, prose(1)), (1, prose(1)), (None, prose(2))]
    filtered_df = filter_by_quality(
        with_conflicting_columns(
            create_df(spark, [*valid_rows, (2, None), (1, "short")], DOCUMENT_SCHEMA)
        )
    )
    assert to_multiset(filtered_df) == to_multiset(
        with_conflicting_columns(create_df(spark, valid_rows, DOCUMENT_SCHEMA))
    )
    assert (
        get_physical_plan(filtered_df).count("ArrowEvalPython")
        == get_physical_plan(filtered_df).count("evaluate(")
        == 1
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_handles_empty_input_and_invalid_utf8(spark):
    assert assess_quality(documents(spark, [])).count() == 0
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'61FF2062' AS string) AS text"
    )
    assert to_multiset(assess_quality(invalid_utf8_df), "n_words", "word_chars") == {
        (2, 3): 1
    }


def test_query_matches_reference_sql_and_keeps_high_quality_documents(
    spark, medium_data
):
    actual_df = queries.document_quality(spark, medium_data)
    expected = run_sql(medium_data, queries.BASE_QUALITY_MEASURES_SQL)
    assert_same_table(actual_df.select(expected.column_names).toArrow(), expected)
    rows_by_id = collect_by_id(actual_df)
    high_quality_rows = [
        rows_by_id[label["doc_id"]]
        for label in read_table(medium_data, "labels")
        if label["quality"]
    ]
    assert all(row["kept"] or row["base_failed"] for row in high_quality_rows)
