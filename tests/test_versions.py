"""Property-based tests of key versioning and table comparison against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df
from tripledger.operators import compare, versions

SCHEMA = "item int, stock int, day int"

history_strategy = st.lists(
    st.tuples(
        st.none() | st.integers(0, 11),
        st.sampled_from([None, 1, 1, 2]),
        st.sampled_from([None, 1, 2, 3]),
    ),
    min_size=40,
    max_size=60,
)
hypothesis_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def reference_versions(rows):
    """Return each item's versions as (day, stocks) pairs, oldest first."""
    versions_by_item = defaultdict(lambda: defaultdict(list))
    for item, stock, day in sorted(rows, key=lambda row: row[2] or 0):
        versions_by_item[item][day].append(stock)
    return {
        item: list(stocks_by_day.items())
        for item, stocks_by_day in versions_by_item.items()
    }


@hypothesis_settings
@given(history_strategy)
def test_keeps_all_rows_of_latest_version(spark, rows):
    latest_by_item = {
        item: history[-1] for item, history in reference_versions(rows).items()
    }
    df = create_df(spark, rows, SCHEMA)
    expected = [
        (item, stock, day)
        for item, (day, stocks) in latest_by_item.items()
        for stock in stocks
    ]
    assert to_multiset(
        versions.get_latest_versions(df, ["item"], ["day"])
    ) == to_multiset(expected)
    counts_df = versions.summarize_latest(df, ["item"], "day", rows=F.count("*"))
    assert to_multiset(counts_df) == to_multiset(
        [(item, len(stocks)) for item, (_, stocks) in latest_by_item.items()]
    )


@hypothesis_settings
@given(history_strategy)
def test_net_changes_equal_diff_between_stored_and_latest_rows(spark, rows):
    before = Counter((item, stock) for item, stock, day in rows if day is None)
    after = Counter(
        (item, stock)
        for item, history in reference_versions(rows).items()
        for stock in history[-1][1]
    )
    expected = [
        *((*row, "insert", count) for row, count in (after - before).items()),
        *((*row, "delete", count) for row, count in (before - after).items()),
    ]
    assert to_multiset(
        versions.compute_net_changes(create_df(spark, rows, SCHEMA), ["item"], "day")
    ) == to_multiset(expected)


@hypothesis_settings
@given(history_strategy)
def test_each_version_is_compared_with_previous_version(spark, rows):
    expected_changes, expected_pairs = [], []
    for item, history in reference_versions(rows).items():
        expected_changes.append((item, history[0][0], "inserted"))
        for (_, previous_stocks), (day, current_stocks) in pairwise(history):
            expected_changes.append(
                (
                    item,
                    day,
                    (
                        "unchanged"
                        if set(previous_stocks) == set(current_stocks)
                        else "updated"
                    ),
                )
            )
            if len(previous_stocks) == len(current_stocks) == 1:
                expected_pairs.append((item, day, *previous_stocks, *current_stocks))
    df = create_df(spark, rows, SCHEMA)
    assert to_multiset(
        versions.classify_version_changes(df, ["item"], "day").drop("previous")
    ) == to_multiset(expected_changes)
    pairs_df = versions.pair_single_row_versions(df, ["item"], "day")
    assert to_multiset(
        pairs_df.selectExpr("item", "day", "before.stock AS was", "after.stock")
    ) == to_multiset(expected_pairs)


@hypothesis_settings
@given(history_strategy, history_strategy)
def test_compare_keys_and_added_rows_match_reference(
    spark, before_history, after_history
):
    before, after = (
        [row[:2] for row in rows] for rows in (before_history, after_history)
    )
    expected = []
    for item in {item for item, _ in before + after}:
        old, new = (
            Counter(row for row in rows if row[0] == item) for rows in (before, after)
        )
        expected.append(
            (item, old.total(), new.total(), old.keys() == new.keys(), old == new)
        )
    tables = {
        "before": create_df(spark, before_history, SCHEMA).drop("day"),
        "after": create_df(spark, after_history, SCHEMA).drop("day"),
    }
    assert to_multiset(compare.compare_keys(**tables, key=["item"])) == to_multiset(
        expected
    )
    assert to_multiset(compare.added_rows(**tables)) == to_multiset(
        set(after) - set(before)
    )
