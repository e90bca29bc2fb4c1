"""Bringing the rows of a key together without letting a hot key fill one task.

A key is *hot* if it alone would be half the load of a shuffle task. All rows with a null key can be one, and so
can a record that a meter has sent without end. The functions here look for such keys first, with a short job
over the key columns. Ordinary keys are then shuffled once. The rows of hot keys stay where they are, and what
they need to know about their key is broadcast to them.

Which keys count as hot only decides the plan. Every row takes one of the two ways, and both give exact results.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.columns import quote_identifiers
from tripledger.functions.keys import key_digest
from tripledger.operators.keyed import group_by, join_on_key, window_by
from tripledger.operators.sizes import get_shuffle_partitions, will_be_broadcast

# Hot keys are looked for in this share of the rows, and must be seen this often there.
_PROBED_SHARE, _MIN_SIGHTINGS = 0.01, 10

# This bounds what is broadcast. A key that ranks lower has less than a ten-thousandth of the rows.
_MAX_HOT_KEYS = 10_000


class ShufflePartitioning(NamedTuple):
    """Where a shuffle is to put rows: ``task`` is an integer below ``tasks`` that depends on the key alone."""

    tasks: int
    task: Column


def hot_key_condition(
    rows: DataFrame,
    key: Sequence[str],
    share: float | None = None,
    types: Sequence[str] | None = None,
) -> Column | None:
    """A condition that holds for the rows of hot keys, or None if there is no such key. Runs a job.

    ``share`` is the part of all rows above which a key is hot, by default half of a task's. With the
    ``common_key_types`` of two tables, the condition applies to both.
    """
    digest = key_digest(key, types=types)
    probed = rows.sample(fraction=_PROBED_SHARE, seed=0).select(digest.alias("digest"))
    frequent = probed.rollup("digest").count().filter(f"count >= {_MIN_SIGHTINGS}")
    sightings = dict(frequent.orderBy("count", ascending=False).take(_MAX_HOT_KEYS + 1))
    # The rollup's row without a digest counts all probed rows.
    threshold = sightings.pop(None, 0) * (share or 0.5 / get_shuffle_partitions(rows))
    hot = sorted(value for value, count in sightings.items() if count > threshold)
    return digest.isin(hot) if hot else None


def with_key_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    aggregates: Mapping[str, Column],
    placement: ShufflePartitioning | None = None,
    condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Each row with the named aggregates of all rows that have its key.

    With a ``placement``, the shuffle that gathers the ordinary keys also serves the caller's next step.
    ``condense`` is a grouping within the key that comes first. It shares the placement's shuffle, and must
    therefore group by any column that it does not know.
    """

    def windowed(ordinary: DataFrame) -> DataFrame:
        window = window_by(rows, [*key, "_task"] if placement else key)
        if placement:
            ordinary = ordinary.withColumn("_task", placement.task).repartitionById(
                placement.tasks, "_task"
            )
        of_key = {name: each.over(window) for name, each in aggregates.items()}
        return condense(ordinary).withColumns(of_key).drop("_task")

    is_hot = hot_key_condition(
        rows, key, share=0.5 / placement.tasks if placement else None
    )
    if is_hot is None:
        return windowed(rows)
    hot = condense(rows.filter(is_hot))
    per_key = group_by(hot, key).agg(
        *(each.alias(name) for name, each in aggregates.items())
    )
    return windowed(rows.filter(~is_hot)).unionByName(
        join_on_key(hot, F.broadcast(per_key), key, "inner")
    )


def find_duplicate_key_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """All rows of the keys that occur more than once. Most keys do not, so comparisons start from these."""
    return (
        with_key_aggregates(rows, key, {"_key_rows": F.count("*")})
        .filter("_key_rows > 1")
        .drop("_key_rows")
    )


def repartition_unless_skewed(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows, placed so that a series of groupings within the key shares one shuffle.

    If a key is hot they are left alone, and each grouping aggregates before a shuffle of its own.
    """
    return (
        rows.repartition(*quote_identifiers(key))
        if hot_key_condition(rows, key) is None
        else rows
    )


def join_lookup(
    rows: DataFrame, per_key: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """An inner, left, semi or anti join with a table that has at most one row per key."""
    if will_be_broadcast(per_key):
        return join_on_key(rows, per_key, key, how)
    is_hot = hot_key_condition(rows, key, types=common_key_types(rows, per_key, key))
    return join_lookup_with_hot_keys(rows, per_key, key, how, is_hot)


def join_lookup_with_hot_keys(
    rows: DataFrame,
    per_key: DataFrame,
    key: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    """``look_up_key`` for a caller who knows the hot keys. ``is_hot`` must hold for a bounded number of keys."""
    if is_hot is None:
        return join_on_key(rows, per_key, key, how)
    ordinary = join_on_key(rows.filter(~is_hot), per_key, key, how)
    return ordinary.unionByName(
        join_on_key(rows.filter(is_hot), F.broadcast(per_key.filter(is_hot)), key, how)
    )


def common_key_types(
    one: DataFrame, other: DataFrame, key: Sequence[str]
) -> list[str] | None:
    """The types in which the keys of two tables are compared, or None if they have the same ones anyway."""
    first, second = (
        {name.lower(): kind for name, kind in table.dtypes} for table in (one, other)
    )
    if all(first.get(name.lower()) == second.get(name.lower()) for name in key):
        return None
    return [
        kind
        for _, kind in one.select(quote_identifiers(key))
        .union(other.select(quote_identifiers(key)))
        .dtypes
    ]
