"""Tests for proximity grouping and connected components, using a brute-force all-pairs reference."""

import random
from itertools import pairwise

import pytest

from tests.support import to_multiset, create_df
from tripledger.operators.components import connected_components
from tripledger.operators.proximity import group_nearby

SCHEMA = "route int, x bigint, y bigint"


def reference_groups(points, tolerance):
    unvisited, rows = set(points), []
    while unvisited:
        group = [unvisited.pop()]
        for route, x, y in group:
            neighbours = {
                p
                for p in unvisited
                if p[0] == route and max(abs(p[1] - x), abs(p[2] - y)) <= tolerance
            }
            unvisited -= neighbours
            group.extend(neighbours)
        min_point = min(point[1:] for point in group)
        rows += [(*point, *min_point, len(group)) for point in group if len(group) > 1]
    return rows


def group_points(points_df, tolerance):
    groups_df = group_nearby(points_df, ["route"], "x", "y", tolerance)
    return groups_df.selectExpr(
        "route", "x", "y", "first.x AS first_x", "first.y AS first_y", "group_size"
    )


@pytest.mark.parametrize(
    ("tolerance", "extent"), [(0, 5), (1, 15), (5, 60), (1000, 12_000)]
)
def test_grouping_random_points_matches_brute_force(spark, tolerance, extent):
    rng = random.Random(tolerance)
    points = [
        (rng.choice([None, 1]), *(rng.randint(-extent, extent) for _axis in "xy"))
        for _ in range(600)
    ]
    assert to_multiset(
        group_points(create_df(spark, points, SCHEMA), tolerance)
    ) == to_multiset(reference_groups(points, tolerance))


def test_fully_connected_points_form_single_group(spark):
    dense_points_df = spark.range(200_000).selectExpr(
        "1 AS route", "id * 7 % 1000 - 500 AS x", "id DIV 1000 - 100 AS y"
    )
    groups_df = (
        group_points(dense_points_df, 1000)
        .groupBy("first_x", "first_y", "group_size")
        .count()
    )
    assert to_multiset(groups_df) == to_multiset([(-500, -100, 200_000, 200_000)])


def test_long_chains_resolve_to_minimum_node_regardless_of_order(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1300), 300)
    edges_df = create_df(
        spark,
        [
            *pairwise(range(300)),
            *pairwise(shuffled_nodes),
            (5, 5),
            (7, 6),
            (2000, 2000),
        ],
        "a int, b int",
    )
    expected = [
        (node, root) for root in (0, 1000) for node in range(root + 1, root + 300)
    ]
    assert to_multiset(connected_components(edges_df, "a", "b")) == to_multiset(
        expected
    )


def test_rejects_negative_tolerance(spark):
    with pytest.raises(ValueError, match="negative"):
        group_points(create_df(spark, [], SCHEMA), -1)
