"""Single-linkage clustering of points, without enumerating nearby pairs.

The plane is divided into square grid cells small enough that all points in a cell are linked. Clustering then reduces
to finding linked neighbouring cells and the connected components of that graph, where a cell has at most eight edges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.columns import column, quote_identifiers
from tripledger.operators.components import connected_components
from tripledger.operators.hot_keys import join_lookup
from tripledger.scratch import materialize

# Four of a cell's eight neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Wider strips replicate fewer points into the next strip; narrower strips prune more points.
_CELLS_PER_STRIP = 16


def group_nearby(
    points_df: DataFrame, group_columns: Sequence[str], x: str, y: str, tolerance: int
) -> DataFrame:
    """Return the distinct points that belong to a cluster of at least two points.

    Points are linked if they match on ``group_columns`` and their integer coordinates ``x`` and ``y`` each differ by
    at most ``tolerance``. A cluster is a connected component of linked points. ``group_size`` is its point count, and
    ``first`` is a struct of its first point ordered by x, then y. Coordinates must not be null.
    """
    if tolerance < 0:
        raise ValueError("a tolerance cannot be negative")
    cell_size = tolerance + 1
    cell = _cell(
        F.struct(*quote_identifiers(group_columns)),
        _floor_divide(column(x), cell_size),
        _floor_divide(column(y), cell_size),
    )
    candidates_df = materialize(
        _drop_isolated_points(points_df, group_columns, x, y, tolerance)
        .distinct()
        .withColumn("node", cell)
    )
    components_df = connected_components(
        _find_linked_cells(candidates_df, column(x), column(y), tolerance),
        "near",
        "far",
    )
    labelled_df = join_lookup(
        candidates_df, components_df, ["node"], "left"
    ).withColumn("root", F.coalesce("root", "node"))
    members_df = materialize(labelled_df.drop("node"))
    point = F.struct(*quote_identifiers(dict.fromkeys([x, y, *points_df.columns])))
    clusters_df = members_df.groupBy("root").agg(
        F.min(point).alias("first"), F.count("*").alias("group_size")
    )
    return join_lookup(
        members_df, clusters_df.filter(F.col("group_size") > 1), ["root"], "inner"
    ).drop("root")


def _drop_isolated_points(
    points_df: DataFrame, group_columns: Sequence[str], x: str, y: str, tolerance: int
) -> DataFrame:
    """Filter out clearly isolated points, which make up most of the input, with a single aggregation.

    Each point is assigned to its strip of x values, and also to the next strip if that is within ``tolerance``,
    so linked points always share a strip.
    """
    strip_width = _CELLS_PER_STRIP * (tolerance + 1)
    strip_ids = F.sequence(
        _floor_divide(column(x), strip_width),
        _floor_divide(column(x) + tolerance, strip_width),
    )
    exploded_df = points_df.withColumn("_strip", F.explode(strip_ids))
    strip_key = ["_strip", *group_columns]
    has_distinct_points = (F.min(column(x)) < F.max(column(x))) | (
        F.min(column(y)) < F.max(column(y))
    )
    shared_strips_df = (
        exploded_df.groupBy(*quote_identifiers(strip_key))
        .agg(has_distinct_points.alias("_varied"))
        .filter("_varied")
    )
    return join_lookup(exploded_df, shared_strips_df, strip_key, "left_semi").drop(
        "_strip"
    )


def _find_linked_cells(
    points_df: DataFrame, x: Column, y: Column, tolerance: int
) -> DataFrame:
    """Return the edges (``near``, ``far``) between neighbouring cells that contain a pair of linked points.

    With both axes oriented from the near cell to the far cell, a near point links to any far point at most
    ``tolerance`` beyond it on both axes. A sweep along x with a running minimum of the far points' y detects
    whether one exists. The window has one row per x value, so the cell width bounds its size.
    """
    neighbour_roles = (
        F.struct(
            F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(is_far).alias("is_far")
        )
        for dx, dy in _NEIGHBOUR_OFFSETS
        for is_far in (0, 1)
    )
    dx = F.col("dx")
    dy = F.col("dy")
    is_far = F.col("is_far")
    margin = F.when(is_far == 0, tolerance).otherwise(0)
    oriented_df = points_df.select(
        "node", x.alias("x"), y.alias("y"), F.inline(F.array(*neighbour_roles))
    ).select(
        _offset_cell(F.col("node"), -is_far * dx, -is_far * dy).alias("near"),
        "dx",
        "dy",
        "is_far",
        (dx * F.col("x") + margin).alias("x"),
        (dy * F.col("y") + margin).alias("y"),
    )
    y_bounds_df = oriented_df.groupBy("near", "dx", "dy", "x").agg(
        F.max(F.when(is_far == 0, F.col("y"))).alias("reached"),
        F.min(F.when(is_far == 1, F.col("y"))).alias("nearest"),
    )
    running_min_y = F.min("nearest").over(
        Window.partitionBy("near", "dx", "dy").orderBy("x")
    )
    linked_df = y_bounds_df.withColumn(
        "linked", running_min_y <= F.col("reached")
    ).filter("linked")
    return (
        linked_df.select("near", "dx", "dy")
        .distinct()
        .select("near", _offset_cell(F.col("near"), dx, dy).alias("far"))
    )


def _cell(group_key: Column, x_index: Column, y_index: Column) -> Column:
    return F.struct(
        x_index.alias("across"), y_index.alias("up"), group_key.alias("within")
    )


def _offset_cell(cell: Column, dx: Column, dy: Column) -> Column:
    return _cell(cell["within"], cell["across"] + dx, cell["up"] + dy)


def _floor_divide(dividend: Column, divisor: int) -> Column:
    """Floor-divide with integer arithmetic to avoid the precision loss of casting to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
