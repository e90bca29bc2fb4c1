"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration halves the length
of a chain, and the number of edges never grows. Each step is an aggregation and a join, so no task has to
hold an entire component or adjacency list.
"""

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.operators.hot_keys import join_lookup_with_hot_keys
from tripledger.operators.sizes import get_shuffle_partitions
from tripledger.scratch import materialize

# Nodes below this degree never justify separate skew handling.
_MIN_HOT_DEGREE = 1000


class _DegreeStats(NamedTuple):
    """Convergence and skew information derived from node degrees."""

    settled: bool
    """Whether the graph has converged to stars: a node with an outgoing edge has no other edge."""
    hubs: list[int]
    """Hashes of the nodes with over half an average partition's edges. There are at most four per partition."""

    def is_hub(self, column_name: str) -> Column | None:
        return F.xxhash64(column_name).isin(self.hubs) if self.hubs else None


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Roots have no row."""
    oriented_edges = df.select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("root"),
    )
    edges = materialize(oriented_edges.filter(F.col("node") != F.col("root")))
    for step in itertools.cycle([_large_star, _small_star]):
        degrees = _compute_degree_stats(edges)
        if degrees.settled:
            return edges
        edges = materialize(step(edges, degrees))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, degrees: _DegreeStats) -> DataFrame:
    """Redirect each node's incoming edges to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = join_lookup_with_hot_keys(
        edges, min_neighbours, ["root"], "left", degrees.is_hub("root")
    )
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, degrees: _DegreeStats) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_lookup_with_hot_keys(
        edges, _find_min_neighbours(edges), ["node"], "inner", degrees.is_hub("node")
    )
    return joined_df.select(
        src_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _compute_degree_stats(edges: DataFrame) -> _DegreeStats:
    endpoints = edges.unpivot([], ["node", "root"], "end", "id")
    num_partitions = get_shuffle_partitions(edges)
    nodes = endpoints.groupBy("id").agg(
        F.bool_or(F.col("end") == "node").alias("leads"), F.count("*").alias("degree")
    )
    hub_rollup = nodes.withColumn(
        "hash", F.when(F.col("degree") >= _MIN_HOT_DEGREE, F.xxhash64("id"))
    ).rollup("hash")
    not_converged = F.bool_or(F.col("leads") & (F.col("degree") > 1)).alias("unsettled")
    stats_df = hub_rollup.agg(
        F.sum("degree").alias("degree"),
        not_converged,
        F.grouping_id().alias("is_total"),
    )
    top_rows = stats_df.orderBy(F.desc("is_total"), F.desc("degree")).take(
        4 * num_partitions + 2
    )
    hubs = [
        row.hash
        for row in top_rows
        if row.hash is not None and 4 * num_partitions * row.degree > top_rows[0].degree
    ]
    return _DegreeStats(not any(row.unsettled for row in top_rows), hubs)
