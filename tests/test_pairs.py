"""Tests that many-to-many join fan-out is balanced across partitions under typical Spark settings."""

import pytest
from pyspark.sql import functions as F

from tests.support import session_settings
from tripledger import trips
from tripledger.functions.keys import key_hash
from tripledger.operators.merge import align_by_key, merge_pairwise

NUM_TASKS = 8

# Each case is (rows per side, join key expression, broadcast threshold, expected row count).
CASES = {
    "a small share of the input": (
        60_000,
        "if(id % 60 = 0, -1, id)",
        "-1",
        1000**2 + 59_000,
    ),
    "in one file, with a small side": (
        60_000,
        "if(id < 1000, -1, id)",
        "10MB",
        1000**2 + 59_000,
    ),
    "a third of the input": (3000, "if(id % 3 = 0, NULL, id)", "-1", 1000**2 + 2000),
    "many middling keys": (20_000, "id DIV 40", "10MB", 500 * 40**2),
}


def assert_balanced(df, expected_count):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) <= 1.5 * expected_count / NUM_TASKS


@pytest.mark.parametrize("case", CASES)
def test_join_fanout_is_balanced_across_partitions(spark, case):
    num_rows, key_expr, broadcast_threshold, expected_count = CASES[case]
    df = spark.range(0, num_rows, 1, 2).selectExpr(f"{key_expr} AS shelf", "0 AS stock")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        assert_balanced(
            align_by_key(target=df, batch=df.toDF("shelf", "delivery"), key=["shelf"]),
            expected_count,
        )
        assert_balanced(
            merge_pairwise(target=df, batch=df, key=["shelf"]), expected_count
        )
