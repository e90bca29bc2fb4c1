"""Balanced, consistent assignment of rows to shards using Maglev hashing.

The lookup table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Each
shard has a permutation of the slots derived only from its ID, and shards claim their next free slot round-robin.
Slot counts therefore differ by at most one, and adding or removing a shard reassigns few rows among the others.
Assigning a row takes one hash and one lookup in the broadcast table, using only built-in Spark functions.
"""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.columns import column, json_literal, quote_identifiers
from tripledger.storage import Folder, Location

TABLE_SLOTS = 65_537

# Caps the broadcast size while still allowing 100 slots per shard for 10,000 shards.
MAX_TABLE_SLOTS = 1 << 20


def build_slot_table(
    shards: int | Iterable[int], slots: int = TABLE_SLOTS
) -> list[int]:
    """Return the shard ID for each slot. ``shards`` is a shard count, or the active IDs if some were removed."""
    shard_ids = range(shards) if isinstance(shards, int) else sorted(set(shards))
    if not 2 <= slots <= MAX_TABLE_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"the number of slots must be a prime up to {MAX_TABLE_SLOTS}, not {slots}"
        )
    if not 0 < len(shard_ids) <= slots:
        raise ValueError(
            f"{slots} slots serve 1 to {slots} shards, not {len(shard_ids)}"
        )
    round_robin = itertools.cycle(
        [(shard, _slot_permutation(shard, slots)) for shard in shard_ids]
    )
    slot_to_shard: dict[int, int] = {}
    for shard, permutation in itertools.islice(round_robin, slots):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def build_lookup_table(
    spark: SparkSession, shards: int | Iterable[int], slots: int = TABLE_SLOTS
) -> DataFrame:
    """Return the ``slot`` to ``shard`` mapping as a DataFrame. Its size depends only on the arguments, not on data."""
    shard_array = json_literal(build_slot_table(shards, slots), "array<int>")
    return spark.range(1, numPartitions=1).select(
        F.posexplode(shard_array).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    key_columns: Sequence[str],
    shards: int | Iterable[int],
    *,
    slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any existing columns with those names.

    Rows with the same key, including duplicates, go to the same shard. Null is treated as a regular key value.
    """
    slot = F.pmod(F.xxhash64(*map(column, key_columns)), F.lit(slots)).cast("int")
    data_columns = quote_identifiers(df.drop("slot", "shard").columns)
    lookup_df = F.broadcast(build_lookup_table(df.sparkSession, shards, slots))
    return (
        df.select(*data_columns, slot.alias("slot"))
        .join(lookup_df, "slot")
        .select(*data_columns, "slot", "shard")
    )


def write_shards(
    df: DataFrame,
    folder: Folder,
    key_columns: Sequence[str],
    shards: int | Iterable[int],
    *,
    slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Write ``df`` as Parquet to ``<folder>/shard=<number>`` and read it back. The folder must not already exist.

    Adaptive query execution splits a skewed shard, such as one with a hot key, into multiple tasks and files.
    """
    sharded_df = assign_shards(df, key_columns, shards, slots=slots)
    target = Location(df.sparkSession, folder)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        str(target)
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(target.literal)


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return the slots in the shard's preference order. ``slots`` is prime, so any stride visits each slot once."""
    quotient, offset = divmod(
        int.from_bytes(hashlib.sha256(b"%d" % shard).digest()), slots
    )
    stride = 1 + quotient % (slots - 1)
    return ((offset + step * stride) % slots for step in range(slots))
