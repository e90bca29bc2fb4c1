"""Strategies for merging a batch into a target.

Keys need not be unique. For a key with m target rows and n batch rows, both at least one:

* ``upsert`` returns the n batch rows,
* ``insert_only`` returns the m target rows,
* ``merge_pairwise`` returns each target row n times.

Unmatched rows from either side are kept. Conflicts are resolved per row, so nulls in the chosen row stay null.
Target and batch are keyword-only because swapping them silently changes the merge semantics.
The batch is evaluated more than once and must be deterministic.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.errors import DuplicateKeyError, SchemaMismatchError
from tripledger.functions.columns import quote_identifiers
from tripledger.operators.hot_keys import join_lookup
from tripledger.operators.keyed import count_by, distinct_keys, group_by, join_on_key
from tripledger.operators.pairs import spread_join
from tripledger.operators.sieve import KeyBloomFilter, find_sparse_periods
from tripledger.operators.sizes import estimate_size_bytes, will_be_broadcast
from tripledger.operators.versions import get_latest_versions

_COUNT_COLUMN = "_batch_rows"

# Above this size ratio to a broadcastable batch, the target is filtered to the batch's keys before the shuffle.
_SIZE_RATIO_THRESHOLD = 20


def retained_rows(
    *, target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is not in the batch."""
    return join_lookup(target, distinct_keys(batch, key), key, "left_anti")


def find_new_rows(
    *, target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target."""
    target_keys = distinct_keys(target, key)
    batch_keys = distinct_keys(batch, key)
    if will_be_broadcast(batch_keys) and estimate_size_bytes(
        target_keys
    ) > _SIZE_RATIO_THRESHOLD * estimate_size_bytes(batch_keys):
        target_keys = distinct_keys(
            join_on_key(target, batch_keys, key, "left_semi"), key
        )
    return join_lookup(batch, target_keys, key, "left_anti")


def matched_rows(
    *,
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return each target row whose key is in the batch once, with any ``aggregates`` of that key's batch rows."""
    lookup_df = (
        group_by(batch, key).agg(*aggregates)
        if aggregates
        else distinct_keys(batch, key)
    )
    return join_lookup(target, lookup_df, key, "inner")


def upsert(
    *, target: DataFrame | None, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all batch rows plus unmatched target rows (SCD Type 1). ``target`` is None on an initial load."""
    if target is None:
        return batch
    _require_same_columns(target, batch, key)
    return retained_rows(target=target, batch=batch, key=key).unionByName(batch)


def upsert_in_order(
    *,
    target: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Upsert several batches at once, as if applied sequentially in ascending order of their ``version`` columns.

    The result has the target's columns, so version columns are kept only if the target has them.
    """
    if target is None:
        return get_latest_versions(batch, key, version)
    batch_only_columns = [name for name in version if name not in target.columns]
    _require_same_columns(target, batch.drop(*batch_only_columns), key)
    tagged_target = target.withColumn("_incoming", F.lit(False))
    tagged_batch = batch.withColumn("_incoming", F.lit(True))
    versions_df = tagged_target.unionByName(tagged_batch, allowMissingColumns=True)
    # A key's target rows rank together as its oldest version, regardless of their version values.
    rank = F.when(F.col("_incoming"), F.struct(*quote_identifiers(version)))
    return get_latest_versions(
        versions_df.withColumn("_rank", rank), key, ["_rank"]
    ).drop("_incoming", "_rank", *batch_only_columns)


def upsert_unambiguous(
    *, target: DataFrame | None, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert only the keys with exactly one batch row. ``find_ambiguous_rows`` returns the skipped rows."""
    accepted_df = join_lookup(batch, _find_duplicate_keys(batch, key), key, "left_anti")
    if target is None:
        return accepted_df
    _require_same_columns(target, batch, key)
    single_row_keys = count_by(batch, key, _COUNT_COLUMN).filter(
        F.col(_COUNT_COLUMN) == 1
    )
    return join_lookup(target, single_row_keys, key, "left_anti").unionByName(
        accepted_df
    )


def find_ambiguous_rows(batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """All rows of the keys that occur more than once."""
    return join_lookup(batch, _find_duplicate_keys(batch, key), key, "left_semi")


def require_unique_keys(batch: DataFrame, key: Sequence[str]) -> None:
    """Raise ``DuplicateKeys``, naming an example, if any key occurs more than once."""
    duplicate = _find_duplicate_keys(batch, key).first()
    if duplicate is not None:
        key_values = ", ".join(f"{name}={duplicate[name]}" for name in key)
        raise DuplicateKeyError(
            f"the batch repeats keys, such as ({key_values}) with {duplicate[_COUNT_COLUMN]} rows"
        )


def insert_only(
    *, target: DataFrame | None, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all target rows plus batch rows with new keys. Updates to existing keys are discarded."""
    if target is None:
        return batch
    _require_same_columns(target, batch, key)
    return target.unionByName(find_new_rows(target=target, batch=batch, key=key))


def merge_pairwise(
    *,
    target: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    class_column: str | None = None,
) -> DataFrame:
    """Merge with a full outer join that prefers target values, emitting a target row once per matching batch row.

    Use this to reproduce and keep loading targets that were built this way. Duplicate keys fan out on every run.
    ``class_column`` names an extra column that labels each row 'retained', 'new' or 'matched'.
    """
    label_column = class_column or "_row_class"
    if target is None:
        merged_df = batch.withColumn(label_column, F.lit("new"))
    else:
        _require_same_columns(target, batch, key)
        value_struct = F.struct(
            F.lit(True).alias("_present"), *quote_identifiers(target.drop(*key).columns)
        )
        packed_target = target.select(
            *quote_identifiers(key), value_struct.alias("_stored")
        )
        joined_df = spread_join(
            packed_target,
            batch.select(*quote_identifiers(key), value_struct.alias("_incoming")),
            key,
            "full",
        )
        label = (
            F.when(F.isnull("_stored"), "new")
            .when(F.isnull("_incoming"), "retained")
            .otherwise("matched")
        )
        resolved_df = joined_df.withColumns(
            {"_winner": F.coalesce("_stored", "_incoming"), label_column: label}
        )
        merged_df = resolved_df.select("*", "_winner.*").select(
            quote_identifiers([*target.columns, label_column])
        )
    return merged_df if class_column else merged_df.drop(label_column)


def merge_affected_periods(
    merge_fn: Callable[..., DataFrame],
    *,
    target: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    period: Column,
) -> DataFrame:
    """Apply ``merge_fn`` without shuffling target rows in periods that have no batch rows.

    ``period`` must depend only on the key, never be null, and have low cardinality, such as a month.
    Large periods with few batch rows go through a Bloom filter, so the shuffle scales with the batch, not the history.
    """
    if target is None or will_be_broadcast(distinct_keys(batch, key)):
        return merge_fn(target=target, batch=batch, key=key)
    target_counts, batch_counts = (
        Counter(dict(df.groupBy(period).count().collect())) for df in (target, batch)
    )
    sparse_periods = find_sparse_periods(stored=target_counts, incoming=batch_counts)
    unaffected_df = target.filter(~period.isin(list(batch_counts)))
    candidates_df = target.filter(
        period.isin([value for value in batch_counts if value not in sparse_periods])
    )
    if sparse_periods:
        is_sparse = period.isin(list(sparse_periods))
        bloom_filter = KeyBloomFilter(
            batch.filter(is_sparse), key, sparse_periods.total()
        )
        sparse_df = target.filter(is_sparse)
        unaffected_df = unaffected_df.unionByName(bloom_filter.passed(sparse_df))
        candidates_df = candidates_df.unionByName(bloom_filter.caught(sparse_df))
    return unaffected_df.unionByName(
        merge_fn(target=candidates_df, batch=batch, key=key)
    )


def align_by_key(
    *, target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a full outer join with the key, ``side`` ('both', 'target' or 'batch'), then all non-key columns."""
    value_columns = [
        name for name in (*target.columns, *batch.columns) if name not in key
    ]
    if len({name.lower() for name in ("side", *value_columns)}) <= len(value_columns):
        raise SchemaMismatchError(
            f"columns outside the key need names of their own, other than 'side': {value_columns}"
        )
    tagged_target = target.withColumn("_stored", F.lit(True))
    tagged_batch = batch.withColumn("_incoming", F.lit(True))
    side = (
        F.when(F.isnull("_stored"), "batch")
        .when(F.isnull("_incoming"), "target")
        .otherwise("both")
    )
    joined_df = spread_join(tagged_target, tagged_batch, key, "full")
    return joined_df.select(
        *quote_identifiers(key), side.alias("side"), *quote_identifiers(value_columns)
    )


def _find_duplicate_keys(batch: DataFrame, key: Sequence[str]) -> DataFrame:
    return count_by(batch, key, _COUNT_COLUMN).filter(F.col(_COUNT_COLUMN) > 1)


def _require_same_columns(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> None:
    target_fields, batch_fields = (
        {f"{name.lower()} {data_type}" for name, data_type in df.dtypes}
        for df in (target, batch)
    )
    if target_fields != batch_fields:
        raise SchemaMismatchError(
            f"only in the target: {sorted(target_fields - batch_fields)}; only in the batch: {sorted(batch_fields - target_fields)}"
        )
    missing_columns = {name.lower() for name in key} - {
        name.lower() for name in target.columns
    }
    if missing_columns:
        raise SchemaMismatchError(f"missing key columns: {sorted(missing_columns)}")
