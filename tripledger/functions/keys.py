"""Expressions that concatenate or hash a composite key into a single value."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.columns import quote_identifiers

# The result of key_hash for any key that contains a null.
NULL_KEY_HASH = 42


def key_text(key_cols: Sequence[str]) -> Column:
    """Concatenate the key columns without a separator. The result is null if any of them is null."""
    return F.concat(*_cast_to_strings(key_cols))


def key_hash(key_cols: Sequence[str]) -> Column:
    """Compute the signed 32-bit Murmur3 hash of the concatenated key, as stored in existing targets.

    The hash is not unique: (1, 23) and (12, 3) give the same string, every key with a null hashes to 42, and
    random collisions appear at tens of thousands of keys. Merges therefore join on the key columns instead.
    """
    return F.hash(key_text(key_cols))


def key_fingerprint(key_cols: Sequence[str]) -> Column:
    """Compute a hex SHA-256 fingerprint that is safe to use as a surrogate key.

    Values are length-prefixed and nulls are encoded as a dash, so distinct keys never share a hash input.
    """
    encoded = (
        F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-"))
        for text in _cast_to_strings(key_cols)
    )
    return F.sha2(F.concat(*encoded), 256)


def key_digest(
    key_cols: Sequence[str], seed: int = 0, types: Sequence[str] | None = None
) -> Column:
    """Compute a fast, uniformly distributed 64-bit hash for sketches, sampling and filters.

    The hash depends on the column types, so pass common ``types`` when they differ between tables. Spark's hash
    skips nulls, so each value is followed by a null flag to distinguish (1, null) from (null, 1).
    """
    exprs = quote_identifiers(key_cols)
    if types:
        exprs = [
            f"CAST({name} AS {data_type})"
            for name, data_type in zip(exprs, types, strict=True)
        ]
    hash_args = "".join(f", {expr}, isnull({expr})" for expr in exprs)
    return F.expr(f"xxhash64({seed:d}{hash_args})")


def _cast_to_strings(key_cols: Sequence[str]) -> list[Column]:
    return [F.expr(f"CAST({name} AS string)") for name in quote_identifiers(key_cols)]
