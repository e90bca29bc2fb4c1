"""Helpers for referencing columns and combining conditions.

Every ``Column`` operation makes several JVM calls, so expressions that are repeated for each column of a wide
table are built as a Spark SQL string and passed in a single call.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark resolves it even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Apply ``quote_identifier`` to each name."""
    return [quote_identifier(name) for name in names]


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.col(quote_identifier(name))


def json_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal from a JSON string that Spark parses once, avoiding a literal per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def optimization_barrier(value: Column) -> Column:
    """Evaluate an expression in its own plan node, so Spark neither inlines it nor pushes filters below it."""
    return F.explode(F.array(value))


def any_of(conditions: Iterable[str]) -> Column:
    """Combine SQL conditions with OR, returning false if there are none."""
    return F.expr(" OR ".join(f"({condition})" for condition in conditions) or "false")


def count_true(conditions: Iterable[str]) -> Column:
    """Count the SQL conditions that are true for each row. Conditions must not evaluate to null."""
    return F.expr(" + ".join(f"int({condition})" for condition in conditions) or "0")
