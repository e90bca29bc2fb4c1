"""Expressions for timestamps without a time zone (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.columns import quote_identifier

UNKNOWN_MONTH = "unknown"


def load_timestamp(load_time: datetime | None = None) -> Column:
    """Return the load time in UTC as a literal, defaulting to the current time.

    ``current_timestamp()`` changes between Spark actions, and a load runs several.
    A naive ``load_time`` is assumed to be in UTC.
    """
    timestamp = load_time or datetime.now(UTC)
    return wall_clock_literal(
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def wall_clock_literal(timestamp: datetime | None) -> Column:
    """Return a literal with exactly this wall-clock time, regardless of the system or session time zone."""
    return F.lit(timestamp.isoformat() if timestamp else None).cast("timestamp_ntz")


def format_month(time_col: str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``, returning 'unknown' for null."""
    date_str = F.col(time_col).cast("date").cast("string")
    return F.coalesce(
        F.left(date_str, F.length(date_str) - len("-dd")), F.lit(UNKNOWN_MONTH)
    )


def truncate_to_hour(time_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = F.col(time_col).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time_col))


def to_epoch_micros(time_col: str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00:00 in wall-clock time."""
    return F.expr(
        f"({quote_identifier(time_col)} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND"
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds from ``start_col`` to ``end_col``, negative if the end precedes the start."""
    return (F.col(end_col) - F.col(start_col)).cast("long")
