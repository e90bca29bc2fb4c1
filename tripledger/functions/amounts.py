"""Column expressions for monetary amounts and other numeric measures."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_AMOUNT_TYPE = DecimalType(10, 2)
_TOTAL_TYPE = DecimalType(20, 2)


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    as_double = value.cast("double")
    return F.when(F.abs(as_double) < math.inf, as_double)


def cents(amount: str) -> Column:
    """Round an amount to the cent, half away from zero. Null, non-finite and overflowing values become 0.

    Decimal sums are exact, so they do not depend on the order in which partitions are aggregated.
    """
    return F.coalesce(F.col(amount).try_cast(_AMOUNT_TYPE), F.lit(0).cast(_AMOUNT_TYPE))


def total(amounts: Column | str) -> Column:
    """Sum ``cents`` values or subtotals, always returning decimal(20,2)."""
    return F.sum(amounts).cast(_TOTAL_TYPE)
