"""Trip features and sample weights shared by the models.

A feature maps values to a variable number of bins: each categorical code is its own bin, and numeric measures use
log-scale bins. Models are lookup tables over the observed bins and are applied with joins.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger import trips
from tripledger.functions.times import seconds_between
from tripledger.operators.hot_keys import with_key_aggregates

# The weight of one trip. Weights are integers, so their sums do not depend on row order.
TRIP_WEIGHT = 1 << 20


def log_scale_bin(value: Column, bins_per_doubling: int) -> Column:
    """Return the log-scale bin of a signed value as an integer-valued double. Zero has its own bin."""
    return F.rint(F.asinh(value) * (bins_per_doubling / math.log(2)) + F.signum(value))


def trip_duration_minutes() -> Column:
    """Return the trip duration in minutes, which is negative if the drop-off precedes the pickup."""
    return seconds_between(trips.PICKUP, trips.DROPOFF_DATETIME) / 60


def with_trip_weights(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Select ``columns`` and add a ``weight`` that splits one trip's weight across the rows sharing a key.

    A record duplicated a million times by a stuck meter therefore counts as a single trip.
    """
    counted_df = with_key_aggregates(df, trips.KEY_COLUMNS, {"_key_rows": F.count("*")})
    return counted_df.select(
        *columns, F.ceil(TRIP_WEIGHT / F.col("_key_rows")).alias("weight")
    )
