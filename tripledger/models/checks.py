"""Validation of the latest monthly batch against models trained only on earlier batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.models.fares import FareModel
from tripledger.models.rate_codes import RateCodeModel
from tripledger.trips import BATCH_MONTH, KEY_COLUMNS


def expected_fares(batches: DataFrame) -> DataFrame:
    """Return each row of the latest batch with its actual fare and ``expected_fare``."""
    training_df, latest_df = _split_latest_batch(batches)
    return FareModel.fit(training_df).predict(
        latest_df.select(*KEY_COLUMNS, "trip_distance", "ratecodeid", "fare_amount")
    )


def proposed_rate_codes(batches: DataFrame) -> DataFrame:
    """Return each row of the latest batch with its rate code, if any, and ``predicted_ratecodeid``."""
    training_df, latest_df = _split_latest_batch(batches)
    return RateCodeModel.fit(training_df).predict(
        latest_df.select(*KEY_COLUMNS, "trip_distance", "fare_amount", "ratecodeid")
    )


def _split_latest_batch(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    latest_month = F.lit(batches.agg(F.max(BATCH_MONTH)).first()[0])
    return batches.filter(F.col(BATCH_MONTH) < latest_month), batches.filter(
        F.col(BATCH_MONTH) == latest_month
    )
