"""Validation of incoming trips using models trained on historical trips."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.models.anomalies import score_incoming_trips
from tripledger.models.checks import expected_fares, proposed_rate_codes
from tripledger.queries.tables import Tables


def expected_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fare for each row of the latest monthly file, using a model trained on earlier files."""
    return expected_fares(Tables(spark, data_dir).trip_batches)


def impute_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rate code for each row of the latest monthly file, using a model trained on earlier files."""
    return proposed_rate_codes(Tables(spark, data_dir).trip_batches)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming row's anomaly score against stored trips, the reason, and what the row would overwrite."""
    tables = Tables(spark, data_dir)
    return score_incoming_trips(tables.stored_trips, tables.trip_batches)
