"""Tests that the models are accurate on a holdout month and return predictions for any input."""

import math
from datetime import datetime, timedelta
from statistics import median, mode

import pytest
from pyspark.sql import functions as F

from tests import awkward_data
from tests.support import (
    NOON,
    to_multiset,
    create_df,
    key_of,
    read_table,
    session_settings,
    trip,
)
from tripledger import trips
from tripledger.models import anomalies, checks
from tripledger.models.anomalies import score_incoming_trips
from tripledger.models.fares import FareModel
from tripledger.models.rate_codes import RateCodeModel
from tripledger.queries import predictions
from tripledger.queries.tables import Tables


def split_by_latest_month(data_dir):
    rows = read_table(data_dir, "trip_batches")
    latest_month = max(row["batch_month"] for row in rows)
    return [row for row in rows if row["batch_month"] < latest_month], [
        row for row in rows if row["batch_month"] == latest_month
    ]


def paid(rows):
    return [
        row
        for row in rows
        if row["fare_amount"] is not None and 0 < row["fare_amount"] < math.inf
    ]


def filter_labelled(rows):
    return [row for row in rows if row["ratecodeid"] not in (None, 99)]


def test_fare_model_outperforms_median_baseline(spark, medium_data):
    baseline_fare = median(
        row["fare_amount"] for row in paid(split_by_latest_month(medium_data)[0])
    )
    rows = paid(predictions.expected_fare_model(spark, medium_data).collect())
    median_abs_error = median(abs(row.fare_amount - row.expected_fare) for row in rows)
    assert (
        median_abs_error
        < median(abs(row.fare_amount - baseline_fare) for row in rows) / 8
    )


def test_rate_code_model_outperforms_majority_class_baseline(spark, medium_data):
    baseline_code = mode(
        row["ratecodeid"]
        for row in filter_labelled(split_by_latest_month(medium_data)[0])
    )
    rows = filter_labelled(predictions.impute_rate_code(spark, medium_data).collect())
    error_count = sum(row.ratecodeid != row.predicted_ratecodeid for row in rows)
    assert error_count < sum(row.ratecodeid != baseline_code for row in rows) / 4


def test_every_edge_case_row_gets_valid_predictions(spark, awkward):
    batches_df = Tables(spark, awkward).trip_batches
    predictions_df = RateCodeModel.fit(batches_df).predict(
        FareModel.fit(batches_df).predict(batches_df)
    )
    rows = predictions_df.selectExpr(
        "expected_fare AS fare", "predicted_ratecodeid AS code"
    ).collect()
    assert len(rows) == batches_df.count()
    assert all(0 <= row.fare < math.inf for row in rows)
    assert {row.code for row in rows} <= {
        row["ratecodeid"]
        for row in filter_labelled(read_table(awkward, "trip_batches"))
    }


@pytest.mark.parametrize(
    ("query", "hidden"),
    [
        (predictions.expected_fare_model, "fare_amount"),
        (predictions.impute_rate_code, "ratecodeid"),
    ],
)
def test_returns_all_holdout_rows_without_label_leakage(
    spark, small_data, tmp_path, query, hidden
):
    train_rows, holdout_rows = split_by_latest_month(small_data)
    relabelled_dir = awkward_data.write(
        tmp_path,
        {"trip_batches": train_rows + [{**row, hidden: 6} for row in holdout_rows]},
    )
    result_df = query(spark, small_data)
    assert to_multiset(result_df, *result_df.columns[:-1]) == to_multiset(
        holdout_rows, *result_df.columns[:-1]
    )
    assert to_multiset(query(spark, relabelled_dir).drop(hidden)) == to_multiset(
        result_df.drop(hidden)
    )


def test_predicts_zero_fare_and_null_rate_code_without_training_data(
    spark, tmp_path, empty
):
    single_month_dir = awkward_data.write(
        tmp_path, {"trip_batches": [{"batch_month": "2025-01", **trip()}]}
    )
    assert to_multiset(
        predictions.expected_fare_model(spark, single_month_dir), "expected_fare"
    ) == to_multiset([(0.0,)])
    assert to_multiset(
        predictions.impute_rate_code(spark, single_month_dir), "predicted_ratecodeid"
    ) == to_multiset([(None,)])
    for query in (
        predictions.expected_fare_model,
        predictions.impute_rate_code,
        predictions.trip_anomaly_scores,
    ):
        assert query(spark, empty).collect() == []


@pytest.mark.parametrize(
    "fault", [{"fare_amount": 400.0}, {"trip_distance": 150.0}, {"ratecodeid": 2}]
)
def test_models_are_robust_to_heavily_duplicated_bad_record(spark, medium_data, fault):
    batches_df = Tables(spark, medium_data).trip_batches
    bad_record_df = create_df(
        spark, [trip(pulocationid=77, **fault)], trips.FILE_SCHEMA
    )
    duplicates_df = bad_record_df.withColumn(
        "batch_month",
        F.explode(F.array_repeat(F.lit("2025-01"), batches_df.count() // 2)),
    )
    train_df = batches_df.unionByName(duplicates_df)
    predictions_df = RateCodeModel.fit(train_df).predict(
        FareModel.fit(train_df).predict(batches_df)
    )
    abs_error = F.expr("abs(expected_fare - fare_amount)")
    is_misclassified = F.expr("int(predicted_ratecodeid != ratecodeid)")
    median_abs_error, error_rate = (
        predictions_df.filter("ratecodeid < 99")
        .agg(F.median(abs_error), F.avg(is_misclassified))
        .first()
    )
    assert median_abs_error < 0.75
    assert error_rate < 0.015


def test_fare_model_fits_tariff_per_rate_code_regardless_of_units(spark, medium_data):
    rate_code = F.pmod(F.hash(trips.PICKUP), F.lit(300))
    scaled_fare = F.col("fare_amount") * 1000 * (1 + rate_code % 7)
    overrides = {
        "ratecodeid": rate_code + 5000,
        "fare_amount": scaled_fare,
        "trip_distance": F.col("trip_distance") * 1609,
    }
    metered_df = (
        Tables(spark, medium_data)
        .trip_batches.filter("ratecodeid = 1")
        .withColumns(overrides)
    )
    rows = paid(checks.expected_fares(metered_df).collect())
    assert median(abs(row.expected_fare / row.fare_amount - 1) for row in rows) < 0.02


def test_fare_model_fits_single_row_rate_code_and_extrapolates_to_long_trips(spark):
    def make_metered_trip(miles):
        return trip(
            trip_distance=float(miles),
            dropoff=NOON + timedelta(minutes=miles),
            fare_amount=4.0 + 2 * miles,
        )

    train_rows = [
        *map(make_metered_trip, range(1, 30)),
        trip(ratecodeid=777, fare_amount=5000.0),
    ]
    test_rows = [
        make_metered_trip(9000),
        trip(ratecodeid=777),
        {**make_metered_trip(10), "ratecodeid": -5},
    ]
    predictions_df = FareModel.fit(
        create_df(spark, train_rows, trips.FILE_SCHEMA)
    ).predict(create_df(spark, test_rows, trips.FILE_SCHEMA))
    fares = dict(predictions_df.select("ratecodeid", "expected_fare").collect())
    assert fares == pytest.approx({1: 18_004, 777: 5000, -5: 24}, rel=1e-3)


@pytest.mark.parametrize("broadcast_up_to", ["10MB", "-1"])
def test_rate_code_model_handles_hundreds_of_classes_and_large_zone_ids(
    spark, medium_data, broadcast_up_to
):
    zone_id = F.col(trips.DROPOFF_LOCATION_ID) + 1000
    batches_df = Tables(spark, medium_data).trip_batches.withColumns(
        {trips.DROPOFF_LOCATION_ID: zone_id, "ratecodeid": zone_id * 3}
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to}
    ):
        rows = filter_labelled(checks.proposed_rate_codes(batches_df).collect())
    assert len({row.predicted_ratecodeid for row in rows}) > 200
    assert (
        sum(row.ratecodeid != row.predicted_ratecodeid for row in rows) < len(rows) / 20
    )


def test_anomaly_scores_are_deterministic_and_ignore_duplicate_stored_rows(
    spark, small_data
):
    tables = Tables(spark, small_data)
    extra_row = awkward_data.stored(trip())
    baseline_df = tables.stored_trips.union(
        create_df(spark, [extra_row], tables.stored_trips.schema)
    )
    duplicated_df = tables.stored_trips.union(
        create_df(spark, [extra_row] * 1024, tables.stored_trips.schema)
    ).repartition(5)
    scores = [
        to_multiset(score_incoming_trips(stored_df, tables.trip_batches))
        for stored_df in (baseline_df, duplicated_df)
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize("listed_cells", [100_000, 5])
def test_detects_anomalies_in_large_codes_and_amounts_at_any_model_size(
    spark, monkeypatch, listed_cells
):
    monkeypatch.setattr(anomalies, "_MAX_LISTED_CELLS", listed_cells)
    baseline = {
        "pulocationid": 5000,
        "vendorid": 900,
        "tolls_amount": 1e5,
        "total_amount": 1e5 + 19,
    }
    stored_df = create_df(
        spark, [trip(i, **baseline) for i in range(200)], trips.FILE_SCHEMA
    )
    overrides = [
        {},
        {"pulocationid": 5001},
        {"vendorid": 901},
        {"tolls_amount": 1e7, "total_amount": 1e7 + 19},
    ]
    scored_df = score_incoming_trips(
        stored_df,
        create_df(
            spark,
            [trip(**baseline | override) for override in overrides],
            trips.FILE_SCHEMA,
        ),
    )
    assert set(to_multiset(scored_df.filter("anomaly_score > 1"), "main_reason")) == {
        ("pickup_zone",),
        ("vendor",),
        ("tolls",),
    }


def test_injected_anomalies_score_above_p95_with_expected_reasons(spark, medium_data):
    tables = Tables(spark, medium_data)
    scored_rows = (
        predictions.trip_anomaly_scores(spark, medium_data)
        .toArrow()
        .sort_by("anomaly_score")
        .to_pylist()
    )
    normal_row = scored_rows[0]
    p95_score = scored_rows[len(scored_rows) * 95 // 100]["anomaly_score"]
    overrides_by_reason = {
        "passengers": {"passenger_count": 14},
        "total_mismatch": {"total_amount": 5000.0},
        "vendor": {"vendorid": 90},
        "pickup_year": {
            name: normal_row[name].replace(year=datetime.max.year)
            for name in (trips.PICKUP, trips.DROPOFF_DATETIME)
        },
    }
    anomalous_df = create_df(
        spark,
        [{**normal_row, **override} for override in overrides_by_reason.values()],
        tables.trip_batches.schema,
    )
    results = (
        score_incoming_trips(tables.stored_trips, anomalous_df)
        .select("main_reason", "anomaly_score")
        .collect()
    )
    assert {row.main_reason for row in results} == set(overrides_by_reason)
    assert all(row.anomaly_score > p95_score for row in results)


def test_every_incoming_row_gets_score_and_matching_stored_row_count(spark, awkward):
    rows = read_table(awkward, "trip_batches")
    stored_counts = to_multiset(read_table(awkward, "stored_trips"), *trips.KEY_COLUMNS)
    scored_rows = predictions.trip_anomaly_scores(spark, awkward).toArrow().to_pylist()
    assert to_multiset(scored_rows, *rows[0]) == to_multiset(rows)
    assert all(
        0 <= row["anomaly_score"] < math.inf
        and row["stored_rows"] == stored_counts[key_of(row)]
        for row in scored_rows
    )
