"""Tests that evaluate the fitted models on held-out days and synthetic cases."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odoflow import schemas
from odoflow.catalog import QUERIES
from odoflow.plans.learning.forecast import backtest_last_day
from odoflow.plans.learning.gear_lines import detect_anomalies, fit_gear_ratios
from odoflow.plans.learning.gear_prediction import predict_last_day
from odoflow.plans.learning.rpm_limits import compute_clipped_rpm_limits
from odoflow.plans.learning.speeding_risk import build_daily_examples, score_last_day
from odoflow.plans.learning.styles import FEATURES, cluster_styles
from odoflow.plans.learning.unusual_trips import score_trips, extract_trip_features
from odoflow.sources.tables import read_table
from odoflow.specs import load_spec_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    connect_duckdb,
    collect_sorted_rows,
)

ENGINE_SCHEMA = StructType([*schemas.SENSOR_EVENT, schemas.CARS["model_id"]])


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def make_engine_row(speed, rpm):
    return None, None, 1, speed, rpm, 1, 1


def test_collinear_points_fit_exactly_with_no_anomalies(spark):
    rows = [
        make_engine_row(3 * step, 1000 + 100 * step) for step in [0, 1, 2] * 30 + [60]
    ]
    collinear_df = spark.createDataFrame(rows, ENGINE_SCHEMA)
    assert_same_rows(
        fit_gear_ratios(collinear_df).collect(), [(1, 1, 91, 100 / 3, 1000.0, 0.0)]
    )
    assert detect_anomalies(collinear_df).collect() == []

    perturbed_df = spark.createDataFrame(
        [*rows, make_engine_row(3, 1101)], ENGINE_SCHEMA
    )
    assert sorted(row.rpm for row in detect_anomalies(perturbed_df).collect()) == [
        1101,
        7000,
    ]


def test_sigma_clipping_keeps_value_at_exactly_three_sigma(spark):
    # If all but one of n values are equal, the outlier is sqrt(n - 1) standard deviations from the mean.
    rpms_by_car = {1: [1001] * 9 + [7], 2: [1001] * 10 + [7], 3: [2**31 - 1] * 3}
    rows = [(car, rpm) for car, rpms in rpms_by_car.items() for rpm in rpms]
    readings = spark.createDataFrame(rows, "car_id long, rpm int")
    cars = spark.createDataFrame(
        [(car, car) for car in rpms_by_car], "car_id long, model_id long"
    )
    limits = collect_sorted_rows(compute_clipped_rpm_limits(readings, cars))
    assert [row[:4] for row in limits] == [(1, 10, 10, 0), (2, 11, 10, 1), (3, 3, 3, 0)]


def test_sigma_clipping_is_exact_for_values_far_outside_sensor_range(spark):
    values = (np.random.default_rng(4).standard_t(3, 2000) * 200_000).astype(int)
    readings = spark.createDataFrame(
        [(1, int(rpm)) for rpm in values], "car_id long, rpm int"
    )
    cars = spark.createDataFrame([(1, -5)], "car_id long, model_id long")
    n_iterations = 0
    while (is_outlier := abs(values - values.mean()) > 3 * values.std()).any():
        values, n_iterations = values[~is_outlier], n_iterations + 1
    expected = (
        -5,
        2000,
        len(values),
        n_iterations,
        values.mean(),
        values.mean() + 3 * values.std(),
    )
    assert_same_rows(compute_clipped_rpm_limits(readings, cars).collect(), [expected])


@pytest.mark.parametrize("tables", ["fleet", "large_fleet"])
def test_gear_classifier_halves_speed_rule_error_rate(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES["gear_classifier"](spark, data_dir)
    holdout_sql = f"""
        SELECT model_id, speed, rpm, gear, count(*) AS n_readings,
               round(speed / 30)::INT AS rule_gear
        FROM (FROM ({load_spec_sql("engine_readings")})
              QUALIFY event_time::DATE = max(event_time::DATE) OVER ())
        GROUP BY ALL
    """
    assert_matches_sql(result.drop("predicted_gear"), holdout_sql, data_dir)
    predictions = to_pandas(result)
    n_errors = predictions.n_readings[
        predictions.predicted_gear != predictions.gear
    ].sum()
    assert (
        n_errors
        <= predictions.n_readings[predictions.rule_gear != predictions.gear].sum() / 2
    )


def test_gear_classifier_handles_unseen_car_models_and_holds_out_last_day(spark):
    cars = spark.createDataFrame([(1, None, 1, None), (2, None, 9, None)], schemas.CARS)

    def predict(rows):
        return predict_last_day(spark.createDataFrame(rows, schemas.SENSOR_EVENT), cars)

    history = [
        (None, at(), 1, speed, 800 + speed * ratio, gear)
        for gear, ratio in [(1, 90), (2, 40)]
        for speed in range(30, 60)
    ]
    last_day = [(None, at(days=1), 1, 45, 4850, 6)] * 500 + [
        (None, at(days=1), 2, 44, 2560, 0)
    ]
    invalid_rows = [
        (None, at(days=2), 3, 45, 900, 1),
        (None, at(days=2), 1, 255, 900, 1),
    ]
    predictions = predict(history + last_day + invalid_rows)
    assert collect_sorted_rows(predictions["model_id", "predicted_gear"]) == [
        (1, 1),
        (9, 2),
    ]

    fallback_predictions = predict([(None, at(), 1, 199, 5000, 1)])
    assert collect_sorted_rows(fallback_predictions["rule_gear", "predicted_gear"]) == [
        (7, 6)
    ]


def test_gear_classifier_learns_neutral_gear(spark):
    cars = spark.createDataFrame([(1, None, 1, None)], schemas.CARS)
    idling = [(None, at(), 1, 0, 790 + n % 20, 0) for n in range(1000)]
    driving = [(None, at(), 1, speed, 800 + 90 * speed, 1) for speed in range(1, 40)]
    last_day = [(None, at(days=1), 1, 0, 800, 0), (None, at(days=1), 1, 20, 2600, 1)]
    readings = spark.createDataFrame(idling + driving + last_day, schemas.SENSOR_EVENT)
    assert collect_sorted_rows(
        predict_last_day(readings, cars)["gear", "predicted_gear"]
    ) == [(0, 0), (1, 1)]


def best_kmeans_cost(points, n_init=40):
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(n_init):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(50):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("tables", ["small_fleet", "fleet", "large_fleet"])
def test_style_clusters_converge_with_near_optimal_cost(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES["driving_style_clusters"](spark, data_dir)
    features_sql = f"""
        SELECT car_id, avg(speed) AS mean_speed, avg(rpm) AS mean_rpm,
               avg(gear_rule::INT) AS mismatch_share
        FROM ({load_spec_sql("utc_readings")})
        WHERE speed BETWEEN 0 AND 199 AND rpm BETWEEN 0 AND 7999 AND gear BETWEEN 0 AND 6
        GROUP BY car_id HAVING count(car_id) >= 10
    """
    assert_matches_sql(result.drop("style"), features_sql, data_dir)

    cars = to_pandas(result)
    points = (cars[list(FEATURES)] / cars[list(FEATURES)].std(ddof=0)).to_numpy()
    labels = cars["style"].to_numpy() - 1
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == k].mean(axis=0) for k in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    if len(cars) >= 100:
        assert distances[
            np.arange(len(labels)), labels
        ].sum() <= 1.1 * best_kmeans_cost(points)


@pytest.mark.parametrize("speeds", [[50], [50, 60], [50, 50.001, 50.002, 190]])
def test_up_to_four_distinct_feature_vectors_get_separate_clusters(spark, speeds):
    rows = [
        (car, float(speed), 3000.0, 0.1) for car, speed in enumerate(speeds + [50] * 40)
    ]
    styles = cluster_styles(spark.createDataFrame(rows, ["car_id", *FEATURES]))
    expected = [(speed, style) for style, speed in enumerate(speeds, 1)]
    assert collect_sorted_rows(styles["mean_speed", "style"].distinct()) == expected


def test_forecast_outperforms_mean_baseline(spark, large_fleet):
    result = to_pandas(QUERIES["alert_volume_forecast"](spark, large_fleet))
    windows = (
        connect_duckdb(large_fleet).sql(load_spec_sql("timed_alerts")).df().window_start
    )
    is_last_day = windows.dt.date == windows.max().date()
    actual = result.set_index("window_start").actual_alerts
    assert len(actual) == 96
    assert actual[actual > 0].to_dict() == windows[is_last_day].value_counts().to_dict()

    train_windows = windows[~is_last_day]
    baseline = len(train_windows) / (96 * train_windows.dt.date.nunique())
    mae = (result.forecast_alerts - result.actual_alerts).abs().mean()
    assert mae <= 0.9 * (baseline - result.actual_alerts).abs().mean()


def test_forecast_has_no_leakage_from_holdout_day(spark):
    def forecast(timestamps):
        alerts = spark.createDataFrame(
            [(timestamp,) for timestamp in timestamps], "event_time timestamp"
        )
        return collect_sorted_rows(
            backtest_last_day(alerts)["window_start", "forecast_alerts"]
        )

    history = [at(days=1, hours=8)] * 10
    low_volume_forecast = forecast([*history, at(days=2)])
    assert low_volume_forecast == forecast(history + [at(days=2, hours=20)] * 50)
    assert sum(value for _, value in low_volume_forecast) == pytest.approx(10)
    assert [value for _, value in forecast(history)] == [0] * 96


def roc_auc(scores, labels):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].mean() - (n_positive + 1) / 2) / n_negative


def test_risk_model_auc_is_comparable_to_prior_speeding_share(spark, large_fleet):
    cars = to_pandas(QUERIES["speeding_risk_model"](spark, large_fleet))
    assert cars.risk.between(0, 1).all()
    assert cars.risk.mean() == pytest.approx(cars.sped.mean(), abs=0.08)
    baseline_auc = roc_auc(cars.prior_speeding_share, cars.sped)
    assert roc_auc(cars.risk, cars.sped) >= baseline_auc - 0.03


def test_risk_model_has_no_leakage_from_holdout_day(spark, awkward):
    readings = read_table(spark, awkward, "sensor_readings")
    scores = score_last_day(build_daily_examples(readings))
    expected_sql = f"""
        SELECT car_id, avg(speed_rule::INT) FILTER (NOT is_last) AS prior_speeding_share,
               bool_or(speed_rule) FILTER (is_last) AS sped
        FROM (SELECT *, event_time::DATE = max(event_time::DATE) OVER () AS is_last
              FROM ({load_spec_sql("utc_readings")}) WHERE car_id NOTNULL AND speed BETWEEN 0 AND 199)
        GROUP BY car_id HAVING prior_speeding_share NOTNULL AND sped NOTNULL
    """
    assert_matches_sql(scores.drop("risk"), expected_sql, awkward)

    is_valid_holdout = (F.col("event_time") >= at(days=4)) & F.col("speed").between(
        0, 199
    )
    low_speed_readings = readings.withColumn(
        "speed", F.when(is_valid_holdout, 10).otherwise(F.col("speed"))
    )
    low_speed_scores = score_last_day(build_daily_examples(low_speed_readings))
    assert scores.where("sped").count() > low_speed_scores.where("sped").count()
    assert_same_rows(
        low_speed_scores["car_id", "risk"].collect(), scores["car_id", "risk"].collect()
    )


def test_injected_trip_anomalies_are_flagged_with_likely_cause(spark):
    rng = random.Random(2)
    injected_anomalies = {
        (3, 4): "other_driver",
        (5, 2): "fault",
        (7, 9): "fault",
        (8, 0): "fault",
    }
    rows = []
    for car in range(12):
        for trip in range(30):
            for point in range(20):
                speed = (
                    40 + 5 * car + rng.randrange(-10, 11) + 70 * ((car, trip) == (3, 4))
                )
                if (car, trip) == (5, 2):
                    speed = 65
                gear = min(6, max(1, round(speed / 30)))
                rpm = 800 + speed * 90 // gear + 1500 * ((car, trip) == (7, 9))
                if (car, trip) != (5, 2):
                    rpm += rng.randrange(100)
                if (car, trip) == (8, 0) and point % 2:
                    rpm = rng.choice([None, 65535])
                event_time = at(hours=5 * trip, seconds=10 * point - 90)
                rows.append((None, event_time, car, speed, rpm, gear))
    rows += [(None, None, 1, 50, 900, 1), (None, at(), None, 50, 900, 1), *rows[:30]]
    # Edge cases: a three-reading high-RPM trip, a normal single-reading trip and an unregistered car.
    injected_anomalies[2, 31] = "fault"
    rows += [
        (None, at(hours=155, seconds=10 * n - 90), 2, 50 + n, 5000, 2) for n in range(3)
    ]
    rows += [(None, at(hours=160), 2, 58, 3450, 2), (None, at(), 99, 60, 3500, 2)]

    readings = spark.createDataFrame(rows, schemas.SENSOR_EVENT)
    cars = spark.createDataFrame([(car, None, 1, 1) for car in range(12)], schemas.CARS)
    trips = score_trips(extract_trip_features(readings, cars)).collect()
    assert len(trips) == 12 * 30 + 3
    flagged = {
        (trip.car_id, trip.trip_start): trip.suspect
        for trip in trips
        if trip.is_unusual
    }
    assert flagged == {
        (car, at(hours=5 * trip, seconds=-90)): cause
        for (car, trip), cause in injected_anomalies.items()
    }


def test_flagged_trips_agree_with_review_labels(spark, large_fleet):
    def load_table(name):
        return spark.read.parquet(f"{large_fleet}/{name}.parquet")

    followup_readings = load_table("followup_readings")
    readings = (
        load_table("sensor_readings")
        .select(followup_readings.columns)
        .union(followup_readings)
    )
    trips = score_trips(extract_trip_features(readings, load_table("cars")))
    reviewed = trips.join(load_table("trip_reviews"), "car_id")
    reviewed = to_pandas(reviewed.where("driven_at BETWEEN trip_start AND trip_end"))
    latest_reviews = (
        reviewed.sort_values("review_id").groupby(["car_id", "trip_start"]).tail(1)
    )
    flag_rates = latest_reviews.groupby("finding").is_unusual.mean()
    assert (
        flag_rates["fault"] > 0.6
        and flag_rates["other_driver"] > 0.2
        and flag_rates["normal"] < 0.03
    )
    true_positives = latest_reviews[
        latest_reviews.is_unusual & (latest_reviews.finding != "normal")
    ]
    assert (true_positives.suspect == true_positives.finding).mean() > 0.9
