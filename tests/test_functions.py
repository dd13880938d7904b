import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from odoflow.functions.counters import has_color
from odoflow.functions.exact import INTEGER_DECIMAL_TYPE, product_difference
from odoflow.functions.rules import DEFAULT_RULES, AlertRules, expected_gear
from odoflow.functions.times import (
    QUARTER_HOUR,
    period_start,
    utc_date,
    utc_hour,
    format_utc_timestamp,
)


def test_expected_gear_rounds_speed_divided_by_30(spark):
    speeds = [None, -(2**31), 2**31 - 1, *range(-100, 300)]
    df = spark.createDataFrame([(speed,) for speed in speeds], "speed int")
    rows = df.select("speed", expected_gear(), F.round(F.col("speed") / 30)).collect()
    assert all(actual == expected for _, actual, expected in rows)
    boundary_gears = {
        speed: gear for speed, gear, _ in rows if speed in (-15, 14, 15, 45, 195)
    }
    assert boundary_gears == {-15: -1, 14: 0, 15: 1, 45: 2, 195: 7}


def test_alert_rules_use_exclusive_thresholds_and_sql_null_semantics(spark):
    cases = [
        (120, 4.0, 4, 6000, False),
        (121, 4.0, 4, 6000, True),
        (120, 4.0, 4, 6001, True),
        (100, 4.0, 3, None, True),
        (130, None, None, None, True),
        (None, None, None, 7000, True),
        (100, None, 3, 5000, None),
        (100, 3.0, 3, None, None),
    ]
    schema = "speed int, expected_gear float, gear int, rpm int, alerts boolean"
    df = spark.createDataFrame(cases, schema)
    assert (
        df.filter(~DEFAULT_RULES.is_alert().eqNullSafe(F.col("alerts"))).collect() == []
    )
    assert df.filter(AlertRules(130, 7000, 1).is_alert()).collect() == []


def test_has_color_ignores_only_ascii_case(spark):
    names = [
        "black",
        "bLACK",
        "Black ",
        "black\n",
        "Blackberry",
        "BLAC\N{KELVIN SIGN}",
        "",
        None,
    ]
    df = spark.createDataFrame([(name,) for name in names], "color_name string")
    assert [row[0] for row in df.filter(has_color("black")).collect()] == [
        "black",
        "bLACK",
    ]


def test_time_functions_use_utc_and_handle_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2025, 3, 9, 0, 15),
    ]
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "t timestamp"
    )
    quarter_hour = period_start("t", QUARTER_HOUR)
    result = df.select(
        quarter_hour, utc_date("t"), utc_hour("t"), format_utc_timestamp("t")
    )
    assert list(map(tuple, result.collect())) == [
        (
            datetime(1969, 12, 31, 23, 45),
            date(1969, 12, 31),
            23,
            "1969-12-31 23:59:59.999999",
        ),
        (timestamps[1], date(2025, 3, 9), 0, "2025-03-09 00:15:00"),
    ]


def test_product_difference_avoids_catastrophic_cancellation(spark):
    rng = random.Random(1)
    cases = []
    for digits in range(1, 18):
        p, q, r, s = (rng.randrange(-(10**digits), 10**digits) for _ in range(4))
        cases += [
            (p * q, r * s, p * r, q * s),
            (p * q + 1, p * q - 1, p * q, p * q),
            (p * q, r * s, p * s, r),
        ]
    schema = ", ".join(f"{name} {INTEGER_DECIMAL_TYPE}" for name in "abcd")
    df = spark.createDataFrame([tuple(map(Decimal, case)) for case in cases], schema)
    results = [row[0] for row in df.select(product_difference(*"abcd")).collect()]
    assert results == pytest.approx(
        [a * b - c * d for a, b, c, d in cases], rel=1e-12, abs=0
    )
