import json
from datetime import datetime

from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.catalog import QUERIES
from odoflow.functions.rules import DEFAULT_RULES
from odoflow.operators.codec import decode, encode_payload, build_sensor_payload
from odoflow.plans.quality.payloads import profile_fields
from odoflow.sources.tables import read_table
from tests.support import get_executed_plan, collect_sorted_rows, write_tables

TEN_AM = datetime(2024, 1, 1, 10)


def decode_payloads(spark, payloads, *columns):
    """Return a dict mapping each payload to its decoded values for the given columns."""
    messages = spark.createDataFrame(
        [(payload,) for payload in payloads], "value string"
    )
    rows = decode(messages, schemas.ALERT_EVENT).select("value", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def test_decode_rejects_payloads_that_are_not_a_single_json_object(spark):
    # Synthetic test data: intentionally malformed payloads.
    malformed = [
        None,
        "",
        "unit reboot",
        "null",
        "5",
        '[{"speed":5}]',
        '{"speed":5',
        '{"speed":5,"event_id":"cut',
        '{"speed":5,}',
        '{"speed":5}}',
        '{"speed":5} and more',
        '{"speed":5}{"speed":6}',
        "{'speed':5}",
        '{"speed":5,"expected_gear":NaN}',
    ]
    assert decode_payloads(spark, malformed, "is_object", "speed") == dict.fromkeys(
        malformed, (False, None)
    )


def test_decode_rejects_json_injection(spark, tmp_path):
    # Synthetic test data: malformed payloads that try to escape the decoder's JSON wrapper.
    payloads = [
        '{"speed":130},"x":1',
        'null,"_payload":{"speed":130}',
        '{"speed":130},"_whole":true} junk',
        '{"speed":130},{"speed":131}',
        '{"speed":130}],"x":[1',
        '{"speed":130},{"seal":""}]} junk',
        '{"speed":130},{"x":',
    ]
    data_dir = write_tables(
        tmp_path, sensor_messages=[(n, TEN_AM, v) for n, v in enumerate(payloads)]
    )

    def run_query(name):
        return QUERIES[name](spark, data_dir).collect()

    assert {row.speed for row in run_query("decode_sensor_messages")} == {None}
    assert [row.reason for row in run_query("quarantine_bad_messages")] == [
        "broken"
    ] * len(payloads)
    assert [row.n_decoded for row in run_query("stage_funnel")] == [0]
    assert run_query("payload_field_profile") == []


def test_type_mismatch_nulls_only_the_affected_field(spark):
    expected_speeds = {
        '{"speed":87,"rpm":1}': 87,
        ' {\n"rpm" : 1,\n"speed" : -87 }\n': -87,
        '{"speed":"87","rpm":1}': None,
        '{"speed":87.0,"rpm":1}': None,
        '{"speed":2147483648,"rpm":1}': None,
        '{"speed":{"speed":87},"rpm":1}': None,
        '{"SPEED":87,"rpm":1}': None,
        '{"limits":{"speed":87},"rpm":1}': None,
        '{"speed":1,"rpm":1,"speed":2}': 2,
        '{"speed":"x","rpm":1,"speed":2}': 2,
        '{"speed":1,"rpm":1,"speed":"x"}': None,
        '{"speed":1,"rpm":1,"speed":null}': None,
    }
    assert decode_payloads(spark, expected_speeds, "speed", "rpm") == {
        k: (v, 1) for k, v in expected_speeds.items()
    }


def test_string_and_float_fields_coerce_compatible_json_types(spark):
    expected = {
        '{"event_id":7,"expected_gear":3}': ("7", 3.0),
        '{"event_id":true,"expected_gear":2.5,"gear":"N"}': ("true", 2.5),
        '{"event_id":{"a":[1]},"expected_gear":"3"}': ('{"a":[1]}', None),
        '{"event_id":"","expected_gear":"NaN"}': ("", None),
    }
    assert decode_payloads(spark, expected, "event_id", "expected_gear") == expected


def test_decode_parses_only_supported_timestamp_formats(spark):
    cases = {
        '"2024-01-01 10:00:00"': TEN_AM,
        '"2024-01-01 10:00:00.000123"': TEN_AM.replace(microsecond=123),
        '"2024-01-01T10:00:00.5Z"': TEN_AM.replace(microsecond=500_000),
        '"2024-01-01T15:30:00+05:30"': TEN_AM,
        '"2024-01-01T07:00-0300"': TEN_AM,
        '"2024-01-01T11:00:00.000000999+01"': TEN_AM,
        "1704103200": TEN_AM,
        "-1": datetime(1969, 12, 31, 23, 59, 59),
        '"1704103200"': None,
        "1704103200.5": None,
        "99999999999999999": None,
        '"2024"': None,
        '"10:00:00"': None,
        '"2024-02-30 10:00:00"': None,
        '"no clock"': None,
    }
    expected = {
        f'{{"event_time":{token}}}': timestamp for token, timestamp in cases.items()
    }
    assert decode_payloads(spark, expected, "event_time") == expected


def test_large_payloads_are_fully_parsed(spark):
    payload = json.dumps({"trace": 'a "quoted": \\ line\n' * 100_000, "speed": 87})
    messages = spark.createDataFrame(
        [("t", TEN_AM, payload)], ["topic", "received_at", "value"]
    )
    assert decode(messages, schemas.SENSOR_EVENT).first().speed == 87
    fields = collect_sorted_rows(profile_fields(messages)["field_name", "json_type"])
    assert fields == [("speed", "integer"), ("trace", "string")]


def test_binary_values_are_decoded_as_utf8(spark):
    messages = spark.createDataFrame([('{"event_id":"é"}'.encode(),)], "value binary")
    assert decode(messages, schemas.SENSOR_EVENT).first().event_id == "é"


def test_sensor_and_downstream_payloads_differ_in_timestamp_and_null_encoding(spark):
    event = ('a "b"\n', TEN_AM.replace(microsecond=123_900), 2**40, None, 900, 1)
    events = spark.createDataFrame([event], schemas.SENSOR_EVENT)
    sensor_json, downstream_json = events.select(
        build_sensor_payload(), encode_payload(*events.columns)
    ).first()
    common = {"event_id": 'a "b"\n', "car_id": 2**40, "rpm": 900, "gear": 1}
    assert json.loads(sensor_json) == common | {
        "event_time": "2024-01-01 10:00:00.1239",
        "speed": None,
    }
    assert json.loads(downstream_json) == common | {
        "event_time": "2024-01-01T10:00:00.123Z"
    }


def test_sensor_payload_round_trip_is_lossless(spark, awkward):
    events = read_table(spark, awkward, "sensor_readings").select(
        schemas.SENSOR_EVENT.names
    )
    decoded = decode(
        events.select(build_sensor_payload()), schemas.SENSOR_EVENT
    ).select(events.columns)
    assert collect_sorted_rows(decoded) == collect_sorted_rows(events)


def test_filters_do_not_duplicate_json_parsing(spark, awkward):
    events = decode(read_table(spark, awkward, "alert_messages"), schemas.ALERT_EVENT)
    filtered = events.filter(DEFAULT_RULES.is_alert() & F.col("event_time").isNotNull())
    assert get_executed_plan(filtered).count("from_json") == get_executed_plan(
        events
    ).count("from_json")
