"""Profile raw topic payloads and count the messages that pass each pipeline stage."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.functions.counters import max_aggs, sum_aggs
from odoflow.functions.rules import DEFAULT_RULES, MEASURES, AlertRules
from odoflow.functions.times import utc_date
from odoflow.operators.codec import decode, parse_json_objects
from odoflow.operators.enrich import join_car_dimensions, with_expected_gear
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.tables import read_table

TOPIC_TABLES = ("sensor_messages", "enriched_messages", "alert_messages")

# Matches a JSON string and captures everything after its opening quote.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "~"


def _json_type(text: Column) -> Column:
    first_char = F.substring(text, 1, 1)
    return (
        F.when(text.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(text.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("decimal")
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level field names and JSON types in each `topic`.

    `"7"` and `7` are identical once parsed into a map of strings, so every JSON string is first
    prefixed with a marker. There are few distinct schemas, so messages are counted by schema
    before their fields are exploded into rows.
    """
    marked_json = F.regexp_replace("value", _JSON_STRING, f'"{_STRING_MARKER}$1')
    schema_counts = (
        parse_json_objects(messages, marked_json)
        .dropna(subset="_payload")
        .groupBy(
            "topic",
            F.map_keys("_payload").alias("names"),
            F.transform(F.map_values("_payload"), _json_type).alias("types"),
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    index, name = F.col("index"), F.col("name")
    has_later_duplicate = F.array_contains(
        F.slice("names", index + 2, F.size("names")), name
    )
    return (
        schema_counts.select("*", F.posexplode("names").alias("index", "name"))
        .filter(~has_later_duplicate)
        .groupBy(
            "topic",
            F.substr(name, F.lit(2)).alias("field_name"),
            F.get("types", index).alias("json_type"),
        )
        .agg(
            *sum_aggs("n_messages"),
            F.min("first_received").alias("first_received"),
            *max_aggs("last_received"),
        )
    )


def build_daily_funnel(
    messages: DataFrame, dimensions: Dimensions, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Count sensor messages per arrival date at the decode, enrich, alert and count stages."""
    events = decode(messages, schemas.SENSOR_EVENT, ["event_time", "car_id", *MEASURES])
    counts_by_car = (
        with_expected_gear(events)
        .groupBy(utc_date("received_at").alias("received_date"), "car_id")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if("is_object").alias("n_decoded"),
            F.count("car_id").alias("n_enriched"),
            F.count_if(rules.is_alert()).alias("n_alerts"),
            F.count_if(rules.is_alert() & F.col("event_time").isNotNull()).alias(
                "n_counted"
            ),
        )
    )
    is_matched = F.col("unmatched_reason").isNull()
    matched_sums = (
        F.sum(F.when(is_matched, F.col(name)).otherwise(0)).alias(name)
        for name in ("n_enriched", "n_alerts", "n_counted")
    )
    enriched = join_car_dimensions(
        counts_by_car, dimensions, keep_unmatched=True, hot_cars=()
    )
    return enriched.groupBy("received_date").agg(
        *sum_aggs("n_messages", "n_decoded"), *matched_sums
    )


def decode_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every sensor message into a typed row, keeping any fields that can be parsed."""
    events = decode(
        read_table(spark, data_dir, "sensor_messages"), schemas.SENSOR_EVENT
    )
    return events.select("message_id", *schemas.SENSOR_EVENT.names)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in all three topics to detect schema drift."""
    topic_dfs = (
        read_table(spark, data_dir, name).withColumn("topic", F.lit(name))
        for name in TOPIC_TABLES
    )
    return profile_fields(reduce(DataFrame.unionByName, topic_dfs))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many sensor messages pass each pipeline stage per day."""
    messages = read_table(spark, data_dir, "sensor_messages")
    return build_daily_funnel(messages, Dimensions.load(spark, data_dir))
