"""CLI commands for batch jobs."""

import logging
from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from odoflow import schemas
from odoflow.catalog import QUERIES
from odoflow.cli.options import RULE_OPTIONS, Command, build_alert_rules
from odoflow.plans.driving.activity import load_car_days, read_car_days
from odoflow.plans.enrichment.backfill import write_enriched
from odoflow.plans.enrichment.unmatched import QuarantineStore
from odoflow.plans.fleet.changes import merge_changes
from odoflow.plans.fleet.dimensions import (
    generate_cars,
    build_seed_catalogue,
    write_dimension,
)
from odoflow.plans.publishing.sensor_topic import publish_events, generate_sample_events
from odoflow.plans.quality.latency import compute_hourly_latency
from odoflow.plans.quality.reconciliation import (
    union_topic_messages,
    reconcile_topics,
    repair_topics,
)
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.tables import read_table, resolve_table_path
from odoflow.streaming.bursts import read_bursts
from odoflow.streaming.presence import sightings_table, find_reporting_gaps

log = logging.getLogger(__name__)

_TOPIC_OPTIONS = ("--source", "--enriched", "--alerts")


def _read_sensor_readings(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return spark.read.schema(schemas.SENSOR_READINGS).parquet(arguments.readings)


def _read_chain_messages(spark: SparkSession, arguments: Namespace) -> DataFrame:
    topics = (arguments.source, arguments.enriched, arguments.alerts)
    return union_topic_messages(*(topic.read(spark) for topic in topics))


def _write_or_show(result: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _load_catalogue(spark: SparkSession, arguments: Namespace, table_name: str) -> None:
    path = arguments.catalogue
    catalogue = (
        spark.read.parquet(path) if path else build_seed_catalogue(spark, table_name)
    )
    write_dimension(catalogue, arguments.dimensions, table_name, arguments.preview)


def load_models(spark: SparkSession, arguments: Namespace) -> None:
    """Validate the model catalogue and overwrite the models dimension."""
    _load_catalogue(spark, arguments, "car_models")


def load_colors(spark: SparkSession, arguments: Namespace) -> None:
    """Validate the color catalogue and overwrite the colors dimension."""
    _load_catalogue(spark, arguments, "car_colors")


def build_cars(spark: SparkSession, arguments: Namespace) -> None:
    """Overwrite the cars dimension with a synthetic fleet."""
    cars = generate_cars(spark, arguments.count, arguments.seed)
    write_dimension(cars, arguments.dimensions, "cars", arguments.preview)


def merge_cars(spark: SparkSession, arguments: Namespace) -> None:
    """Merge a fleet change feed into the cars dimension."""
    changes = spark.read.schema(schemas.CAR_CHANGES).parquet(arguments.changes)
    merge_changes(changes, resolve_table_path(spark, arguments.dimensions, "cars"))


def publish_sample(spark: SparkSession, arguments: Namespace) -> None:
    """Publish one sample sensor event for every car."""
    cars = read_table(spark, arguments.dimensions, "cars")
    events = generate_sample_events(
        cars, arguments.time or datetime.now(UTC), arguments.seed
    )
    publish_events(events, arguments.target)


def publish_archive(spark: SparkSession, arguments: Namespace) -> None:
    """Publish a table of readings to the sensor topic."""
    publish_events(_read_sensor_readings(spark, arguments), arguments.target)


def backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Enrich a table of readings and write it partitioned by day."""
    dimensions = Dimensions.load(spark, arguments.dimensions)
    write_enriched(_read_sensor_readings(spark, arguments), dimensions, arguments.table)


def park(spark: SparkSession, arguments: Namespace) -> None:
    """Quarantine the unmatched readings that enrichment would drop."""
    dimensions = Dimensions.load(spark, arguments.dimensions)
    quarantine = QuarantineStore(spark, arguments.table)
    quarantine.park(
        _read_sensor_readings(spark, arguments), dimensions, arguments.number
    )


def retry(spark: SparkSession, arguments: Namespace) -> None:
    """Enrich the quarantined readings that now match the dimensions."""
    dimensions = Dimensions.load(spark, arguments.dimensions)
    QuarantineStore(spark, arguments.table).retry(dimensions, arguments.number)


def load_days(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally load new days of readings into the daily per-car summary."""
    readings = _read_sensor_readings(spark, arguments)
    rules = build_alert_rules(arguments)
    loaded_days = load_car_days(readings, arguments.table, rules, arguments.through)
    log.info("days loaded: %s", ", ".join(map(str, loaded_days)) or "none")


def show_car_days(spark: SparkSession, arguments: Namespace) -> None:
    """Report the summary that load-car-days keeps."""
    _write_or_show(read_car_days(spark, arguments.table), arguments)


def show_bursts(spark: SparkSession, arguments: Namespace) -> None:
    """Report the alert bursts recorded by track-bursts."""
    _write_or_show(read_bursts(spark, arguments.table), arguments)


def show_silences(spark: SparkSession, arguments: Namespace) -> None:
    """Report silences of more than a day from the table that track-sightings keeps."""
    _write_or_show(
        find_reporting_gaps(sightings_table(spark, arguments.table).read()), arguments
    )


def reconcile(spark: SparkSession, arguments: Namespace) -> None:
    """Count missing, duplicate and unexpected messages in the enriched and alert topics."""
    dimensions = Dimensions.load(spark, arguments.dimensions)
    rules = build_alert_rules(arguments)
    _write_or_show(
        reconcile_topics(_read_chain_messages(spark, arguments), dimensions, rules),
        arguments,
    )


def repair(spark: SparkSession, arguments: Namespace) -> None:
    """Republish the messages missing from the enriched and alert topics."""
    dimensions = Dimensions.load(spark, arguments.dimensions)
    rules = build_alert_rules(arguments)
    messages = arguments.source.read(spark)
    n_sent = repair_topics(
        messages, arguments.enriched, arguments.alerts, dimensions, rules
    )
    log.info("messages published again: %s", n_sent)


def latency(spark: SparkSession, arguments: Namespace) -> None:
    """Report hourly event latency through enrichment and alert detection."""
    _write_or_show(
        compute_hourly_latency(_read_chain_messages(spark, arguments)), arguments
    )


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a built-in query against a directory of tables."""
    _write_or_show(QUERIES[arguments.name](spark, arguments.data), arguments)


def list_queries(spark: SparkSession, arguments: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in sorted(QUERIES.items()):
        print(f"{name:30}{query_fn.__doc__.splitlines()[0]}")


COMMANDS = (
    Command("load-models", load_models, ["--dimensions", "--catalogue", "--preview"]),
    Command("load-colors", load_colors, ["--dimensions", "--catalogue", "--preview"]),
    Command(
        "build-cars", build_cars, ["--dimensions", "--count", "--seed", "--preview"]
    ),
    Command("merge-cars", merge_cars, ["--dimensions", "--changes"]),
    Command(
        "publish-sample",
        publish_sample,
        ["--dimensions", "--target", "--time", "--seed"],
    ),
    Command("publish-readings", publish_archive, ["--readings", "--target"]),
    Command("backfill", backfill, ["--readings", "--dimensions", "--table"]),
    Command(
        "park-unmatched", park, ["--readings", "--dimensions", "--table", "--number"]
    ),
    Command("retry-unmatched", retry, ["--dimensions", "--table", "--number"]),
    Command(
        "load-car-days",
        load_days,
        ["--readings", "--table", "--through", *RULE_OPTIONS],
    ),
    Command("show-car-days", show_car_days, ["--table", "--output"]),
    Command("show-bursts", show_bursts, ["--table", "--output"]),
    Command("show-silences", show_silences, ["--table", "--output"]),
    Command(
        "reconcile",
        reconcile,
        [*_TOPIC_OPTIONS, "--dimensions", "--output", *RULE_OPTIONS],
    ),
    Command("repair", repair, [*_TOPIC_OPTIONS, "--dimensions", *RULE_OPTIONS]),
    Command("latency", latency, [*_TOPIC_OPTIONS, "--output"]),
    Command("query", query, ["name", "--data", "--output"]),
    Command("queries", list_queries),
)
