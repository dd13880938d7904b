"""CLI commands for streaming jobs."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from odoflow import schemas
from odoflow.cli.options import RULE_OPTIONS, Command, build_alert_rules
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.scratch import create_scratch_folder
from odoflow.sources.tables import replace_table
from odoflow.streaming import (
    alerting,
    brands,
    bursts,
    chain,
    correlation,
    counters,
    enrichment,
    landing,
    notifications,
    presence,
)
from odoflow.streaming.runtime import RunOptions, supervise

_RESTART_DELAY_SECONDS = 10
_RUN_OPTIONS = ("--follow", "--interval", "--restarts")
_TOPIC_SINK_OPTIONS = ("--source", "--target", "--checkpoint")
_TABLE_SINK_OPTIONS = ("--source", "--table", "--checkpoint")
_READINGS_TO_TABLE_OPTIONS = ("--readings", "--table", "--checkpoint")
_FLEET_OPTIONS = ("--dimensions", "--hot-cars")
_FUSED_OPTIONS = ("--source", *_FLEET_OPTIONS, "--checkpoint", "--board")
_CHAIN_OPTIONS = (*_FUSED_OPTIONS, "--enriched", "--alerts")

# Maps each command to its job's start function and the options that supply its arguments.
JOBS = {
    "enrich": (enrichment.start_enrichment, (*_TOPIC_SINK_OPTIONS, *_FLEET_OPTIONS)),
    "detect-alerts": (
        alerting.start_alert_detection,
        (*_TOPIC_SINK_OPTIONS, *RULE_OPTIONS),
    ),
    "count-alerts": (counters.start_counter_board, ("--source", "--board", "--slide")),
    "fused": (chain.start_fused_counters, (*_FUSED_OPTIONS, *RULE_OPTIONS)),
    "route-alerts": (
        alerting.start_rule_routing,
        (*_TOPIC_SINK_OPTIONS, *RULE_OPTIONS),
    ),
    "count-closed": (
        counters.start_closed_counters,
        (*_TABLE_SINK_OPTIONS, "--lateness"),
    ),
    "count-changes": (
        counters.start_counter_changelog,
        (*_TABLE_SINK_OPTIONS, "--lateness"),
    ),
    "count-colors": (counters.start_color_counters, _TABLE_SINK_OPTIONS),
    "count-distinct": (counters.start_distinct_counters, _TABLE_SINK_OPTIONS),
    "alert-rates": (
        brands.start_alert_rates,
        (*_TABLE_SINK_OPTIONS, "--dimensions", *RULE_OPTIONS),
    ),
    "rpm-quantiles": (brands.start_rpm_quantiles, _TABLE_SINK_OPTIONS),
    "validate": (landing.start_validation, _TABLE_SINK_OPTIONS),
    "deduplicate": (landing.start_deduplication, _READINGS_TO_TABLE_OPTIONS),
    "track-latest": (presence.start_latest_state, _TABLE_SINK_OPTIONS),
    "track-sightings": (presence.start_sightings, _READINGS_TO_TABLE_OPTIONS),
    "track-bursts": (bursts.start_bursts, _TABLE_SINK_OPTIONS),
    "notify": (notifications.start_cooldown, (*_TABLE_SINK_OPTIONS, "--cooldown")),
    "correlate": (correlation.start_correlation, (*_TABLE_SINK_OPTIONS, *RULE_OPTIONS)),
}


def _read_source_stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if "readings" in arguments:
        return spark.readStream.schema(schemas.SENSOR_READINGS).parquet(
            arguments.readings
        )
    return arguments.source.stream(spark)


def _build_run_options(spark: SparkSession, arguments: Namespace) -> RunOptions:
    checkpoint = getattr(arguments, "checkpoint", None) or create_scratch_folder(
        spark, "progress"
    )
    return RunOptions(checkpoint, arguments.follow, arguments.interval)


def _build_job_kwargs(spark: SparkSession, arguments: Namespace) -> dict:
    """Build a job's keyword arguments from its command-line options."""
    passthrough = (
        "target",
        "enriched",
        "alerts",
        "hot_cars",
        "slide",
        "lateness",
        "cooldown",
    )
    job_kwargs = {
        name: getattr(arguments, name) for name in passthrough if name in arguments
    }
    if "table" in arguments:
        job_kwargs["path"] = arguments.table
    if "dimensions" in arguments:
        job_kwargs["dimensions"] = Dimensions.load(spark, arguments.dimensions)
    if "speed_limit" in arguments:
        job_kwargs["rules"] = build_alert_rules(arguments)
    if getattr(arguments, "board", None):
        job_kwargs["emit"] = partial(replace_table, path=arguments.board)
    return job_kwargs


def run_job(spark: SparkSession, arguments: Namespace) -> None:
    """Run a job from `JOBS`, reloading its dimensions on each restart."""
    start_job, _ = JOBS[arguments.command]

    def start_query() -> StreamingQuery:
        job_kwargs = _build_job_kwargs(spark, arguments)
        return start_job(
            _read_source_stream(spark, arguments),
            _build_run_options(spark, arguments),
            **job_kwargs,
        )

    supervise([start_query], arguments.restarts, _RESTART_DELAY_SECONDS)


def run_whole_chain(spark: SparkSession, arguments: Namespace) -> None:
    """Store the dimensions, then run enrichment, alert detection and counting."""
    if arguments.fleet:
        Dimensions.load(spark, arguments.fleet).store(arguments.dimensions)
    chain.run_chain(
        _read_source_stream(spark, arguments),
        _build_run_options(spark, arguments),
        restarts=arguments.restarts,
        pause_seconds=_RESTART_DELAY_SECONDS,
        **_build_job_kwargs(spark, arguments),
    )


COMMANDS = (
    Command(
        "chain",
        run_whole_chain,
        [*_CHAIN_OPTIONS, "--fleet", *RULE_OPTIONS, *_RUN_OPTIONS],
    ),
    *(
        Command(name, run_job, [*options, *_RUN_OPTIONS], described_by=start_job)
        for name, (start_job, options) in JOBS.items()
    ),
)
