"""Apply the fleet change feed (CDC) to the cars dimension and build its SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.functions.times import period_index
from odoflow.operators.lookup import lookup_join
from odoflow.operators.spans import SpanMergeRule, points_to_spans, sessionize
from odoflow.operators.windows import (
    TIME_SLICE,
    MergeableAggregate,
    with_running_aggregates,
)
from odoflow.schemas import CAR_STATE_COLUMNS
from odoflow.sources.incremental import MergeTable
from odoflow.sources.scratch import materialize, new_table_path
from odoflow.sources.tables import read_table, replace_table

# Sentinel effective time of the initial `cars` rows, in epoch microseconds; precedes any change.
_INITIAL_STATE_TIME = -(2**60)


def _get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change per key, breaking ties by the highest `change_id`."""
    fields = ["changed_at", "change_id", "retired", *CAR_STATE_COLUMNS]
    latest = F.max(F.struct(*(name for name in fields if name not in keys)))
    return changes.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def apply_changes(cars: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each car's latest change, deleting retired cars and upserting the rest as full rows.

    `changed_at` is the timestamp of the applied change.
    """
    latest = _get_latest_changes(changes, "car_id")
    unchanged = lookup_join(
        cars, latest.select("car_id"), "car_id", how="left_anti", hot_keys=()
    )
    upserts = latest.filter(~F.col("retired")).select(*schemas.CARS.names, "changed_at")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def merge_changes(changes: DataFrame, path: str) -> DataFrame:
    """Merge a change feed into the cars dimension at `path` and return the updated table.

    Feeds may arrive out of order or be replayed. To handle this, `<path>_decisions` keeps each
    car's latest change, including retirements as tombstones, until a newer change supersedes it.
    """
    spark, changes = changes.sparkSession, changes.select(schemas.CAR_CHANGES.names)
    state_table = MergeTable(
        spark, f"{path.rstrip('/')}_decisions", schemas.CAR_CHANGES.toDDL()
    )
    state_table.rewrite(
        lambda existing: _get_latest_changes(existing.unionByName(changes), "car_id")
    )
    latest = state_table.read().join(
        changes.select("car_id").distinct(), "car_id", "left_semi"
    )

    cars_table = MergeTable(
        spark, path, f"{schemas.CARS.toDDL()}, changed_at timestamp"
    )
    cars_table.rewrite(lambda cars: apply_changes(cars, latest))
    return cars_table.read()


def build_car_state_history(cars: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each car's initial and subsequent states, unique by `car_id` and `since`."""
    initial_states = cars.select(
        *schemas.CARS.names,
        F.timestamp_micros(F.lit(_INITIAL_STATE_TIME)).alias("since"),
        F.lit(False).alias("retired"),
    )
    later_states = _get_latest_changes(changes, "car_id", "changed_at")
    return initial_states.unionByName(
        later_states.withColumnRenamed("changed_at", "since"), allowMissingColumns=True
    )


def build_car_versions(cars: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each car's SCD Type 2 versions with validity intervals, ignoring no-op changes."""
    rule = SpanMergeRule(["car_id"], same=["retired", *CAR_STATE_COLUMNS])
    transitions = sessionize(
        points_to_spans(build_car_state_history(cars, changes), "since"), rule
    ).drop("end")
    is_active = ~F.col("retired")
    versions = with_running_aggregates(
        materialize(transitions, "car-versions"),
        ["car_id"],
        "start",
        period_index("start", TIME_SLICE),
        before={"n_earlier": MergeableAggregate(F.sum, is_active.cast("long"))},
        after={"valid_to": MergeableAggregate(F.min, F.col("start"))},
    )
    return versions.filter(is_active).select(
        "car_id",
        (F.zeroifnull("n_earlier") + 1).cast("int").alias("version_no"),
        F.when(F.unix_micros("start") != _INITIAL_STATE_TIME, F.col("start")).alias(
            "valid_from"
        ),
        "valid_to",
        *CAR_STATE_COLUMNS,
    )


def cars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all fleet changes into a stored copy of the cars dimension and return it."""
    path = new_table_path(spark, "cars")
    replace_table(read_table(spark, data_dir, "cars"), path)
    return merge_changes(read_table(spark, data_dir, "car_changes"), path)


def cars_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of the cars dimension."""
    cars = read_table(spark, data_dir, "cars")
    return build_car_versions(cars, read_table(spark, data_dir, "car_changes"))
