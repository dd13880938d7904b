"""Enrich events from the sensor topic and publish them to the enriched topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from odoflow import schemas
from odoflow.operators.codec import decode
from odoflow.operators.enrich import HotCars, enrich
from odoflow.plans.fleet.changes import apply_changes
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.scratch import new_table_path, temporary_folder
from odoflow.sources.tables import read_table, replace_table, resolve_table_path
from odoflow.sources.topics import FolderTopic, Topic
from odoflow.streaming.forwarding import forward_events, read_published
from odoflow.streaming.replay import last_day_apart, replay, replay_in_batches
from odoflow.streaming.runtime import RunOptions


def start_enrichment(
    messages: DataFrame,
    options: RunOptions,
    *,
    dimensions: Dimensions,
    target: Topic,
    hot_cars: HotCars = None,
    run_no: int | None = None,
) -> StreamingQuery:
    """Publish the sensor events of known cars with their driver, model, color and expected gear.

    Dimensions are snapshotted at startup; restart the job to refresh them. If the fleet is too
    large to broadcast, every car is spread across several tasks to mitigate skew. Passing the
    high-volume cars as `hot_cars` spreads only those, which is cheaper.
    """
    events = decode(messages, schemas.SENSOR_EVENT)
    enriched = enrich(events, dimensions.snapshot(), hot_cars=hot_cars)
    return forward_events(enriched, schemas.ENRICHED_EVENT, target, options, run_no)


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor topic through enrichment and return the decoded output."""
    target = FolderTopic(new_table_path(spark, "enriched"))
    job = partial(
        start_enrichment, dimensions=Dimensions.load(spark, data_dir), target=target
    )
    replay(spark, data_dir, "sensor_messages", job)
    published = read_published(spark, target, schemas.ENRICHED_EVENT)
    return published.select(schemas.ENRICHED_EVENT.names)


def stream_enrich_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay enrichment, restarting before the last day with the fleet changes applied."""
    target = FolderTopic(new_table_path(spark, "enriched"))
    initial_dims = Dimensions.load(spark, data_dir)
    job = partial(start_enrichment, target=target)

    with temporary_folder(spark, "dimensions") as folder:

        def refresh_and_resume(
            messages: DataFrame, options: RunOptions
        ) -> StreamingQuery:
            cars = apply_changes(
                initial_dims.cars, read_table(spark, data_dir, "car_changes")
            )
            replace_table(cars, resolve_table_path(spark, folder, "cars"))
            return job(
                messages, options, dimensions=Dimensions.load(spark, folder), run_no=2
            )

        first_run = partial(job, dimensions=initial_dims.store(folder), run_no=1)
        replay_in_batches(
            spark,
            data_dir,
            "sensor_messages",
            last_day_apart,
            first_run,
            refresh_and_resume,
        )

    fields = ["run_no", "car_id", "driver_id", *schemas.CAR_NAME_COLUMNS]
    published = read_published(spark, target, schemas.ENRICHED_EVENT, fields)
    return published.select("message_id", *fields)
