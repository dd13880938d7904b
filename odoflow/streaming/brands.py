"""Streaming metrics per brand: alert rates and rpm quantiles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odoflow import schemas
from odoflow.functions.counters import sum_aggs
from odoflow.functions.rules import DEFAULT_RULES, MEASURES, AlertRules
from odoflow.functions.times import QUARTER_HOUR, period_start, utc_date
from odoflow.operators.codec import decode
from odoflow.operators.enrich import join_car_dimensions, with_expected_gear
from odoflow.operators.points import filter_has_car_and_time
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.incremental import MergeTable
from odoflow.sources.scratch import new_table_path
from odoflow.streaming.replay import replay
from odoflow.streaming.runtime import RunOptions, start

RPM_QUANTILES = {"rpm_p50": 0.5, "rpm_p95": 0.95, "rpm_p99": 0.99}
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def alert_rates_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table that `start_alert_rates` maintains at `path`."""
    schema = (
        "window_start timestamp, brand_name string, n_events bigint, n_alerts bigint,"
        " alert_rate double"
    )
    partitions = {"day": utc_date("window_start")}
    return MergeTable(spark, path, schema, ["window_start", "brand_name"], partitions)


def start_alert_rates(
    messages: DataFrame,
    options: RunOptions,
    *,
    dimensions: Dimensions,
    path: str,
    rules: AlertRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain alert rates per window and brand directly from the sensor topic in a single query.

    Each batch is pre-aggregated by window and car, so the dimension join is small and has no hot
    key. Counts accumulate in the output table, so events can arrive arbitrarily late.
    """
    spark = messages.sparkSession
    events = decode(messages, schemas.SENSOR_EVENT, ["event_time", "car_id", *MEASURES])
    flagged_events = with_expected_gear(filter_has_car_and_time(events)).select(
        period_start("event_time", QUARTER_HOUR).alias("window_start"),
        "car_id",
        rules.is_alert().alias("is_alert"),
    )
    dim_snapshot = dimensions.snapshot()
    table = alert_rates_table(spark, path)
    rate = F.sum("n_alerts") / F.sum("n_events")
    aggs = [*sum_aggs("n_events", "n_alerts"), rate.alias("alert_rate")]

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        per_car = batch_df.groupBy("window_start", "car_id").agg(
            F.count("*").alias("n_events"), F.count_if("is_alert").alias("n_alerts")
        )
        per_brand = (
            join_car_dimensions(per_car, dim_snapshot, hot_cars=())
            .groupBy(*table.keys)
            .agg(*aggs)
        )
        table.accumulate(per_brand, aggs, batch_no)

    return start(
        spark,
        flagged_events.writeStream.foreachBatch(process_batch),
        options,
        output=path,
    )


def rpm_quantiles_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table that `start_rpm_quantiles` maintains at `path`."""
    quantile_ddl = ", ".join(f"{name} int" for name in RPM_QUANTILES)
    schema = f"brand_name string, event_date date, n_messages bigint, {quantile_ddl}"
    partitions = {"day": F.col("event_date")}
    return MergeTable(spark, path, schema, ["brand_name", "event_date"], partitions)


def start_rpm_quantiles(
    messages: DataFrame, options: RunOptions, *, path: str
) -> StreamingQuery:
    """Maintain approximate rpm quantiles per brand and UTC day from the enriched topic.

    The state is one mergeable sketch per group; tasks build partial sketches before the shuffle.
    """
    spark = messages.sparkSession
    estimates = F.percentile_approx(
        "rpm", list(RPM_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = (
        decode(messages, schemas.ENRICHED_EVENT, ["event_time", "rpm", "brand_name"])
        .dropna(subset=["event_time", "rpm"])
        .groupBy("brand_name", utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("n_messages"),
            *(estimates[index].alias(name) for index, name in enumerate(RPM_QUANTILES)),
        )
    )
    table = rpm_quantiles_table(spark, path)
    writer = quantiles.writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
    return start(spark, writer, options, output=path)


def stream_fused_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived sensor topic and return alert rates per 15-minute window and brand."""
    path = new_table_path(spark, "alert-rates")
    job = partial(
        start_alert_rates, dimensions=Dimensions.load(spark, data_dir), path=path
    )
    replay(spark, data_dir, "sensor_messages", job)
    return alert_rates_table(spark, path).read()


def approx_rpm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived enriched topic and return the final rpm quantiles per brand and day."""
    path = new_table_path(spark, "rpm-quantiles")
    replay(
        spark, data_dir, "enriched_messages", partial(start_rpm_quantiles, path=path)
    )
    return rpm_quantiles_table(spark, path).read()
