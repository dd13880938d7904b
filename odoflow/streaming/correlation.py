"""Correlate over-revving events with subsequent speeding events from the same car."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odoflow import schemas
from odoflow.functions.rules import DEFAULT_RULES, AlertRules
from odoflow.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    period_index,
    shift_time,
)
from odoflow.operators.codec import decode
from odoflow.operators.lookup import lookup_join
from odoflow.sources.incremental import AppendTable
from odoflow.sources.scratch import materialize, new_table_path, scratch_scope
from odoflow.streaming.replay import replay
from odoflow.streaming.runtime import RunOptions, start

FOLLOW_UP_INTERVAL = timedelta(seconds=60)


def join_follow_up_events(over_revving: DataFrame, speeding: DataFrame) -> DataFrame:
    """Join over-revving events to the same car's speeding events up to `FOLLOW_UP_INTERVAL` later.

    The join key includes a time bucket of that length, which spreads a hot car across many tasks.
    Events are first joined to distinct timestamps to avoid comparing duplicates of one reading,
    which can never pair with each other.
    """
    rpm_events = over_revving.select(
        F.col("message_id").alias("rpm_message_id"),
        "car_id",
        F.col("event_time").alias("rpm_time"),
        "rpm",
    )
    speed_events = speeding.select(
        F.col("message_id").alias("speed_message_id"),
        "car_id",
        F.col("event_time").alias("speed_time"),
        "speed",
    )
    speed_times = speed_events.select("car_id", "speed_time").distinct()
    last_bucket = period_index(
        shift_time("rpm_time", FOLLOW_UP_INTERVAL), FOLLOW_UP_INTERVAL
    )
    matches = lookup_join(
        rpm_events.withColumn("slot", F.explode(F.array(last_bucket - 1, last_bucket))),
        speed_times.withColumn("slot", period_index("speed_time", FOLLOW_UP_INTERVAL)),
        "car_id",
        "slot",
    ).filter(
        micros_between("rpm_time", "speed_time").between(
            1, to_micros(FOLLOW_UP_INTERVAL)
        )
    )
    return lookup_join(matches.drop("slot"), speed_events, "car_id", "speed_time")


def pairs_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of event pairs that `start_correlation` writes under `path`."""
    schema = (
        "rpm_message_id bigint, speed_message_id bigint, car_id bigint,"
        " rpm_time timestamp, speed_time timestamp, rpm int, speed int"
    )
    return AppendTable(spark, f"{path}/pairs", schema)


def _candidates_table(spark: SparkSession, path: str) -> AppendTable:
    schema = "message_id long, car_id long, event_time timestamp, speed int, rpm int, hour long"
    return AppendTable(spark, f"{path}/candidates", schema, ["hour"])


def _find_nearby_prior_candidates(
    candidates: AppendTable, batch: DataFrame, batch_no: int
) -> DataFrame:
    """Return earlier batches' candidates within one time bucket of a new event for the same car."""
    bucket = period_index("event_time", FOLLOW_UP_INTERVAL)
    join_keys = batch.select(
        "car_id", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
    )
    join_keys = materialize(join_keys.distinct(), "slots")
    # Collects only one value per hourly partition, regardless of batch size.
    hours = (
        join_keys.select(F.floor(F.col("slot") / (HOUR // FOLLOW_UP_INTERVAL)))
        .distinct()
        .collect()
    )
    prior_events = candidates.read_partitions(row[0] for row in hours)
    prior_events = prior_events.filter(F.col("batch_no") < batch_no).withColumn(
        "slot", bucket
    )
    nearby_events = lookup_join(
        prior_events, join_keys, "car_id", "slot", how="left_semi"
    )
    return materialize(nearby_events.select(batch.columns), "waiting")


def start_correlation(
    messages: DataFrame,
    options: RunOptions,
    *,
    path: str,
    rules: AlertRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append each over-revving and speeding pair once both events arrive, regardless of lateness.

    Pairs are written to `path/pairs`. Events that may still match are stored in `path/candidates`,
    partitioned by hour; a stream-stream join without a watermark would keep them in state
    indefinitely. Each batch reads only the relevant partitions and joins only the candidates close
    in time to its own events.
    """
    spark = messages.sparkSession
    events = (
        decode(
            messages, schemas.ENRICHED_EVENT, ["car_id", "event_time", "speed", "rpm"]
        )
        .dropna(subset=["car_id", "event_time"])
        .filter(rules.over_revving() | rules.speeding())
        .select("message_id", "car_id", "event_time", "speed", "rpm")
    )
    candidates = _candidates_table(spark, path)
    pairs = pairs_table(spark, path)

    def correlate_batch(batch: DataFrame, batch_no: int) -> None:
        with scratch_scope():
            new = materialize(batch, "candidates")
            prior = _find_nearby_prior_candidates(candidates, new, batch_no)
            is_over_revving = rules.over_revving()
            is_speeding = rules.speeding()
            new_rpm_pairs = join_follow_up_events(
                new.filter(is_over_revving), new.union(prior).filter(is_speeding)
            )
            prior_rpm_pairs = join_follow_up_events(
                prior.filter(is_over_revving), new.filter(is_speeding)
            )
            pairs.append(new_rpm_pairs.unionByName(prior_rpm_pairs), batch_no)
            candidates.append(
                new.withColumn("hour", period_index("event_time", HOUR)), batch_no
            )

    return start(
        spark, events.writeStream.foreachBatch(correlate_batch), options, output=path
    )


def stream_overrev_then_speeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the enriched topic and return over-revving followed by speeding within a minute."""
    path = new_table_path(spark, "correlated")
    replay(spark, data_dir, "enriched_messages", partial(start_correlation, path=path))
    return pairs_table(spark, path).read().drop("batch_no")
