"""Sessions of each user's events, kept up to date while the events stream in.

A session is a series of one user's events with gaps of at most 30 minutes.  Events may
come any time late, extend a session or join two, so no watermark may drop state: every
event seen stays in a keyed table.  A micro-batch adds its events there and renews the
sessions of the buckets it touched.  Both tables take the batch as their version, so a
batch that is repeated after a stop replaces its own output and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import calendar_date
from starling.operators.sequence import previous_in_group, running_sum_in_group
from starling.sources.keyed import merge_into, read_keyed, read_version, write_buckets
from starling.streaming.common import drain, file_stream

GAP = "INTERVAL 30 MINUTES"
SOURCE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()), T.StructField("event_type", T.StringType()),
])
EVENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("event_id", T.LongType()), T.StructField("is_purchase", T.BooleanType()),
])
SESSION_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("events", T.LongType()),
    T.StructField("purchases", T.LongType()),
])


def session_events(events: DataFrame) -> DataFrame:
    """What sessions need of the events; rows without a user or time, and repeated ones, go."""
    is_purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL")
    return known.select("user_id", "ts", "event_id", is_purchase.alias("is_purchase")).distinct()


def user_sessions(events: DataFrame) -> DataFrame:
    """The sessions of ``session_events``: start, end, distinct events and purchases.

    Gaps and session numbers are found day by day, so a user with a large share of the
    events is spread over as many tasks as they have days.
    """
    order, day = ["ts", "event_id", "is_purchase"], calendar_date("ts")
    after = previous_in_group(events, ["user_id"], order, ["ts"], day)
    starts = after.withColumn("starts", F.coalesce(F.expr(f"ts > prev_ts + {GAP}"), F.lit(True)).cast("int"))
    numbered = running_sum_in_group(starts, ["user_id"], order, "starts", day, "session")
    return numbered.groupBy("user_id", "session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count_distinct("event_id").alias("events"),
        F.count_distinct(F.when(F.col("is_purchase"), F.col("event_id"))).alias("purchases"),
    ).drop("session")


def start_user_sessions(events: DataFrame, checkpoint: str, work: str, trigger: dict | None = None):
    """Keep the sessions of the event stream under ``work``."""
    def renew(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        buckets = merge_into(session_events(batch), f"{work}/events", "user_id", version, DataFrame.distinct)
        touched = read_version(batch.sparkSession, f"{work}/events", EVENT_SCHEMA, version)
        write_buckets(user_sessions(touched), f"{work}/sessions", "user_id", version, buckets)

    stream = events.writeStream.foreachBatch(renew).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"availableNow": True})).start()


def run_user_sessions(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Take in all files of ``source`` that are new since the last run; return all sessions."""
    drain(start_user_sessions(file_stream(spark, source, SOURCE_SCHEMA), f"{work}/checkpoint", work))
    return read_keyed(spark, f"{work}/sessions", SESSION_SCHEMA)
