"""Order-stream jobs: hourly counts, latest-state upsert, late-row quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import wall_clock_ts
from starling.plans.conformed import LATEST_SCHEMA, merge_captures, parse_order_captures
from starling.schemas import RAW_SCHEMAS
from starling.sources.keyed import merge_into, read_keyed
from starling.streaming.common import drain, file_stream, read_batches, write_batch

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("orders", T.LongType()),
])


def hour_start(ts: Column) -> Column:
    """The wall-clock hour that a wall-clock time falls in.

    ``date_trunc`` would go through the session's time zone, where an hour may be missing.
    """
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.second(ts))


# ------------------------------------------------------------ hourly counts

def start_hourly_counts(orders: DataFrame, checkpoint: str, sink: str, trigger: dict | None = None):
    """Distinct orders per purchase hour, however late a capture arrives.

    A stateful dedup on (order_id, hour) passes each order once per hour
    window.  It runs without a watermark: a watermark would drop rows whose
    purchase time lies further behind the latest one seen than its delay, and
    stale captures delivered early make that gap years wide.  The state holds
    one key per distinct (order, hour), spread over the shuffle partitions
    (use the RocksDB state store provider for large streams).  Each
    micro-batch adds its new distinct orders per hour as a delta keyed by the
    batch id, so a replayed batch replaces its own delta.
    """
    captures = orders.where(F.col("order_id").isNotNull()).select(
        "order_id", wall_clock_ts("order_purchase_timestamp").alias("ts")
    ).where(F.col("ts").isNotNull())
    keyed = captures.select("order_id", hour_start(F.col("ts")).alias("window_start"))
    firsts = keyed.dropDuplicates(["order_id", "window_start"])

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("window_start").agg(F.count(F.lit(1)).alias("orders"))
        write_batch(delta, sink, batch_id)

    return (
        firsts.writeStream.foreachBatch(add_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def hourly_counts_table(spark: SparkSession, sink: str) -> DataFrame:
    deltas = read_batches(spark, sink, HOURLY_SCHEMA)
    return deltas.groupBy("window_start").agg(F.sum("orders").cast("long").alias("orders"))


def run_hourly_counts(spark: SparkSession, source: str, work: str) -> DataFrame:
    stream = file_stream(spark, source, RAW_SCHEMAS["raw_orders"])
    drain(start_hourly_counts(stream, f"{work}/checkpoint", f"{work}/sink"))
    return hourly_counts_table(spark, f"{work}/sink")


# ----------------------------------------------------------- state upsert

def start_order_state_upsert(orders: DataFrame, checkpoint: str, target: str, trigger: dict | None = None):
    """Merge each micro-batch of captures into the keyed order-state table.

    The merge rule is a maximum over a total order, so it is idempotent and
    independent of batch boundaries: a replayed batch changes nothing.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(merge_captures(parse_order_captures(batch)), target, "order_id", batch_id, merge_captures)

    return (
        orders.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def order_state_table(spark: SparkSession, target: str) -> DataFrame:
    """The current state: one stored row per order."""
    return read_keyed(spark, target, LATEST_SCHEMA)


def run_order_state_upsert(spark: SparkSession, source: str, work: str) -> DataFrame:
    stream = file_stream(spark, source, RAW_SCHEMAS["raw_orders"])
    drain(start_order_state_upsert(stream, f"{work}/checkpoint", f"{work}/target"))
    return order_state_table(spark, f"{work}/target")


# ------------------------------------------------------- late quarantine

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("order_status", T.StringType()),
    T.StructField("purchase_ts", T.TimestampNTZType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("watermark", T.TimestampNTZType()),
])
PROGRESS_SCHEMA = T.StructType([T.StructField("median_ts", T.TimestampNTZType())])


def start_late_row_quarantine(orders: DataFrame, checkpoint: str, work: str, delay_hours: int = 24,
                              trigger: dict | None = None):
    """Split the order stream into on-time rows and rows whose hour window closed.

    The watermark of a batch is the latest of the earlier batches' median
    purchase times, minus ``delay_hours``.  Following the median rather than
    the maximum keeps a few rows stamped far in the future (stale captures
    delivered early) from closing every window at once.  A row whose hour
    window ends at or before the watermark arrives too late and goes to the
    quarantine table instead of the accepted table.  The watermark depends
    only on earlier batches, so a replayed batch is split the same way.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress = read_batches(spark, f"{work}/progress", PROGRESS_SCHEMA)
        seen = progress.where(F.col("batch_id") < batch_id).agg(F.max("median_ts").alias("m")).first()["m"]
        rows = batch.where(F.col("order_id").isNotNull()).select(
            "order_id", "order_status", wall_clock_ts("order_purchase_timestamp").alias("purchase_ts")
        ).where(F.col("purchase_ts").isNotNull()).withColumn(
            "window_start", hour_start(F.col("purchase_ts"))
        )
        # As text: a datetime literal would be an instant in the session's time zone.
        mark = F.lit(seen and seen.isoformat(" ")).cast("timestamp_ntz")
        rows = rows.withColumn("watermark", mark - F.expr(f"INTERVAL {delay_hours} HOURS"))
        late = F.coalesce(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.col("watermark"), F.lit(False))
        write_batch(rows.where(late), f"{work}/quarantine", batch_id)
        write_batch(rows.where(~late).drop("watermark"), f"{work}/accepted", batch_id)
        write_batch(rows.agg(F.percentile_approx("purchase_ts", 0.5, 10_000).alias("median_ts")),
                    f"{work}/progress", batch_id)

    return (
        orders.writeStream.foreachBatch(split)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_late_row_quarantine(spark: SparkSession, source: str, work: str, delay_hours: int = 24) -> DataFrame:
    stream = file_stream(spark, source, RAW_SCHEMAS["raw_orders"])
    drain(start_late_row_quarantine(stream, f"{work}/checkpoint", work, delay_hours))
    return read_batches(spark, f"{work}/quarantine", QUARANTINE_SCHEMA).select(
        "order_id", "order_status", "purchase_ts", "window_start", "watermark", "batch_id"
    )
