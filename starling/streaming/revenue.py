"""Daily revenue from the item stream with a watermark.

Item lines arrive as a stream; each is joined to the static order table for
its purchase time.  Revenue per purchase day is emitted once, when the
watermark (latest purchase time seen minus the allowed lateness) passes the
end of the day; rows for an already finalized day are dropped by Spark's
watermark, and the job reports how many arrived rows were counted.  A line that
arrives again counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.plans.conformed import live_orders
from starling.schemas import RAW_SCHEMAS
from starling.streaming.common import drain, event_time, file_stream


def start_daily_revenue(items: DataFrame, orders: DataFrame, checkpoint: str, sink: str,
                        lateness: str = "2 days", trigger: dict | None = None):
    """Append-mode day windows over purchase time, finalized by the watermark.

    ``orders`` is a static table of live orders (order_id, purchase_ts).
    """
    lines = items.dropna(subset=["order_id", "product_id", "seller_id", "price"]).select(
        "order_id", "order_item_id", F.col("price").cast("double").alias("price")
    )
    timed = lines.join(orders.select("order_id", "purchase_ts"), "order_id").withColumns({
        "event_time": event_time(F.col("purchase_ts")),
        "purchase_date": F.to_date("purchase_ts"),
    })
    daily = (
        timed.withWatermark("event_time", lateness)
        # All repeats of a line have its order's purchase time, so their state ends with the watermark.
        .dropDuplicates(["order_id", "order_item_id", "event_time"])
        .groupBy(F.window("event_time", "1 day"), "purchase_date")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("price").cast("decimal(18,4)")).alias("revenue"))
        .select("purchase_date", "lines", F.col("revenue").cast("double").alias("revenue"))
    )
    return (
        daily.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(sink)
    )


def run_daily_revenue(spark: SparkSession, source: str, latest: DataFrame, work: str,
                      lateness: str = "2 days") -> DataFrame:
    live_orders(latest).select("order_id", "purchase_ts").write.mode("overwrite").parquet(f"{work}/orders")
    orders = spark.read.parquet(f"{work}/orders")
    stream = file_stream(spark, source, RAW_SCHEMAS["raw_order_items"])
    drain(start_daily_revenue(stream, orders, f"{work}/checkpoint", f"{work}/sink", lateness))
    return spark.read.parquet(f"{work}/sink")
