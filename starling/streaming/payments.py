"""Match payments to orders while both arrive as streams, in any order and any time apart.

A keyed table holds, by order_id, the orders seen and the payments that wait for theirs.
Every micro-batch brings rows of both streams; payments that now have an order are marked
with the batch, appended to the output, and leave the table with the next one.  What
still waits when both streams have ended has no counterpart.

The batch is the version of the table and the name of its output, so a batch that is
repeated after a stop replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.schemas import RAW_SCHEMAS
from starling.sources.keyed import merge_into, read_keyed, read_version
from starling.streaming.common import drain, file_stream, read_batches, write_batch

PAYMENT = T.StructType([RAW_SCHEMAS["raw_payments"][c] for c in ("payment_sequential", "payment_type", "payment_value")])
#: A row is an order (``payment`` is NULL) or a payment; ``matched`` is the batch that found its order.
STATE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("payment", PAYMENT),
    T.StructField("is_paid", T.BooleanType()), T.StructField("matched", T.LongType()),
])
OUTPUT_SCHEMA = T.StructType([T.StructField("order_id", T.StringType()), *PAYMENT, T.StructField("outcome", T.StringType())])


def match_rows(rows: DataFrame, batch_id: int) -> DataFrame:
    """The state after a batch, from that before and the batch's rows."""
    waiting = rows.where("payment IS NOT NULL AND matched IS NULL").select("order_id", "payment")
    orders = rows.where("payment IS NULL").groupBy("order_id").agg(F.max("is_paid").alias("was_paid"))
    paid = waiting.select("order_id").distinct().withColumn("now_paid", F.lit(True))
    orders_now = orders.join(paid, "order_id", "left").select(
        "order_id", F.lit(None).cast(PAYMENT).alias("payment"),
        (F.col("was_paid") | F.coalesce("now_paid", F.lit(False))).alias("is_paid"), F.lit(None).cast("long").alias("matched"),
    )
    payments_now = waiting.join(orders, "order_id", "left").select(
        "order_id", "payment", F.lit(True).alias("is_paid"), F.when(F.col("was_paid").isNotNull(), F.lit(batch_id)).cast("long").alias("matched"),
    )
    return orders_now.union(payments_now)


def _shown(payments: DataFrame, outcome: str) -> DataFrame:
    return payments.select("order_id", *[F.col("payment")[c].alias(c) for c in PAYMENT.names], F.lit(outcome).alias("outcome"))


def start_payment_matching(payments: DataFrame, orders: DataFrame, checkpoint: str, work: str, trigger: dict | None = None):
    """Append matched payments to ``<work>/matched`` as both streams arrive."""
    def rows(stream: DataFrame, payment) -> DataFrame:
        return stream.select("order_id", payment.cast(PAYMENT).alias("payment"), F.lit(False).alias("is_paid"),
                             F.lit(None).cast("long").alias("matched"))

    def match(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        merge_into(batch, f"{work}/state", "order_id", version, lambda known: match_rows(known, batch_id))
        state = read_version(batch.sparkSession, f"{work}/state", STATE_SCHEMA, version)
        write_batch(_shown(state.where(F.col("matched") == batch_id), "matched"), f"{work}/matched", batch_id)

    both = rows(payments, F.struct(*PAYMENT.names)).union(rows(orders.where("order_id IS NOT NULL"), F.lit(None)))
    stream = both.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"availableNow": True})).start()


def payment_outcomes(spark: SparkSession, work: str) -> DataFrame:
    """All payments with their outcome, and the orders without one, as if both streams ended now."""
    state = read_keyed(spark, f"{work}/state", STATE_SCHEMA)
    matched = read_batches(spark, f"{work}/matched", OUTPUT_SCHEMA).select(OUTPUT_SCHEMA.names)
    alone = _shown(state.where("payment IS NOT NULL AND matched IS NULL"), "no_order")
    return matched.union(alone).union(_shown(state.where("payment IS NULL AND NOT is_paid"), "no_payment"))


def run_payment_matching(spark: SparkSession, payments: str, orders: str, work: str) -> DataFrame:
    """Take in what is new in both folders since the last run; return all outcomes."""
    streams = [file_stream(spark, folder, RAW_SCHEMAS[t]) for folder, t in ((payments, "raw_payments"), (orders, "raw_orders"))]
    drain(start_payment_matching(*streams, f"{work}/checkpoint", work))
    return payment_outcomes(spark, work)


PAYMENT_OUTCOMES_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_value,
       CASE WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'matched' ELSE 'no_order' END AS outcome
FROM raw_payments
UNION ALL
SELECT DISTINCT order_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE), 'no_payment'
FROM raw_orders o WHERE NOT EXISTS (SELECT 1 FROM raw_payments p WHERE p.order_id = o.order_id)
"""
