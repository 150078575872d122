"""Review-stream jobs: dedup and running scores per category and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.plans.analytics import product_categories
from starling.plans.silver import clean_reviews
from starling.schemas import RAW_SCHEMAS
from starling.streaming.common import drain, file_stream, read_batches, write_batch


def start_review_dedup(reviews: DataFrame, checkpoint: str, sink: str, trigger: dict | None = None):
    """Pass each (review_id, order_id) once, however late a repeat arrives.

    Rows without a review_id are dropped.  The dedup state holds every
    identity seen, since a repeat may come at any time; the file sink and the
    checkpoint together make the output exactly-once across restarts.
    """
    firsts = reviews.where(F.col("review_id").isNotNull()).dropDuplicates(["review_id", "order_id"])
    return (
        firsts.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(sink)
    )


def run_review_dedup(spark: SparkSession, source: str, work: str) -> DataFrame:
    stream = file_stream(spark, source, RAW_SCHEMAS["raw_reviews"])
    drain(start_review_dedup(stream, f"{work}/checkpoint", f"{work}/sink"))
    return spark.read.schema(RAW_SCHEMAS["raw_reviews"]).parquet(f"{work}/sink")


def order_categories(raw_items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct categories of each order's item lines with a product ID."""
    lines = raw_items.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "product_id"
    ).distinct()
    cats = product_categories(products)
    return lines.join(cats, "product_id", "left").select(
        "order_id", F.coalesce(F.col("category"), F.lit("Unknown")).alias("category")
    ).distinct()


SCORES_SCHEMA = T.StructType([
    T.StructField("review_date", T.DateType()), T.StructField("category", T.StringType()),
    T.StructField("reviews", T.LongType()), T.StructField("score_sum", T.LongType()),
])


def start_review_scores(reviews: DataFrame, categories: DataFrame, checkpoint: str, sink: str,
                        trigger: dict | None = None):
    """Running review counts and score sums per (review day, category).

    ``categories`` is a static (order_id, category) table, materialized by the
    caller so each micro-batch joins a stored table rather than recomputing
    it.  The aggregate's state lives in the checkpoint; every batch writes the
    groups it changed, and the current value of a group is its latest write.
    """
    scored = clean_reviews(reviews).where(F.col("review_score").between(1, 5)).select(
        "order_id", F.col("review_creation_date").alias("review_date"), "review_score"
    )
    tagged = scored.join(categories, "order_id", "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit("Unknown"))
    )
    running = tagged.groupBy("review_date", "category").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_score").cast("long").alias("score_sum")
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return (
        running.writeStream.outputMode("update").foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def review_scores_table(spark: SparkSession, sink: str) -> DataFrame:
    versions = read_batches(spark, sink, SCORES_SCHEMA)
    w = Window.partitionBy("review_date", "category").orderBy(F.col("batch_id").desc())
    latest = versions.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
    return latest.select("review_date", "category", "reviews",
                         (F.col("score_sum") / F.col("reviews")).alias("avg_score"))


def run_review_scores(spark: SparkSession, source: str, raw_items: DataFrame, products: DataFrame,
                      work: str) -> DataFrame:
    order_categories(raw_items, products).write.mode("overwrite").parquet(f"{work}/order_categories")
    categories = spark.read.parquet(f"{work}/order_categories")
    stream = file_stream(spark, source, RAW_SCHEMAS["raw_reviews"])
    drain(start_review_scores(stream, categories, f"{work}/checkpoint", f"{work}/sink"))
    return review_scores_table(spark, f"{work}/sink")
