"""Word frequencies of review messages by low and high scores.

Messages are NFC-normalized and lower-cased, and split into maximal runs of
Unicode letters.  Words are counted per (group, word) with partial
aggregates; the top-k filter on the rank lets Spark keep only k rows per
group and partition before the final window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions import letter_words
from starling.plans.analytics import Marketplace


def review_keyword_counts(reviews: DataFrame, k: int = 50) -> DataFrame:
    scored = reviews.where(
        F.col("review_comment_message").isNotNull() & F.col("review_score").between(1, 5)
        & (F.col("review_score") != 3)
    ).select(
        F.when(F.col("review_score") <= 2, F.lit("low")).otherwise(F.lit("high")).alias("score_group"),
        F.monotonically_increasing_id().alias("rid"),
        letter_words("review_comment_message").alias("words"),
    )
    per_review = scored.select("score_group", "rid", F.explode("words").alias("word")).groupBy(
        "score_group", "rid", "word"
    ).agg(F.count(F.lit(1)).alias("c"))
    counts = per_review.groupBy("score_group", "word").agg(
        F.sum("c").alias("occurrences"), F.count(F.lit(1)).alias("reviews")
    )
    w = Window.partitionBy("score_group").orderBy(F.col("occurrences").desc(), F.col("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("score_group", F.col("rank").cast("int"), "word", "occurrences", "reviews")


def review_keyword_counts_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return review_keyword_counts(Marketplace(spark, raw_root).silver.reviews)
