"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def event_time(wall_clock: Column) -> Column:
    """A ``TIMESTAMP`` for watermarks and windows from a wall-clock value.

    Watermarks need an instant; anchoring the wall-clock value in UTC makes
    hour and day windows line up with wall-clock hours and days whatever the
    session time zone is.
    """
    return F.make_timestamp(
        F.year(wall_clock), F.month(wall_clock), F.dayofmonth(wall_clock),
        F.hour(wall_clock), F.minute(wall_clock), F.second(wall_clock).cast("decimal(8,6)"), F.lit("UTC"),
    )


#: Files count as new however long before the newest one they are dated.
ANY_AGE = "36500d"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """New Parquet files arriving in ``folder``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .option("maxFileAge", ANY_AGE)
        .parquet(folder)
    )


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent micro-batch output: a replayed batch replaces its own folder."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs under ``root`` with their ``batch_id``."""
    from starling.sources.files import path_exists

    if not path_exists(spark, root):
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    return spark.read.parquet(root).withColumn("batch_id", F.col("batch_id").cast("long"))
