"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.session import new_workdir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage and computes the rows once: later stages, retries and
    repeated uses read the files, whichever executors are lost meanwhile.
    """
    spark = df.sparkSession
    path = f"{new_workdir(spark, purpose)}/{purpose}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, purpose: str) -> DataFrame:
    """Store ``df`` with ``__row``, a key of its own for every row, whatever its other columns hold."""
    return stored(df.withColumn("__row", F.monotonically_increasing_id()), purpose)


def open_file(uri: str, mode: str = "rb"):
    """Open a file of the shared storage from inside a task, for reading or writing.

    Works for every store that Arrow reaches by its URI: local mounts, HDFS, S3, GCS.
    """
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    if mode == "rb":
        return store.open_input_file(path)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)
