"""Incremental ingestion of newly delivered CSV files into bronze tables.

Deliveries land in one folder as ``<table>__<n>.csv``.  The rows of each file become a
partition of its bronze table, named after the file.  A partition is written elsewhere
and appears at once, by a rename, so the partitions tell which files were ingested: a run
appends exactly the others, one stopped midway is resumed by the next without duplicates
or gaps, and one that finds no new file writes nothing.  Runs take turns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.schemas import RAW_SCHEMAS, RAW_TABLES, string_schema
from starling.sources.files import hadoop_path, list_csv_files, path_exists, read_csv, write_parquet


def ingest_new_files(spark: SparkSession, landing: str, bronze_root: str, work_root: str, tables: Iterable[str] = RAW_TABLES) -> None:
    """Append every not-yet-ingested delivery file to its bronze table.

    ``work_root`` holds unfinished partitions and lies on the same storage as ``bronze_root``.
    """
    for table in tables:
        if path_exists(spark, f"{bronze_root}/{table}/_spark_metadata"):
            raise ValueError(f"{table} was written by a stream, whose file list would hide new files; ingest into a new folder")
        schema = string_schema([f.name for f in RAW_SCHEMAS[table].fields])
        for path in list_csv_files(spark, landing, f"{table}__*.csv"):
            name = path.rsplit("/", 1)[-1]
            target, fs = hadoop_path(spark, f"{bronze_root}/{table}/_source_file={name}")
            if fs.exists(target):
                continue
            unfinished, _ = hadoop_path(spark, f"{work_root}/{table}/{name}")
            write_parquet(read_csv(spark, path, schema), unfinished.toString())
            fs.mkdirs(target.getParent())
            if not fs.rename(unfinished, target):
                raise OSError(f"cannot move {unfinished} to {target}")


def bronze_counts(spark: SparkSession, bronze_root: str, tables: Iterable[str] = RAW_TABLES) -> DataFrame:
    """(table_name, row_count) of the bronze tables, reading committed files only."""
    rows = []
    for table in tables:
        path = f"{bronze_root}/{table}"
        rows.append((table, spark.read.parquet(path).count() if path_exists(spark, path) else 0))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def ingested_files(spark: SparkSession, bronze_root: str, table: str) -> DataFrame:
    """The delivery files a bronze table holds, with their row counts."""
    return spark.read.parquet(f"{bronze_root}/{table}").groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows")
    )
