"""Tables whose rows batches update by key.

The rows of a table lie in buckets by the hash of their key.  An update rewrites only
the buckets it has rows for, in a folder of its own version, and counts once Spark has
committed that folder.  Readers take every bucket from its latest version.  The number
of buckets doubles as the table grows, so that a bucket stays small enough for a task;
the update that doubles it rewrites all buckets.  Earlier versions stay until the owner
of the storage removes them.

Layout: ``version=<v>/of=<number of buckets>/bucket=<b>``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.sources.files import hadoop_path

LEAST_BUCKETS = 32
#: Stored bytes of a bucket, on average, above which the table gets more buckets.
BUCKET_BYTES = 256 << 20
#: Most tasks that write one bucket.
BUCKET_TASKS = 8
#: Where a row is dealt to: its bucket, and the share of it that one task has.
PLACE = ("bucket", "share")


def _numbered(spark: SparkSession, folder: str, name: str) -> dict[int, str]:
    """The sub-folders ``<name>=<number>`` of a folder, by number."""
    path, fs = hadoop_path(spark, folder)
    found = [f.getPath() for f in fs.listStatus(path)] if fs.exists(path) else []
    return {int(p.getName().partition("=")[2]): p.toString() for p in found if p.getName().startswith(f"{name}=")}


def latest_buckets(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, dict[int, str]]:
    """The number of buckets and the current folder of each, or those before version ``before``."""
    count, current = LEAST_BUCKETS, {}
    for version, folder in sorted(_numbered(spark, root, "version").items()):
        if (before is None or version < before) and path_committed(spark, folder):
            for of, buckets in _numbered(spark, folder, "of").items():
                if of != count:
                    count, current = of, {}
                current |= _numbered(spark, buckets, "bucket")
    return count, current


def path_committed(spark: SparkSession, folder: str) -> bool:
    path, fs = hadoop_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(path)


def read_folders(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The current rows of the table, or those before version ``before``; none before its first update."""
    return read_folders(spark, list(latest_buckets(spark, root, before)[1].values()), schema)


def read_version(spark: SparkSession, root: str, schema: T.StructType, version: int) -> DataFrame:
    """All rows of the buckets that one version wrote."""
    folders = _numbered(spark, f"{root}/version={version}", "of").values()
    return read_folders(spark, [b for f in folders for b in _numbered(spark, f, "bucket").values()], schema)


def _bucket(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def _deal(rows: DataFrame, key: str, count: int, by: Sequence[str]) -> DataFrame:
    """The rows with their ``PLACE``, moved there; rows that are equal in ``by`` meet in one task.

    Several tasks share a bucket, as one key may hold much of the table.
    """
    share = F.pmod(F.xxhash64(*by), F.lit(BUCKET_TASKS))
    return rows.withColumns(dict(zip(PLACE, (_bucket(key, count), share)))).repartition(*PLACE)


def _write(dealt: DataFrame, root: str, version: int, count: int) -> None:
    placed = dealt.drop("share").withColumn("of", F.lit(count))
    placed.write.mode("overwrite").option("compression", "zstd").partitionBy("of", "bucket").parquet(f"{root}/version={version}")


def write_buckets(rows: DataFrame, root: str, key: str, version: int, count: int) -> None:
    """Write ``rows`` as version ``version`` of the buckets they fall in, replacing what those held."""
    _write(_deal(rows, key, count, rows.columns), root, version, count)


def merge_into(rows: DataFrame, root: str, key: str, version: int, merge: Callable[[DataFrame], DataFrame],
               bucket_bytes: int = BUCKET_BYTES, by: Sequence[str] = ()) -> int:
    """Merge ``rows`` into the table under ``root`` as ``version``, a number above all earlier ones.

    ``merge`` reduces the old and new rows of each key.  Repeating the latest version
    after a stop starts from the same earlier rows and so changes nothing.  Returns the
    number of buckets that the table has now.

    Where only rows that are equal in certain columns merge, the key among them, naming
    these as ``by`` saves a shuffle: ``merge`` then gets rows that are in their ``PLACE``
    already, and groups by that as well.
    """
    spark = rows.sparkSession
    count, current = latest_buckets(spark, root, version)
    size = 0
    for folder in current.values():
        path, fs = hadoop_path(spark, folder)
        size += fs.getContentSummary(path).getLength()
    grown = count
    while size > grown * bucket_bytes:
        grown *= 2
    if grown == count:
        touched = {r[0] for r in rows.select(_bucket(key, count)).distinct().collect()}
        current = {b: folder for b, folder in current.items() if b in touched}
    if current:
        rows = rows.unionByName(read_folders(spark, list(current.values()), rows.schema))
    if by:
        _write(merge(_deal(rows, key, grown, by)), root, version, grown)
    else:
        write_buckets(merge(rows), root, key, version, grown)
    return grown
