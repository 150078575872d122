"""Row-to-row operators within a group that stay parallel when a group is hot.

A window partitioned by a key sorts all rows of one key in one task; when a
single buyer holds a large share of the rows, that task holds them all.
These operators window per (key, bucket) instead, where the bucket is a
coarse, non-decreasing function of the ordering (the day of a timestamp),
and repair the bucket boundaries from a small per-bucket table: one row per
(key, bucket), whose own window per key is as long as the key's number of
buckets.  The results are exactly those of the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str], carry: Sequence[str],
                      bucket: Column) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the preceding row.

    Rows of a group are ordered by ``order`` then ``carry`` (ascending); the
    first row of a group gets NULLs.  ``bucket`` must not decrease along that
    order within a group.
    """
    group, order, carry = list(group), list(order), list(carry)
    keys = order + [c for c in carry if c not in order]
    b = df.withColumn("__bucket", bucket)
    within = Window.partitionBy(*group, "__bucket").orderBy(*keys)
    lagged = b.select(
        "*",
        *[F.lag(c).over(within).alias(f"__lag_{c}") for c in carry],
        (F.row_number().over(within) == 1).alias("__first"),
    )
    lasts = b.groupBy(*group, "__bucket").agg(F.max(F.struct(*keys)).alias("__last"))
    across = Window.partitionBy(*group).orderBy("__bucket")
    before = lasts.select(*group, "__bucket", F.lag("__last").over(across).alias("__before"))
    joined = lagged.join(before, [*group, "__bucket"], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("__first"), F.col(f"__before.{c}")).otherwise(F.col(f"__lag_{c}")).alias(f"prev_{c}")
          for c in carry],
    )


def running_sum_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                         bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and including this one."""
    group, order = list(group), list(order)
    b = df.withColumn("__bucket", bucket)
    within = Window.partitionBy(*group, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    partial = b.withColumn("__in", F.sum(value).over(within))
    totals = b.groupBy(*group, "__bucket").agg(F.sum(value).alias("__total"))
    across = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "__bucket", F.coalesce(F.sum("__total").over(across), F.lit(0)).alias("__off"))
    joined = partial.join(offsets, [*group, "__bucket"], "left")
    return joined.select(*df.columns, (F.col("__in") + F.col("__off")).alias(name))
