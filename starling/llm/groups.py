"""Join rows to groups and sets of keys, also where a few groups hold most rows or the rows are wide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A group with over this share of all rows is large; there are fewer than 1 / LARGE of them.
LARGE = 1 / 1000
#: Words of 64 bits in the map of a set of keys, which is broadcast.
MAP_WORDS = 1 << 17


def group_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The number of rows of every group, as ``group_rows``."""
    return rows.groupBy(*keys).agg(F.count("*").alias("group_rows"))


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], large: float = LARGE) -> DataFrame:
    """Inner join of ``rows`` to ``groups`` (one row per key, with ``group_rows``) by keys that are never NULL.

    The few large groups are broadcast, so their rows stay where they are; only rows of
    small groups are exchanged, and no task gets much more than the others.  Both
    inputs are read twice, so they should be stored tables.
    """
    keys = list(keys)
    total = groups.agg(F.sum("group_rows")).first()[0] or 0
    is_large = F.col("group_rows") > total * large
    few = F.broadcast(groups.where(is_large))
    in_large = rows.join(few, keys)
    others = rows.join(F.broadcast(groups.where(is_large).select(keys)), keys, "left_anti")
    return in_large.unionByName(others.join(groups.where(~is_large), keys))


def with_possible_member(rows: DataFrame, key: Column, members: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether the hash ``key`` may be one of ``members`` (key).

    The members are looked up in a bit map of fixed size, so no row is moved.  A member
    is never missed.  Other keys hit by chance, more of them the more members there are.
    """
    bits = F.bit_or(F.expr("shiftleft(1L, CAST(slot % 64 AS int))")).alias("__bits")
    slot = F.pmod(F.col("key"), F.lit(64 * MAP_WORDS))
    bit_map = members.select(slot.alias("slot")).groupBy(F.expr("slot DIV 64").alias("__word")).agg(bits)
    placed = rows.withColumn("__slot", F.pmod(key, F.lit(64 * MAP_WORDS))).withColumn("__word", F.expr("__slot DIV 64"))
    hit = F.expr("coalesce(getbit(__bits, CAST(__slot % 64 AS int)), 0) = 1")
    return placed.join(F.broadcast(bit_map), "__word", "left").withColumn(name, hit).drop("__slot", "__word", "__bits")
