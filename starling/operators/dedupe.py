"""Keyed deduplication that keeps one whole row per key.

The survivor is the smallest row by a given column order (ascending, NULLs
first), chosen with ``min(struct(...))``.  That is an ordinary aggregate, so
Spark combines map-side before the shuffle: a key that holds a third of all
rows is reduced to one row per input partition before it is exchanged,
instead of being sorted in one task as a ``row_number`` window would be.  The
choice is deterministic, so reruns give identical tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column] | None = None,
    *,
    largest: bool = False,
) -> DataFrame:
    """One row per distinct ``keys`` value (NULL is a key value of its own).

    ``order`` lists the columns or expressions that rank the rows of a key;
    the first row in that order survives (the last with ``largest=True``).
    The remaining columns break ties, so all values of a survivor come from
    one input row.  Output columns keep the input order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ranking = []
    for i, o in enumerate(order or []):
        expr = F.col(o) if isinstance(o, str) else o
        ranking.append(expr.alias(f"__rank{i}"))
    payload = [F.col(c).alias(c) for c in rest]
    if not payload and not ranking:
        return df.select(*keys).distinct()
    agg = F.max if largest else F.min
    best = agg(F.struct(*ranking, *payload)).alias("__best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"__best.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; the survivor is the smallest by the other columns."""
    return pick_one(df, keys)
