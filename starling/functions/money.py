"""Order-independent money sums.

Summing doubles gives last digits that depend on the order in which partial
sums meet, so a rerun on a different partitioning can differ.  Money is summed
as a fixed-point decimal and returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point accumulator: 18 digits, 4 after the point (fits a long).
MONEY_TYPE = "decimal(18,4)"


def money_sum(c: str | Column) -> Column:
    """Sum of non-NULL amounts; NULL when there are none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(MONEY_TYPE)).cast("double")
