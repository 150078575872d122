"""Changes between two runs of the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import calendar_date

#: Parts of a purchase day that are compared on their own.
PARTS = 64


def _comparable(fact: DataFrame) -> DataFrame:
    """The fact without its key, values written so that equal rows are identical."""
    types = F.array_join(F.array_sort(F.split("payment_types", ", ")), ", ")
    return fact.drop("fact_key").withColumns({"total_order_value": F.round("total_order_value", 2), "payment_types": types})


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fact rows that one run has more often than the other, as ``added`` or ``removed`` with the number of copies.

    A changed value gives a removed row and an added one.  Totals compare to the cent, and
    the order of payment types doesn't matter.

    Runs share most of their rows, so both are first reduced to a count and a checksum for
    each part of a purchase day; only the rows of differing parts are shuffled and compared.
    Both runs are read twice, so pass stored ones.  That two different parts have equal
    counts and checksums has a chance of about 1 in 2^64.
    """
    columns = _comparable(new).columns
    runs = _comparable(old).select(*columns, F.lit(-1).alias("sign")).union(_comparable(new).select(*columns, F.lit(1).alias("sign")))
    # NULL days get a value of their own, so that the join finds them.
    day = F.coalesce(F.unix_date(calendar_date("order_purchase_timestamp")), F.lit(-1_000_000))
    runs = runs.withColumn("__day", day).withColumn("__part", F.pmod(F.xxhash64("order_id"), F.lit(PARTS)))
    checksum, sign = F.xxhash64(*columns), F.col("sign")
    # The halves of the checksum are summed apart, so that no sum overflows.
    sums = runs.groupBy("__day", "__part").agg(
        F.sum("sign").alias("rows"), F.sum(sign * checksum.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(sign * F.shiftright(checksum, 32)).alias("high"),
    )
    differing = sums.where("rows != 0 OR low != 0 OR high != 0").select("__day", "__part")
    copies = runs.join(differing, ["__day", "__part"], "left_semi").groupBy(*columns).agg(F.sum("sign").alias("copies"))
    return copies.where("copies != 0").select(
        F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change"), F.abs("copies").alias("copies"), *columns,
    )
