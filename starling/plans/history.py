"""Calendar spine and slowly changing address history.

``dim_date_calendar_spine`` fills every day between the first and the last
purchase, so daily reports can join to a gap-free calendar.
``customer_address_history`` is a type-2 dimension: one version per run of a
buyer's consecutive orders shipped to the same postal prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions import calendar_date
from starling.plans.analytics import Marketplace, calendar_spine
from starling.plans.gold import calendar_attributes
from starling.session import new_workdir


def dim_date_calendar_spine(orders: DataFrame) -> DataFrame:
    daily = (
        orders.select(calendar_date("order_purchase_timestamp").alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .groupBy("full_date")
        .agg(F.count(F.lit(1)).alias("order_rows"))
    )
    spine = calendar_spine(daily, "full_date")
    first = F.min("full_date").over(Window.partitionBy())
    days = spine.join(daily, "full_date", "left").fillna(0, subset=["order_rows"])
    # one row per calendar day: the whole-table window is bounded by the calendar
    days = days.withColumn("date_key", (F.datediff("full_date", first) + 1).cast("int"))
    return days.withColumns(calendar_attributes()).select(
        "full_date", "date_key", "year", "month", "day", "quarter", "day_of_week", "day_name", "is_weekend",
        F.col("order_rows").cast("long"),
    )


DIM_DATE_CALENDAR_SPINE_SQL = """
WITH o AS ({orders}),
d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS full_date, count(*) AS n FROM o
      WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(CAST(min(full_date) AS TIMESTAMP), CAST(max(full_date) AS TIMESTAMP),
                                          INTERVAL 1 DAY)) AS DATE) AS full_date FROM d)
SELECT s.full_date, CAST(s.full_date - (SELECT min(full_date) FROM d) + 1 AS INTEGER) AS date_key,
       CAST(year(s.full_date) AS INTEGER) AS year, CAST(month(s.full_date) AS INTEGER) AS month,
       CAST(day(s.full_date) AS INTEGER) AS day, CAST(quarter(s.full_date) AS INTEGER) AS quarter,
       CAST(dayofweek(s.full_date) + 1 AS INTEGER) AS day_of_week, strftime(s.full_date, '%A') AS day_name,
       dayofweek(s.full_date) IN (0, 6) AS is_weekend, coalesce(d.n, 0) AS order_rows
FROM s LEFT JOIN d ON s.full_date = d.full_date
"""


def customer_address_history(customers: DataFrame, latest: DataFrame) -> DataFrame:
    """Versions of each buyer's postal prefix over the times of their orders.

    Consecutive events at the same prefix form one version (gaps and islands:
    a change flag against the previous event, then its running sum numbers
    the versions 1..n).  Both steps window per (buyer, day) and stitch days
    from a per-day table, so one very active buyer does not land in a single
    task; the next version's start is an equi-join on (buyer, version + 1).
    """
    from starling.operators.sequence import previous_in_group, running_sum_in_group

    events = customers.select("customer_id", "customer_unique_id", "zip_code", "state").join(
        latest.where(F.col("purchase_ts").isNotNull()).select("customer_id", F.col("purchase_ts").alias("ts")),
        "customer_id",
    ).select("customer_unique_id", "ts", "zip_code", "state")
    day = F.to_date("ts")
    order = ["ts", "zip_code", "state"]
    prev = previous_in_group(events, ["customer_unique_id"], order, ["zip_code", "state"], day)
    flagged = prev.withColumn(
        "new_version",
        F.when(F.col("prev_zip_code").isNull() | (F.col("prev_zip_code") != F.col("zip_code")), 1).otherwise(0),
    ).drop("prev_zip_code", "prev_state")
    numbered = running_sum_in_group(flagged, ["customer_unique_id"], order, "new_version", day, "version")
    versions = numbered.groupBy("customer_unique_id", "version").agg(
        F.min(F.struct("ts", "zip_code", "state")).alias("first"),
        F.count(F.lit(1)).alias("order_count"),
    ).select(
        "customer_unique_id", "version",
        F.col("first.zip_code").alias("zip_code"),
        F.col("first.state").alias("state"),
        F.col("first.ts").alias("valid_from"),
        "order_count",
    )
    following = versions.select(
        "customer_unique_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to")
    )
    out = versions.join(following, ["customer_unique_id", "version"], "left")
    return out.select(
        "customer_unique_id", "zip_code", "state", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"), "order_count",
    )


def dim_date_calendar_spine_query(spark: SparkSession, raw_root: str) -> DataFrame:
    return dim_date_calendar_spine(Marketplace(spark, raw_root).silver.orders)


def customer_address_history_query(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build the history and write it as a type-2 dimension table, then read it."""
    m = Marketplace(spark, raw_root)
    path = new_workdir(spark, "customer_address_history")
    customer_address_history(m.silver.customers, m.latest).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
