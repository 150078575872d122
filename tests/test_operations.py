"""Payment allocation, order backlog and demand forecast."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from starling.plans import operations
from starling.plans.analytics import Marketplace
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


@pytest.mark.parametrize(("query", "sql"), [
    (operations.allocate_payments_to_lines_query, operations.ALLOCATE_PAYMENTS_TO_LINES_SQL),
    (operations.order_backlog_by_day_query, operations.ORDER_BACKLOG_BY_DAY_SQL),
])
def test_matches_statement(spark, dataset, query, sql):
    folder, con = dataset
    df = query(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql, df.columns), query.__name__)


def test_forecast_beats_zero_and_the_last_week(spark):
    m = Marketplace(spark, data_dir("sf0.01"))
    rows = operations.category_demand_forecast(m.lines, m.silver.products).collect()
    last = {r["category"]: r["actual_lines"] for r in operations.category_demand_forecast(
        m.lines, m.silver.products, date(2023, 9, 25), 1).collect()}
    assert len(rows) == 13 * len({r["category"] for r in rows})

    def error(guess):
        return sum((r["actual_lines"] - guess(r)) ** 2 for r in rows)

    learned = error(lambda r: r["forecast_lines"])
    assert learned < error(lambda r: 0) and learned < error(lambda r: last.get(r["category"], 0))


def test_forecast_ignores_later_lines(spark):
    m = Marketplace(spark, data_dir("odd"))
    past = m.lines.where(F.col("purchase_ts") < F.lit("2023-10-02").cast("timestamp_ntz"))
    whole, known = (
        {(r["category"], r["week_start"]): r["forecast_lines"]
         for r in operations.category_demand_forecast(lines, m.silver.products).collect()}
        for lines in (m.lines, past)
    )
    assert whole and whole == known
