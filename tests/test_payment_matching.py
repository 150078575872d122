"""Matched and unmatched payments, however the two streams interleave."""

from __future__ import annotations

import uuid

import pytest

from starling.streaming import payments
from starling.streaming.common import read_batches
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("ahead", ["raw_payments", "raw_orders"])
def test_outcomes_equal_the_sql_whichever_stream_runs_ahead(spark, dataset, scratch_dir, ahead):
    folder, con = dataset
    work, *sources = (f"{scratch_dir}/{uuid.uuid4().hex}" for _ in range(3))
    parts = {t: spark.read.parquet(f"{folder}/{t}.parquet").randomSplit([0.7, 0.3], 5) for t in ("raw_payments", "raw_orders")}

    def deliver(table, part):
        parts[table][part].coalesce(1).write.mode("append").parquet(sources[table == "raw_orders"])

    behind = "raw_orders" if ahead == "raw_payments" else "raw_payments"
    parts[behind][0].limit(0).coalesce(1).write.parquet(sources[behind == "raw_orders"])
    deliver(ahead, 0)
    payments.run_payment_matching(spark, *sources, work)
    assert read_batches(spark, f"{work}/matched", payments.OUTPUT_SCHEMA).isEmpty()
    deliver(behind, 0)
    payments.run_payment_matching(spark, *sources, work)
    # Matched payments come out while the streams run, and stay as they are.
    early = read_batches(spark, f"{work}/matched", payments.OUTPUT_SCHEMA).count()
    assert early > 0
    deliver(behind, 1)
    deliver(ahead, 1)
    found = payments.run_payment_matching(spark, *sources, work)
    assert_same_rows(rows_of_spark(found), rows_of_duck(con, payments.PAYMENT_OUTCOMES_SQL, found.columns), "outcomes")
    assert read_batches(spark, f"{work}/matched", payments.OUTPUT_SCHEMA).count() > early
