"""Gold and quality queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from starling.plans import gold, quality
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

ORACLES = {
    "geo_lookup": (gold.geo_lookup_query, gold.GEO_LOOKUP_SQL),
    "dim_customers": (gold.dim_customers_query, gold.DIM_CUSTOMERS_SQL),
    "dim_products": (gold.dim_products_query, gold.DIM_PRODUCTS_SQL),
    "dim_sellers": (gold.dim_sellers_query, gold.DIM_SELLERS_SQL),
    "dim_date": (gold.dim_date_query, gold.DIM_DATE_ORACLE_SQL),
    "order_metrics": (gold.order_metrics_query, gold.order_metrics_sql()),
    "order_metrics_fanout": (gold.order_metrics_fanout_query, gold.order_metrics_sql(fanout=True)),
    "check_foreign_keys": (gold.check_foreign_keys_query, gold.CHECK_FOREIGN_KEYS_SQL),
    "raw_orphan_report": (quality.raw_orphan_report_query, quality.RAW_ORPHAN_REPORT_SQL),
    "payment_reconciliation": (quality.payment_reconciliation_query, quality.payment_reconciliation_sql()),
    "category_translation_coverage": (quality.category_translation_coverage_query,
                                      quality.CATEGORY_TRANSLATION_COVERAGE_SQL),
    "duplicate_rows_report": (quality.duplicate_rows_report_query, quality.DUPLICATE_ROWS_REPORT_SQL),
    "column_profile": (quality.column_profile_query, quality.COLUMN_PROFILE_SQL),
    "validate_raw_inputs": (quality.validate_raw_inputs_query, quality.VALIDATE_RAW_INPUTS_SQL),
}


@pytest.mark.parametrize("name", list(ORACLES))
def test_matches_oracle(spark, dataset, name):
    folder, con = dataset
    query, sql = ORACLES[name]
    df = query(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql, df.columns), name)
