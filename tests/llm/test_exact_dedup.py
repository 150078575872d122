"""Exact duplicates against a plain statement of the same result."""

from __future__ import annotations

import os

import duckdb
import pytest

from starling.llm import exact_dedup
from starling.llm.groups import group_sizes, join_groups

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_the_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    found = exact_dedup.duplicates_query(spark, tables)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(exact_dedup.DUPLICATES_SQL).fetchall())


def test_texts_that_differ_late_or_only_in_white_space(spark):
    head = "the same beginning " * 30
    rows = [
        (1, head + "x"), (2, head + "y"), (3, head.replace(" ", " \n") + "x"), (4, "a  b"), (5, "a\tb"), (6, " a b"),
        (7, None), (8, ""), (9, " "), (10, "\n\n"), (None, "a b"), (11, "only"), (11, "only"),
    ]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_id = {r.doc_id: (r.keep_id, r.group_size) for r in found}
    assert by_id == {
        1: (1, 2), 3: (1, 2), 2: (2, 1), 4: (4, 3), 5: (4, 3), None: (4, 3), 6: (6, 1), 7: (7, 2), 8: (7, 2), 9: (9, 2), 10: (9, 2), 11: (11, 2),
    }
    assert sorted(r.keep_id for r in found if r.kept) == [1, 2, 4, 6, 7, 9, 11]


def test_other_columns_stay_and_clashing_ones_are_replaced(spark, odd, empty):
    found = exact_dedup.exact_duplicates(odd.withColumnRenamed("score", "kept").withColumnRenamed("size", "group_size"))
    assert set(found.columns) == {"doc_id", "lang", "source", "n_chars", "shard", "keep_id", "group_size", "kept"}
    assert {r.doc_id: r.keep_id for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 4, 7: 7, 8: 8, 9: 4}
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_large_groups_join_like_small_ones(spark):
    rows = spark.range(3000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 0 ELSE id % 700 END AS k")
    groups = group_sizes(rows, ["k"])
    found = join_groups(rows, groups, ["k"], large=1 / 100)
    assert {(r.id, r.k, r.group_rows) for r in found.collect()} == {(r.id, r.k, r.group_rows) for r in rows.join(groups, "k").collect()}
    assert found.count() == 3000
