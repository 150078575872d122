"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then of the whole.

Each step looks only at the groups that the one before left open.  A text whose length
or beginning no other text has is settled by the narrow table of lengths and hashes;
only the other texts are hashed as a whole.  Which these are, the second reading looks
up in a bit map of fixed size.  Where that has a false hit, a text is hashed in vain.
No text is moved between tasks.  Texts are equal if they are the same after every run of white space is made one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.groups import group_sizes, join_groups, with_possible_member
from starling.llm.storage import numbered, stored
from starling.session import read_table

#: Characters of the beginning that the second step compares.
HEAD = 256
#: White space that is not already a single space.
UNEVEN = r"\x20*+[\x09-\x0D][\x20\x09-\x0D]*+|\x20{2,}+"


def normalized(text: Column) -> Column:
    """The text with every run of white space made one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN, " ")


def _marks(text: Column) -> tuple[Column, Column]:
    """The length of a normalized text and a hash of its beginning."""
    return F.length(text).alias("length"), F.xxhash64(F.substring(text, 1, HEAD)).alias("head")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text and others) without its text, with its group of equal texts.

    Adds ``keep_id``, the smallest doc_id of the group, ``group_size`` and ``kept``,
    which is true for exactly one row of each group, one with that doc_id.  NULL texts
    equal empty ones.  A NULL doc_id counts as the largest; rows that repeat a doc_id
    are rows of their own.  Columns of those names are replaced.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    others, text = [c for c in docs.columns if c != "text"], normalized(F.col("text"))
    rows = stored(docs.select(*_marks(text)), "text_marks")
    same_length = stored(group_sizes(rows, ["length"]).where("group_rows > 1"), "same_length")
    rows = join_groups(rows, same_length, ["length"]).drop("group_rows")
    same_head = group_sizes(rows, ["length", "head"]).where("group_rows > 1")
    placed = with_possible_member(docs, F.xxhash64(*_marks(text)), same_head.select(F.xxhash64("length", "head").alias("key")), "__open")
    hashed = placed.select(*others, F.when(F.col("__open"), F.sha2(text, 256)).alias("__whole"))
    hashed = numbered(hashed, "whole_hashes")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "__row")
    groups = hashed.where("__whole IS NOT NULL").groupBy("__whole").agg(F.min(order).alias("__first"), F.count("*").alias("group_rows"))
    grouped = join_groups(hashed.where("__whole IS NOT NULL"), stored(groups, "equal_texts"), ["__whole"]).select(
        *others, F.col("__first.doc_id").alias("keep_id"), F.col("group_rows").alias("group_size"),
        (F.col("__row") == F.col("__first.__row")).alias("kept"),
    )
    alone = hashed.where("__whole IS NULL").select(
        *others, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
    )
    return alone.union(grouped)


def duplicates_query(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts of every document, and which one of each group stays."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(normalized(F.col("text")), 256))
    return exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: What ``duplicates_query`` returns, over the table ``documents``.
DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""
