"""Importance resampling against a plain computation in Python."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F

from starling.llm import resampling
from starling.session import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def runs(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    found = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), collections.Counter(zlib.crc32(r.encode()) % resampling.BUCKETS for r in found)


def plain_draw(docs, target, longest=1):
    """{doc_id: (n_features, weight, score, rank)} from all texts at once."""
    counted = {i: runs(t, longest) for i, t in docs}
    corpus, wanted = collections.Counter(), collections.Counter()
    for _, found in counted.values():
        corpus.update(found)
    for t in target:
        wanted.update(runs(t, longest)[1])
    n, m = corpus.total() + resampling.BUCKETS, wanted.total() + resampling.BUCKETS
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * n / ((corpus[b] + 1) * m))) for b in range(resampling.BUCKETS)]
    scored = {}
    for i, (_, found) in counted.items():
        weight = sum(gain[b] * k for b, k in found.items())
        drawn = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scored[i] = (found.total(), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))))
    able = sorted((i for i in scored if counted[i][0] >= 20), key=lambda i: (-scored[i][2], i))
    ranks = {i: r for r, i in enumerate(able[:len(able) // 10], 1)}
    return {i: (*s, ranks.get(i)) for i, s in scored.items()}


@pytest.mark.parametrize(("folder", "longest"), [("sf0.01", 1), ("odd", 1), ("sf0.01", 3)])
def test_equals_the_plain_draw(spark, folder, longest):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs, target = read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    found = resampling.resampled(docs, target, longest=longest)
    plain = plain_draw([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()], longest)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found.collect()} == plain


def test_odd_rows(spark, odd, empty):
    found = {r.doc_id: r for r in resampling.resampled(odd, empty).collect()}
    assert len(found) == 9
    assert (found[1].n_features, found[1].weight, found[1].rank) == (0, 0, None)
    assert found[5].n_features == 200_000
    assert resampling.resampled(empty, odd).count() == 0
    # A word of many bytes takes another way through the checksum.
    long_word = spark.createDataFrame([(1, "Ab" * 5000 + " é")], "doc_id long, text string")
    assert resampling.bucket_counts(long_word)[zlib.crc32(b"ab" * 5000) % resampling.BUCKETS] == 1


@pytest.mark.parametrize("k", [0, 1, 2, 500, 999, 1500])
def test_quickselect_finds_the_kth_key_among_ties(spark, k):
    rows = spark.range(1500).select(resampling._key(F.floor(F.col("id") / 100), F.when(F.col("id") % 7 > 0, F.col("id") % 50)).alias("key"))
    rows = rows.cache()
    ordered = sorted(tuple(r.key) for r in rows.collect())
    assert resampling.kth_key(rows, k) == (ordered[k - 1] if k else None)


def test_repeated_rows_are_drawn_one_by_one(spark):
    """Of 100 rows that are all the same document, ten are drawn."""
    docs = spark.createDataFrame([(1, "word " * 30)] * 100, "doc_id long, text string")
    ranks = [r.rank for r in resampling.resampled(docs, docs).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 11))
    assert len(ranks) == 100
