"""Draw the documents of a corpus that look most like a target, by importance weights.

Word runs of a text fall into hashed buckets.  The weight of a text is the sum, over
its runs, of how much more frequent their buckets are in the target than in the
corpus.  Gumbel noise, fixed by doc_id, turns the highest scores into a draw without
replacement in proportion to the weights' exponentials.

Buckets are counted and weights are looked up in arrays, a batch of texts at a time.
The lowest winning score is found by distributed quickselect: exact counts below and
at a few random pivots narrow the range until a pivot is the wanted key.  Only the
winners are then sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import byte_words
from starling.llm.storage import stored
from starling.session import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
PIVOTS = 16

#: ASCII letters in lower case; bytes that separate words are everything in ASCII but letters and digits.
_LOWER = np.array([b | 0x20 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: What one byte does to a CRC-32 register.
_CRC_STEPS = np.array([zlib.crc32(bytes([i ^ 0xFF])) ^ 0xFF000000 for i in range(256)], np.uint32)
#: Words of more bytes are taken one by one.
_LONG_WORD = 64


def _feed(state: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 registers after the bytes from ``starts`` to ``ends``."""
    state, live = state.copy(), np.arange(len(starts))
    for i in np.flatnonzero(ends - starts > _LONG_WORD):
        state[i] = ~np.uint32(zlib.crc32(raw[starts[i]:ends[i]].tobytes(), int(~state[i])))
    live, at = live[ends - starts <= _LONG_WORD], 0
    while len(live):
        now = state[live]
        state[live] = _CRC_STEPS[(now ^ raw[starts[live] + at]) & np.uint32(255)] ^ (now >> np.uint32(8))
        at += 1
        live = live[starts[live] + at < ends[live]]
    return state


def run_buckets(texts: pa.Array, longest: int = LONGEST_RUN) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all runs of 1 to ``longest`` words: (first row, rows, words of each row, row of each run, bucket), by pass."""
    for first, part in byte_words.passes(texts):
        raw, text_ends = byte_words.bytes_of(part)
        starts, ends, _ = byte_words.words_of(raw, byte_words.NON_WORD)
        raw, doc = _LOWER[raw], np.searchsorted(text_ends, starts)
        state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
        rows, buckets = [], []
        for length in range(1, longest + 1):
            if length > 1:
                state = state[:-1]
                state = _CRC_STEPS[(state ^ np.uint32(32)) & np.uint32(255)] ^ (state >> np.uint32(8))
            state = _feed(state, raw, starts[length - 1:], ends[length - 1:])
            whole = doc[:len(state)] == doc[length - 1:]
            rows.append(doc[:len(state)][whole])
            buckets.append((~state[whole] % np.uint32(BUCKETS)).astype(np.int64))
            if len(state) < 2:
                break
        yield first, len(part), np.bincount(doc, minlength=len(part)), np.concatenate(rows), np.concatenate(buckets)


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many word runs of all ``texts`` (text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for *_, buckets in run_buckets(batch.column(0), longest):
                found += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "runs"])

    parts = texts.select("text").mapInArrow(count, "bucket long, runs long")
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, runs in parts.groupBy("bucket").agg(F.sum("runs")).collect():
        totals[bucket] = runs
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    of_corpus, of_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * of_corpus / ((s + 1.0) * of_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """Return (doc_id, n_words, n_features, weight) for every row of ``docs`` (doc_id, text)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, words, rows, buckets in run_buckets(batch.column(1), longest):
                weights = np.zeros(n, np.int64)
                np.add.at(weights, rows, gains[buckets])
                columns = [batch.column(0).slice(first, n), *map(pa.array, (words, np.bincount(rows, minlength=n), weights))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel(doc_id: Column, seed: int = SEED) -> Column:
    """Noise of a document in thousandths: fixed by its id and the seed."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def _key(fall: Column, doc_id: Column) -> Column:
    """Ascending order of the draw: higher scores first, then smaller ids, NULL last."""
    return F.struct(fall.alias("fall"), F.isnull(doc_id).alias("unnamed"), F.coalesce(doc_id, F.lit(0)).alias("doc_id"))


def _fixed(key: tuple) -> Column:
    """A known key as a column."""
    fall, unnamed, doc_id = key
    return F.struct(F.lit(fall).cast("long").alias("fall"), F.lit(unnamed).alias("unnamed"), F.lit(doc_id).cast("long").alias("doc_id"))


def kth_key(rows: DataFrame, k: int) -> tuple | None:
    """The k-th smallest (from 1) of the column ``key`` of ``rows``, a stored table; None if k is 0."""
    above, under, turn = F.lit(True), F.lit(True), 0
    while k:
        turn += 1
        drawn = rows.where(above & under).orderBy(F.xxhash64("key", F.lit(turn))).limit(PIVOTS).collect()
        pivots = sorted({tuple(r.key) for r in drawn})
        counts = rows.agg(*[c for p in pivots for c in (F.count_if(F.col("key") < _fixed(p)), F.count_if(F.col("key") == _fixed(p)))]).first()
        for pivot, below, equal in zip(pivots, counts[::2], counts[1::2], strict=True):
            if below < k <= below + equal:
                return pivot
            if below >= k:
                under = F.col("key") < _fixed(pivot)
                break
            above = F.col("key") > _fixed(pivot)
    return None


def ranked(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the place of each row (from 1) by the columns ``order``: one sort, no single task holds all rows."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
    placed = stored(placed, "sorted").withColumn("__part", F.shiftright("__at", 33))
    before = {r[0]: r[1] for r in placed.groupBy("__part").count().collect()}
    starts, total = [], 0
    for part in sorted(before):
        starts.append((part, total))
        total += before[part]
    starts = rows.sparkSession.createDataFrame(starts, "__part long, __before long")
    place = F.col("__before") + F.col("__at").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), "__part").select(*rows.columns, place.alias(name))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST_RUN) -> DataFrame:
    """Return (doc_id, n_words, n_features, weight, score, rank) for every row of ``docs`` (doc_id, text).

    ``target`` has the texts to resemble.  ``rank`` numbers the drawn documents, a share of
    those with at least ``MIN_WORDS`` words; the others have NULL.  NULL texts have no
    words.  Rows that repeat a doc_id are drawn one by one.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    scored = weighted(docs, gains, longest).withColumn("score", F.col("weight") + gumbel(F.col("doc_id")))
    scored = stored(scored.withColumn("key", _key(-F.col("score"), F.col("doc_id"))), "scores")
    able = scored.where(F.col("n_words") >= MIN_WORDS)
    k = able.count() * percent // 100
    last = kth_key(able, k)
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    wins = (F.col("n_words") >= MIN_WORDS) & (F.col("key") <= _fixed(last))
    winners = ranked(scored.where(wins), ["key"], "rank")
    # Rows that are equal in every way may share the last place; only as many as wanted are drawn.
    drawn = winners.select(*columns, F.when(F.col("rank") <= k, F.col("rank")).alias("rank"))
    return drawn.union(scored.where(~wins).select(*columns, F.lit(None).cast("long")))


def resampling_query(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts."""
    found = resampled(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
