"""Quality rules: plain limits on text statistics, then robust multivariate outliers.

The statistics of a text form a vector.  For every language and source, the minimum
covariance determinant method finds the centre and spread of the tightest half of the
vectors: starting from medians, each step keeps the half nearest to the current centre
and takes their mean and covariance.  Spark does every step for all groups at once, as
two aggregations over the narrow table of vectors.  A text whose Mahalanobis distance
from its group's centre is too large is rejected.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from starling.llm import byte_words
from starling.llm.storage import stored
from starling.session import read_table

MIN_WORDS = 50
MOST_REPEATED = 0.5
#: Sources with fewer documents in a language are described together.
LEAST_GROUP = 100
STEPS = 4
#: Spread that every column of the vector has at least, so that a constant one doesn't reject all others.
LEAST_SPREAD = 1.0
#: Rejected beyond this many times the distance that half of the group stays within.
FARTHEST = 6.5

SYMBOLS = b"#*$%&|<>"
MARKS = b".,;:!?"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_upper", "n_digits", "n_lines")
#: Shares that form the vector of a text, each in units of a difference that is harmless:
#: a heading that comes back at the end, or a telephone number, doesn't make a text an outlier.
#: Repetition counts by its logarithm, so that it can exceed ``FARTHEST`` without any other fault.
VECTOR = {
    "word_length": "ln(word_chars / n_words) / 0.05",
    "symbols": "n_symbols / word_chars / 0.01",
    "marks": "n_marks / n_words / 0.1",
    "upper": "n_upper / word_chars / 0.05",
    "digits": "n_digits / word_chars / 0.05",
    "dup_lines": "ln(n_lines / (n_lines - n_dup_lines)) / 0.2",
    "repeats": "ln(n_words / (n_words - n_repeat_words)) / 0.1",
}
_PAIRS = list(itertools.combinations_with_replacement(range(len(VECTOR)), 2))


def text_counts(texts: pa.Array) -> Iterator[tuple[int, int, dict[str, np.ndarray]]]:
    """The counts named in ``COUNTS`` for every text: (first row, rows, arrays), by pass."""
    line_feed = np.arange(256) == ord("\n")
    for start, part in byte_words.passes(texts):
        n = len(part)
        raw, ends = byte_words.bytes_of(part)
        starts = np.concatenate(([0], ends[:-1] + 1))

        def per_text(mask: np.ndarray, starts=starts, ends=ends) -> np.ndarray:
            before = np.concatenate(([0], np.cumsum(mask)))
            return before[ends] - before[starts]

        def kind(values: bytes, raw=raw) -> np.ndarray:
            return np.isin(np.arange(256), list(values))[raw]

        in_word = ~byte_words.WHITE[raw]
        word_at, _, words = byte_words.words_of(raw, byte_words.WHITE)
        doc = np.searchsorted(ends, word_at)
        line_at, line_end, lines = byte_words.words_of(raw, line_feed)
        inked = np.concatenate(([0], np.cumsum(in_word)))
        full = inked[line_end] > inked[line_at]
        line_doc = np.searchsorted(ends, line_at[full])
        distinct = np.unique((line_doc.astype(np.uint64) << np.uint64(48)) | (lines[full] >> np.uint64(16)))
        n_lines = np.bincount(line_doc, minlength=n)
        yield start, n, {
            "n_words": np.bincount(doc, minlength=n),
            "word_chars": per_text(in_word & ((raw & 0xC0) != 0x80)),
            "n_symbols": per_text(kind(SYMBOLS)),
            "n_dup_lines": n_lines - np.bincount((distinct >> np.uint64(48)).astype(np.int64), minlength=n),
            "n_repeat_words": np.bincount(doc[_repeated(words, doc)], minlength=n),
            "n_marks": per_text(kind(MARKS)),
            "n_upper": per_text((raw >= 65) & (raw <= 90)),
            "n_digits": per_text((raw >= 48) & (raw <= 57)),
            "n_lines": n_lines,
        }


def _repeated(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which words are in a run of three that its text holds twice or more."""
    inside = np.zeros(len(words), bool)
    if len(words) < 3:
        return inside
    runs = byte_words.mix(byte_words.mix(words[:-2]) + words[1:-1]) + words[2:]
    at = np.flatnonzero(doc[:-2] == doc[2:])
    keys = (doc[at].astype(np.uint64) << np.uint64(48)) | (byte_words.mix(runs[at]) >> np.uint64(16))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = at[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]]
    for i in range(3):
        inside[again + i] = True
    return inside


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *keys, texts = batch.columns
        for start, n, counts in text_counts(texts):
            columns = [*(k.slice(start, n) for k in keys), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "source", *COUNTS])


@F.pandas_udf(ArrayType(DoubleType()))
def _inverse(covariances: pd.Series) -> pd.Series:
    """The inverse of each covariance matrix, given and returned as its upper triangle."""

    def one(values: np.ndarray) -> list[float]:
        matrix = np.zeros((len(VECTOR),) * 2)
        for (i, j), v in zip(_PAIRS, values, strict=True):
            matrix[i, j] = matrix[j, i] = v
        inverse = np.linalg.inv(matrix + LEAST_SPREAD**2 * np.eye(len(VECTOR)))
        return [float(inverse[i, j]) for i, j in _PAIRS]

    return covariances.map(one)


def _distance() -> Column:
    """The squared Mahalanobis distance of columns ``VECTOR`` from ``centre`` under ``inverse``."""
    off = [F.col(name) - F.col("centre")[i] for i, name in enumerate(VECTOR)]
    terms = [(1 if i == j else 2) * F.col("inverse")[k] * off[i] * off[j] for k, (i, j) in enumerate(_PAIRS)]
    return sum(terms[1:], terms[0])


def robust_distances(vectors: DataFrame) -> DataFrame:
    """Add ``distance`` to ``vectors`` (group and the columns of ``VECTOR``).

    It is in units of the distance that half of the row's group stays within.
    """
    medians = vectors.groupBy("group").agg(*[F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(c) for c in VECTOR])
    spread = [F.pow((F.col(c)[2] - F.col(c)[0]) / 1.35, 2) for c in VECTOR]
    start = F.array(*[spread[i] if i == j else F.lit(0.0) for i, j in _PAIRS])
    centres = medians.select("group", F.array(*[F.col(c)[1] for c in VECTOR]).alias("centre"), _inverse(start).alias("inverse"))
    for _ in range(STEPS):
        centres = stored(centres, "centres")
        placed = vectors.join(centres, "group").withColumn("distance", _distance())
        half = placed.groupBy("group").agg(F.percentile_approx("distance", 0.5).alias("half"))
        nearest = placed.join(half, "group").where("distance <= half")
        names = list(VECTOR)
        moments = nearest.groupBy("group").agg(
            F.array(*[F.avg(c) for c in names]).alias("centre"),
            F.array(*[F.covar_pop(names[i], names[j]) for i, j in _PAIRS]).alias("covariance"),
        )
        centres = moments.select("group", "centre", _inverse("covariance").alias("inverse"))
    placed = vectors.join(stored(centres, "centres"), "group").withColumn("distance", F.sqrt(_distance()))
    half = placed.groupBy("group").agg(F.percentile_approx("distance", 0.5).alias("half"))
    unit = F.greatest("half", F.lit(1.0))
    return placed.join(half, "group").withColumn("distance", F.col("distance") / unit).drop("centre", "inverse", "half")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Return (doc_id, counts, base_failed, distance, kept) for every row of ``docs`` (doc_id, text, lang, source).

    Texts of fewer than 50 words, or with more than half of their words in repeated
    runs of three, fail the base rules and have no distance; NULL counts as an empty
    text.  A NULL language or source is a group of its own.  Other columns are ignored.
    """
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    counted = stored(docs.select("doc_id", "lang", "source", "text").mapInArrow(_counted, schema), "text_counts")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    sound = counted.where("NOT base_failed").withColumns({k: F.expr(v) for k, v in VECTOR.items()})
    sizes = sound.groupBy("lang", "source").count().select(
        F.col("lang").alias("l"), F.col("source").alias("s"),
        F.when(F.col("count") < LEAST_GROUP, F.to_json(F.struct("lang"))).otherwise(F.to_json(F.struct("lang", "source", "count"))).alias("group"),
    )
    grouped = sound.join(sizes, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))).drop("l", "s")
    judged = robust_distances(stored(grouped, "vectors"))
    shown = ["doc_id", *COUNTS, "base_failed"]
    judged = judged.select(*shown, "distance", (F.col("distance") <= FARTHEST).alias("kept"))
    return judged.union(counted.where("base_failed").select(*shown, F.lit(None).cast("double"), F.lit(False)))


def quality_query(spark: SparkSession, tables: str) -> DataFrame:
    """The text statistics of every document and whether it is kept."""
    return quality_verdicts(read_table(spark, tables, "documents"))
