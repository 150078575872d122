"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters and digits replaced, other
signs turned into spaces.  Terms match from the start of a word.  Exception phrases
are longer matches without weight, so they win over the terms inside them.  The
weight found is set against the text's length and turned into a probability.

The lexicon starts from common insults and is learned from labelled documents:
terms are added one by one, each time the one that tells most of the toxic texts
that the others don't cover yet from the clean ones.
"""

from __future__ import annotations

import functools
import math
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.storage import numbered, stored
from starling.session import read_table

THRESHOLD = 0.3
#: Most labelled documents of each class that the lexicon is learned from.
MOST_EXAMPLES = 4000
#: Each training text should hold this many terms before others are sought for it.
COVER = 3
#: Terms are word starts of these lengths.
SHORTEST, LONGEST = 4, 12

#: Cyrillic and Greek look-alikes of Latin letters, and signs and digits that stand for letters.
LOOKALIKES = str.maketrans(
    "авеікмнорсѕтухуԁɡαβεικνορτυχ0134578@$",
    "abeikmhopcstyxydgabeikvoptuxoieastbas",
)
INSULTS = (
    "clown", "disgusting", "dumb", "filthy", "garbage", "idiot", "imbecile", "jerk", "loser", "moron",
    "pathetic", "scum", "stupid", "trash", "worthless",
)
EXCEPTIONS = (
    "clownfish", "clown fish", "class clown", "garbage collect", "garbage truck", "jerky", "sore loser",
    "trash can", "trash bin", "dumbbell", "dumbfound", "dumbwaiter",
)


def fold(text: str) -> str:
    """The text as spaced lower-case letters, with a space at either end."""
    text = text.lower().translate(_folding())
    return f" {text if text.isascii() else unicodedata.normalize('NFKC', text).lower().translate(_folding())} "


@functools.cache
def _folding() -> dict[int, int | str | None]:
    """What becomes of single signs once full-width and mathematical letters are plain ones.

    Letters keep their accents, which tell words of many languages apart.
    """
    kinds = {i: unicodedata.category(chr(i)) for i in range(sys.maxunicode + 1)}
    # Punctuation, symbols, spaces and control characters of all scripts part words, as does the space of no width.
    apart = {"Cc", "Pc", "Pd", "Pe", "Pf", "Pi", "Po", "Ps", "Sc", "Sk", "Sm", "So", "Zl", "Zp", "Zs"}
    signs = {i: " " for i, kind in kinds.items() if kind in apart}
    # Soft hyphens and other signs that don't show are left out.
    unseen = dict.fromkeys((i for i, kind in kinds.items() if kind == "Cf"), None)
    return {**signs, **unseen, 0x200B: " ", **{ord(c): " " for c in "269"}, **LOOKALIKES}


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights, exception phrases, and the slope and intercept of the score."""

    terms: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    intercept: float = -3.0


@functools.lru_cache(maxsize=4)
def _automaton(lexicon: Lexicon):
    import ahocorasick

    machine = ahocorasick.Automaton()
    for term, weight in lexicon.terms:
        machine.add_word(f" {fold(term).strip()}", weight)
    for phrase in lexicon.exceptions:
        machine.add_word(f" {fold(phrase).strip()}", 0.0)
    machine.make_automaton()
    return machine


def density(text: str | None, lexicon: Lexicon) -> float:
    """The weight of all matches over the logarithm of the text's length in words."""
    if not text or not lexicon.terms:
        return 0.0
    folded = fold(text)
    weight = sum(w for _, w in _automaton(lexicon).iter_long(folded))
    return weight / math.log2(16 + folded.count(" ")) if weight else 0.0


def text_density(text: Column, lexicon: Lexicon) -> Column:
    """``density`` of every text."""

    @F.pandas_udf("double")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([density(t, lexicon) for t in texts], dtype=float)

    return found(text)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """A score from 0 to 1, higher the likelier the text is toxic; NULL counts as empty."""
    return 1 / (1 + F.exp(-(lexicon.slope * text_density(text, lexicon) + lexicon.intercept)))


def word_starts(text: str) -> Counter:
    """How many different words of a text begin with each possible term."""
    return Counter(w[:n] for w in set(fold(text).split()) for n in range(SHORTEST, min(LONGEST, len(w)) + 1))


def _start_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 50):
            part, found = batch.slice(at, 50), (Counter(), Counter())
            for text, y in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                found[y].update(word_starts(text.as_py()))
            terms = list(found[0] | found[1])
            counts = [pa.array([some[t] for t in terms], pa.int64()) for some in found]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *counts], ["term", "in_clean", "in_toxic"])


def term_uses(examples: DataFrame, terms: list[str]) -> pd.DataFrame:
    """Which toxic examples use which ``terms``, and how often: numbers (example, term, uses), no text."""
    number = {t: i for i, t in enumerate(terms)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                uses = [(row, number[t], n) for t, n in word_starts(text.as_py()).items() if t in number]
                columns = zip(*uses, strict=True) if uses else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["example", "term", "uses"])

    toxic = examples.where("toxic = 1").select("__row", "text")
    return toxic.mapInArrow(find, "example long, term long, uses long").toPandas()


def learn_lexicon(examples: DataFrame, cover: int = COVER) -> Lexicon:
    """Learn terms, weights and the score's scale from ``examples`` (__row, text, toxic, stands_for).

    An example stands for so many documents, so that scores follow the class rates of
    all documents and not those of the examples.  The texts stay with Spark: the driver
    gets the counts of terms that speak for toxic texts, and numbers that say which
    example uses them.
    """
    sizes = dict(examples.groupBy("toxic").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon(tuple((t, 3.0) for t in INSULTS))
    parts = examples.select("text", "toxic").mapInArrow(_start_counts, "term string, in_clean long, in_toxic long")
    counted = stored(parts.groupBy("term").agg(F.sum("in_clean").alias("in_clean"), F.sum("in_toxic").alias("in_toxic")), "terms")

    def weight(in_toxic: float, in_clean: float, prior: float = 0.5) -> float:
        return math.log((in_toxic + prior) / (n_toxic + 1)) - math.log((in_clean + 0.5) / (n_clean + 1))

    # By chance a term meets only toxic texts k times with probability rate**k; so many make it unlikely among all terms.
    # The k texts are examples, so the rate is that of the examples.
    n_terms = max(counted.where("in_toxic > 0").count(), 2)
    least = max(3, math.ceil(math.log(n_terms) / -math.log(n_toxic / (n_toxic + n_clean))))
    telling = F.log((F.col("in_toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("in_clean") + 0.5) / (n_clean + 1)) > 2
    counted = counted.withColumn("free", (F.col("in_toxic") >= least) & telling)
    wanted = counted.where(F.col("free") | F.col("term").isin(*INSULTS)).orderBy("term").collect()
    names = [r.term for r in wanted]
    weights = np.array([weight(r.in_toxic, r.in_clean) for r in wanted])
    terms = dict.fromkeys(INSULTS, max(0.0, weight(0, 0, 1.0)))
    terms.update({r.term: max(0.0, weight(r.in_toxic, r.in_clean, 1.0)) for r in wanted if r.term in terms})

    uses = term_uses(examples, names)
    _, example = np.unique(uses["example"], return_inverse=True)
    term, times = uses["term"].to_numpy(), uses["uses"].to_numpy()
    of_insults = np.isin(term, [i for i, t in enumerate(names) if t in INSULTS])
    hits = np.bincount(example[of_insults], times[of_insults], minlength=len(example))
    free = np.array([r.free for r in wanted], bool)
    while free.any():
        gain = np.bincount(term, np.minimum(times, np.maximum(cover - hits[example], 0)), minlength=len(names))
        gain = np.where(free & (gain >= least), gain * weights, 0)
        if not gain.any():
            break
        best = max(np.flatnonzero(gain >= 0.98 * gain.max()), key=lambda i: (len(names[i]), names[i]))
        terms[names[best]] = float(weights[best])
        hits += np.bincount(example[term == best], times[term == best], minlength=len(hits))
        free &= [not t.startswith(names[best]) and not names[best].startswith(t) for t in names]
    lexicon = Lexicon(tuple(sorted(terms.items())))
    found = examples.select(text_density(F.col("text"), lexicon).alias("density"), "toxic", "stands_for").toPandas()
    return Lexicon(lexicon.terms, lexicon.exceptions, *_logistic(*(found[c].to_numpy(float) for c in found)))


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularized, weighted logistic regression, by Newton steps."""
    design, at = np.column_stack((x, np.ones(len(x)))), np.array([1.0, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        slope = design.T @ (weights * (y - p)) - 0.1 * at
        curve = (design * (weights * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        at = at + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return max(float(at[0]), 1e-3), float(at[1])


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents whose labels are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def trained_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from ``labels`` (doc_id, toxic) of documents that are not held out.

    At most ``MOST_EXAMPLES`` of each class are used, drawn by a hash of doc_id.  Equal
    texts are one example, toxic if any of its labels says so.  The examples of a class
    stand for all of its labels in equal parts.
    """
    open_labels = labels.where("toxic IS NOT NULL").where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    counts = dict(open_labels.groupBy("toxic").count().collect())
    drawn = F.xxhash64("doc_id")
    some = [open_labels.where(F.col("toxic") == y).orderBy(drawn, "doc_id").limit(MOST_EXAMPLES) for y in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id").where("text IS NOT NULL")
    examples = numbered(texts.groupBy("text").agg(F.max("toxic").cast("int").alias("toxic")), "examples")
    shares = {y: counts.get(y, 0) / max(n, 1) for y, n in examples.groupBy("toxic").count().collect()}
    stands_for = F.when(F.col("toxic") == 1, shares.get(1, 1.0)).otherwise(shares.get(0, 1.0))
    return learn_lexicon(examples.withColumn("stands_for", stands_for))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores below the threshold."""
    return docs.where(toxicity(F.col("text"), trained_lexicon(docs, labels)) < THRESHOLD)


def toxicity_query(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; those at 0.3 or above are predicted to be toxic."""
    docs = read_table(spark, tables, "documents")
    lexicon = trained_lexicon(docs, read_table(spark, tables, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
