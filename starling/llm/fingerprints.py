"""Document fingerprints by consistent weighted sampling, as DataFrame expressions.

A text's words, weighted by how often they occur, are dealt over ``BINS`` bins by hash; a
frequent word counts as several terms of at most ``MOST_WEIGHT``, which keeps the bins
even and no sum of minima or maxima changes.  In each bin one term is drawn: from the hash of a term come two gamma variates and a
uniform one, which turn its weight into a level and a rank, and the lowest rank wins.
The same words with the same weights give the same draw everywhere, and two texts draw
the same word and level with a probability equal to the generalized Jaccard similarity
of their weights, sum of minima over sum of maxima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.sequence import previous_in_group
from starling.session import read_table

BINS = 128
MOST_WEIGHT = 2
#: Bits of a drawn word's hash that the fingerprint keeps.
BITS = 16
#: Documents in each range of doc_ids that is ordered at once.
RANGE_ROWS = 20_000


def _draw(term: Column, count: Column) -> Column:
    """One long for a weighted term: its rank in the high bits, what it puts into the fingerprint in the low ones."""

    def uniform(salt: int, half: int) -> Column:
        bits = F.xxhash64(term, F.lit(salt))
        part = F.shiftrightunsigned(bits, 32) if half else bits.bitwiseAND(F.lit(0xFFFFFFFF))
        return (part + 0.5) / 4294967296.0

    r = -F.log(uniform(1, 0) * uniform(1, 1))
    c = -F.log(uniform(2, 0) * uniform(2, 1))
    beta = uniform(3, 0)
    level = F.floor(F.log(count.cast("double")) / r + beta)
    rank = F.log(c) - r * (level - beta) - r
    scaled = ((F.greatest(F.least(rank, F.lit(27.0)), F.lit(-100.0)) + 100) * 8388608).cast("long")
    return F.shiftleft(scaled, BITS) + F.xxhash64(term, level, F.lit(4)).bitwiseAND(F.lit((1 << BITS) - 1))


def fingerprints(texts: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Return (key, and an array per entry of ``columns``): the fingerprint of each text column.

    ``texts`` should be dealt by ``key`` already; nothing is exchanged then.  An array
    holds bin and draw of the bins that have a word, ascending; a text without words
    gives an empty array.
    """
    kinds = F.array(*[F.struct(F.lit(i).alias("kind"), F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words")) for i, text in enumerate(columns.values())])
    words = texts.select(key, F.explode(kinds).alias("k")).select(key, "k.kind", F.explode("k.words").alias("word"))
    counts = words.select(key, "kind", F.xxhash64("word").alias("word")).groupBy(key, "kind", "word").agg(F.count("*").alias("n"))
    parts = counts.select(key, "kind", "word", "n", F.explode(F.expr(f"sequence(0L, (n - 1) DIV {MOST_WEIGHT})")).alias("part"))
    terms = parts.select(key, "kind", F.xxhash64("word", "part").alias("term"),
                         F.least(F.lit(MOST_WEIGHT), F.col("n") - F.col("part") * MOST_WEIGHT).alias("n"))
    drawn = terms.groupBy(key, "kind", F.pmod("term", F.lit(BINS)).alias("bin")).agg(F.min(_draw(F.col("term"), F.col("n"))).alias("draw"))
    kept = F.shiftleft("bin", BITS) + F.col("draw").bitwiseAND(F.lit((1 << BITS) - 1))
    return drawn.groupBy(key).agg(*[
        F.array_sort(F.collect_list(F.when(F.col("kind") == i, kept.cast("int")))).alias(name) for i, name in enumerate(columns)
    ])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal draws among the bins that either text fills; 1 for two texts without words."""

    def bins(x: Column) -> Column:
        return F.transform(x, lambda v: F.shiftright(v, BITS))

    filled = F.size(F.array_union(bins(a), bins(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal digits, six for each filled bin."""
    return F.array_join(F.transform(a, lambda v: F.lpad(F.hex(v), 6, "0")), "")


def next_documents(docs: DataFrame) -> DataFrame:
    """Return (doc_id, next_id): the document that follows in ascending order; the first follows the last."""
    first, last, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, (last - first) * RANGE_ROWS // n) if n else 1
    down = docs.select("doc_id", (-F.col("doc_id")).alias("order"))
    after = previous_in_group(down, [], ["order"], ["doc_id"], F.floor(F.col("order") / width))
    return after.select("doc_id", F.coalesce("prev_doc_id", F.lit(first)).alias("next_id"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare it with that and with the next document.

    The copy's last quarter is replaced by as many code points from the start of the
    next document.  ``docs`` has distinct doc_ids and a text; NULL counts as empty and
    other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    following = next_documents(docs).join(texts.select("doc_id", quarter.alias("quarter")), "doc_id")
    # Texts are joined under their own doc_id both times, so that Spark deals them out once.
    asked = following.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("asker"), "quarter")
    heads = texts.join(asked, "doc_id").select(
        F.col("asker").alias("doc_id"), F.col("doc_id").alias("next_id"), F.expr("substring(text, 1, quarter)").alias("head")
    )
    edited = texts.join(heads, "doc_id").select(
        "doc_id", "next_id", "text", F.length("text").cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), "head").alias("edited"),
    )
    drawn = fingerprints(edited, "doc_id", {"own": "text", "other": "edited"})
    facts = edited.select("doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    none = F.array().cast("array<int>")
    both = facts.join(drawn, "doc_id", "left").withColumns({c: F.coalesce(c, none) for c in ("own", "other")})
    after = both.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next_own"))
    return both.join(after, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def fingerprints_query(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprints of every document and of its edited copy, with their likeness."""
    return compare_with_edits(read_table(spark, tables, "documents"))
