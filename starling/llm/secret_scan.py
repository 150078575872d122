"""Find secrets in texts: known forms, and other tokens that look random.

Known forms are assignments to names such as ``password``, access keys and long hex
strings.  Every other token of 20 key characters or more goes through a battery of
randomness tests in the alphabet that it seems to use: a chi-squared test of uniform
letters, a runs test and a serial-correlation test.  A token counts as random if the
battery finds nothing against it while its letters are far more even than those of
names and words.  Over all tokens of the corpus the false-discovery rate is held, with
longer tokens, which tell more, given more weight.

Everything is a projection of DataFrame expressions over the text column; only the
histogram of significance reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.session import read_table

#: Kinds of secrets in the order that breaks ties, with their patterns.
KNOWN = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
#: The value of an assignment has at least 8 characters.
LONG_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8,}$"""
#: Tokens to test; shorter ones tell random letters from names and words too seldom.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: Alphabets by the tokens that fit them; the collision rate is that of digits or letters in names and words.
ALPHABETS = (
    (r"^[0-9a-f]+$", "0123456789abcdef", 0.14),
    (r"^[0-9A-F]+$", "0123456789ABCDEF", 0.14),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066),
    (r"^[a-z]+$", "abcdefghijklmnopqrstuvwxyz", 0.066),
    (r"^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 0.06),
    (r"^", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 0.06),
)
#: Share of false discoveries among the random tokens, and the z-score at which a test rejects randomness.
FALSE_DISCOVERIES = 0.01
UNLIKELY = 3.3
#: Steps of the significance scale per factor of ten, and its end.
STEPS, LAST_STEP = 20, 600
#: A token of this length has weight 1 on the significance scale.
UNIT_LENGTH = 32
#: Matches of a text that are worked on together, so that time doesn't grow with their square.
PART = 128
MASK = "[SECRET]"


def in_parts(values: Column) -> Column:
    """The array ``values``, cut into arrays of ``PART`` elements."""
    starts = F.sequence(F.lit(0), F.floor(F.size(values) / PART).cast("int"))
    return F.transform(starts, lambda i: F.slice(values, i * PART + 1, PART))


def found_spans(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, end, rank, kind, found) for every match, in code points; empty if there is none."""
    rank = [*KNOWN, "random"].index(kind)
    gaps = F.transform(F.split(text, pattern), F.length)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.zip_with(gaps, hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit"))), lambda x: x["hit"].isNotNull())
    none = F.array().cast("array<struct<start:int,end:int,rank:int,kind:string,found:string>>")
    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), x["hit"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def append(state: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda s: s.withField("start", s["start"] + state["at"]).withField("end", s["end"] + state["at"]))
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["spans"], moved).alias("spans"))

    parts = F.transform(in_parts(pairs), lambda part: F.aggregate(part, first, add))
    spans = F.aggregate(parts, first, append, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, sorted by start and kind."""
    assigned = F.filter(found_spans(text, KNOWN["assign"], "assign"), lambda s: s["found"].rlike(LONG_VALUE))
    return F.array_sort(F.concat(assigned, *[found_spans(text, KNOWN[k], k) for k in ("access", "hex")]))


def _lower_tail(z: Column) -> Column:
    """The normal distribution's probability below ``z``, to about seven digits."""
    a = F.abs(z)
    t = 1 / (1 + 0.2316419 * a)
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-a * a / 2) * 0.3989422804 * poly
    return F.when(z < 0, tail).otherwise(1 - tail)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def significance(token: Column) -> Column:
    """How strongly a token's letters speak against names and words, as steps of a logarithmic scale.

    0 for tokens that one of the tests finds not to be random.  Lengths count through the
    power of the test and as the weight of the token among all others.
    """
    alphabet, size, collisions = F.lit(None), F.lit(None), F.lit(None)
    for fits, letters, rate in reversed(ALPHABETS):
        is_fit = token.rlike(fits)
        alphabet = F.when(is_fit, F.lit(letters)).otherwise(alphabet)
        size = F.when(is_fit, F.lit(float(len(letters)))).otherwise(size)
        collisions = F.when(is_fit, F.lit(rate)).otherwise(collisions)

    def tested(x: Column) -> Column:
        n, k = F.length(x["token"]).cast("double"), x["size"]
        letters = F.split(x["token"], "")
        squares = _total(F.transform(F.array_distinct(letters), lambda c: F.pow(n - F.length(F.replace(x["token"], c, F.lit(""))), 2)))
        chi = k / n * squares - n
        spread = F.sqrt(2 * (k - 1) * (n - 1) / n)
        uniform = (chi - (k - 1)) / spread
        extra = (n - 1) * (k * x["collisions"] - 1)
        as_text = (chi - (k - 1) - extra) / F.sqrt(spread * spread + 4 * extra)
        values = F.transform(letters, lambda c: (F.position(c, x["alphabet"]) - 1 - (k - 1) / 2) / k)
        low = _total(F.transform(values, lambda v: F.when(v < 0, 1.0).otherwise(0.0)))
        steps = F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        runs = 1 + _total(F.transform(steps, lambda s: F.when((s["a"] < 0) != (s["b"] < 0), 1.0).otherwise(0.0)))
        expected = 2 * low * (n - low) / n + 1
        runs_z = (runs - expected) / F.greatest(F.sqrt(F.abs((expected - 1) * (expected - 2)) / (n - 1)), F.lit(0.5))
        serial_z = _total(F.transform(steps, lambda s: s["a"] * s["b"])) * 12 / F.sqrt(n - 1)
        random = (uniform < UNLIKELY) & (F.abs(runs_z) < UNLIKELY) & (F.abs(serial_z) < UNLIKELY)
        weighted = _lower_tail(as_text) * UNIT_LENGTH / n
        step = F.floor(-F.log10(F.greatest(weighted, F.lit(1e-29))) * STEPS)
        return F.when(random, F.greatest(step, F.lit(0))).otherwise(0).cast("int")

    one = F.struct(token.alias("token"), alphabet.alias("alphabet"), size.alias("size"), collisions.alias("collisions"))
    return F.transform(F.array(one), tested)[0]


def discovery_step(docs: DataFrame) -> int:
    """The least significance at which the tokens of all ``docs`` hold the false-discovery rate."""
    tokens = docs.where(F.col("text").rlike(TOKEN)).select(F.explode(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))).alias("token"))
    found = tokens.groupBy(significance(F.col("token")).alias("step")).agg(F.count("*").alias("n"), F.sum(F.length("token")).alias("length"))
    rows = found.collect()
    counts = {r.step: r.n for r in rows}
    # The weights must average 1: their sum, not the number of tokens, is what the chance findings grow with.
    total, above, least = sum(r.length for r in rows) / UNIT_LENGTH, 0, LAST_STEP
    for step in range(LAST_STEP, 0, -1):
        above += counts.get(step, 0)
        if above and 10 ** (-step / STEPS) * total <= FALSE_DISCOVERIES * above:
            least = step
    return least


def all_secrets(text: Column, least: int) -> Column:
    """Known secrets and random tokens that don't overlap them, sorted by start and kind."""
    known = known_secrets(text)
    tokens = F.filter(found_spans(text, TOKEN, "random"), lambda s: significance(s["found"]) >= least)
    parts = F.transform(in_parts(known), lambda p: F.struct(F.array_min(p["start"]).alias("start"), F.array_max(p["end"]).alias("end"), p.alias("spans")))
    both = F.struct(known.alias("known"), parts.alias("parts"), tokens.alias("tokens"))

    def joined(x: Column) -> Column:
        def meets(t: Column, k: Column) -> Column:
            return (k["start"] < t["end"]) & (t["start"] < k["end"])

        apart = F.filter(x["tokens"], lambda t: ~F.exists(x["parts"], lambda p: F.coalesce(meets(t, p), F.lit(False)) & F.exists(p["spans"], lambda k: meets(t, k))))
        return F.array_sort(F.concat(x["known"], apart))

    return F.when(text.rlike(TOKEN), F.transform(F.array(both), joined)[0]).otherwise(known)


def with_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of (start, end, rank, kind, found), to every row of ``docs`` (text).

    Offsets count code points and the end is exclusive.  A NULL text has none.  A
    column of that name is replaced.
    """
    return docs.withColumn("secrets", all_secrets(F.coalesce("text", F.lit("")), discovery_step(docs)))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by a mark, and ``n_chars`` kept right."""
    text = F.col("text")

    def cut(state: Column, s: Column) -> Column:
        kept = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(MASK))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], kept).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    spans = all_secrets(F.coalesce("text", F.lit("")), discovery_step(docs))
    masked = F.aggregate(spans, start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    suspect = text.rlike("|".join([*KNOWN.values(), TOKEN]))
    found = docs.withColumn("text", F.when(suspect, masked).otherwise(text))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def secrets_query(spark: SparkSession, tables: str) -> DataFrame:
    """The number and places of secrets in every document."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return with_secrets(docs).select(
        "doc_id", *map(number, KNOWN), F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), number("random"),
    )
