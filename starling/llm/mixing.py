"""Mix the sources of a corpus to target weights, in blocks of fixed length.

The words of each source, its documents in a pseudorandom order, form one long
stream that is cut into blocks of ``BLOCK_WORDS`` words.  The mix is a sequence of
slots for blocks, dealt over output shards.  Which source fills a slot is drawn at
random with the target shares; because the draws come from a shuffled, evenly
spaced grid, the counts of each shard vary as multinomial counts do while their
totals meet the targets.  A source's slots run through its blocks in a new
pseudorandom order on each pass, the short block at its end last, so no block comes a
third time before all came twice.  The last slot of a source takes only the words that
its target still lacks.  A join by block number brings the documents in.

All of it is DataFrame expressions; nothing depends on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.storage import numbered, stored
from starling.operators.sequence import running_sum_in_group
from starling.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix per word of the corpus, and the most often a source may repeat.
SHARE, MOST = 1.5, 2
BLOCK_WORDS = 256
#: Blocks in each output shard.
SHARD_BLOCKS = 4096
ROUNDS = 16
CHUNK = 8192


def permuted(x: Column, n: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 .. n-1 applied to ``x``; every ``key`` has its own.

    Each round of this swap-or-not shuffle pairs x with k - x (mod n) and swaps the
    pair or not, by a bit that both members share, so every round is a bijection.
    """

    def turn(at: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, i), n) - at, n)
        return F.when(F.xxhash64(F.greatest(at, other), key, i) > 0, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), turn)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Return (source, stream, source_size, target) from (source, size), one row per source.

    Sources in order of code points, NULL last, weigh 5, 2, 1 and so on and share
    150 % of all words.  No target exceeds twice its source's size: what is above
    goes to the others by weight.  ``stream`` numbers the sources from 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    totals = totals.withColumn("stream", F.row_number().over(by_name) - 1)
    totals = totals.withColumn("weight", F.get(weights, F.pmod("stream", F.lit(len(WEIGHTS)))))
    totals = totals.withColumn("most", F.lit(float(MOST)) * F.col("source_size"))
    # With the sources that meet their limit first in front, the shared level is the highest that any cut gives.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "stream")
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    all_rows = Window.partitionBy()
    totals = totals.withColumn("level", (F.lit(SHARE) * F.sum("source_size").over(all_rows) - before) / weight_left)
    totals = totals.withColumn("level", F.max("level").over(all_rows))
    return totals.select("source", "stream", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def mix_slots(targets: DataFrame) -> DataFrame:
    """Return (stream, block, limit, turn, shard, position): every slot of the mix with the block it holds.

    The slot takes the first ``limit`` words of the block; ``turn`` counts the passes
    through the source's blocks from 0.
    """
    size, turns = F.col("source_size"), F.floor(F.col("target") / F.col("source_size"))
    plans = targets.where("source_size > 0").withColumn("blocks", F.ceil(size / BLOCK_WORDS))
    plans = plans.withColumn("turns", turns).withColumn("rest", F.round(F.col("target") - turns * size).cast("long"))
    plans = plans.withColumn("slots", F.col("turns") * F.col("blocks") + F.ceil(F.col("rest") / BLOCK_WORDS))
    plans = plans.withColumn("last", F.sum("slots").over(Window.orderBy("stream")))
    plans = plans.withColumn("all_slots", F.sum("slots").over(Window.partitionBy())).where("slots > 0")
    chunks = plans.withColumn("first", F.explode(F.expr(f"sequence(0L, slots - 1, {CHUNK}L)")))
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = chunks.repartition(tasks, "stream", "first").withColumn(
        "slot", F.explode(F.expr(f"sequence(first, least(first + {CHUNK - 1}, slots - 1))"))
    )
    turn, step = F.floor(F.col("slot") / F.col("blocks")), F.pmod("slot", "blocks")
    full = F.floor(F.col("source_size") / BLOCK_WORDS)
    block = F.when(step < full, permuted(step, F.greatest(full, F.lit(1)), F.struct("stream", turn))).otherwise(step)
    limit = F.when(turn < F.col("turns"), BLOCK_WORDS).otherwise(F.least(F.lit(BLOCK_WORDS), F.col("rest") - step * BLOCK_WORDS))
    place = permuted(F.col("last") - F.col("slots") + F.col("slot"), F.col("all_slots"), F.lit("shards"))
    return slots.select(
        "stream", block.alias("block"), limit.alias("limit"), turn.alias("turn"), place.alias("place"),
    ).select("stream", "block", "limit", "turn", F.floor(F.col("place") / SHARD_BLOCKS).alias("shard"),
             F.pmod("place", F.lit(SHARD_BLOCKS)).alias("position"))


def mix_layout(sizes: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """Return (key, first_word, words, turn, shard, position): the parts of documents in each slot.

    ``sizes`` has one row per document: its key, doc_id, stream and size in words.
    """
    order = sizes.where("size > 0").select(key, "doc_id", "stream", "size", F.xxhash64("doc_id").alias("draw"))
    placed = running_sum_in_group(order, ["stream"], ["draw", "doc_id", "size", key], "size", F.shiftright("draw", 54), "end")
    start = F.col("end") - F.col("size")
    parts = placed.select(
        key, "stream", start.alias("start"), "end",
        F.explode(F.sequence(F.floor(start / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS))).alias("block"),
    )
    begin = F.greatest("start", F.col("block") * BLOCK_WORDS)
    parts = parts.select(key, "stream", "block", (begin - F.col("start")).alias("first_word"),
                         (begin - F.col("block") * BLOCK_WORDS).alias("place_in_block"),
                         (F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - begin).alias("words"))
    # Spark judges the slots by the few rows they are generated from; both sides grow with the corpus, so neither is broadcast.
    filled = parts.join(mix_slots(targets).hint("shuffle_merge"), ["stream", "block"]).where("place_in_block < limit")
    filled = filled.withColumn("words", F.least("words", F.col("limit") - F.col("place_in_block")))
    return filled.drop("stream", "block", "place_in_block", "limit")


def _sized(docs: DataFrame, row: Column) -> tuple[DataFrame, DataFrame]:
    """Documents with their word counts, stream and the key ``row``, and the targets of the sources."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    counted = stored(docs.select("doc_id", "source", size.alias("size"), row.alias("row")), "word_counts")
    targets = stored(source_targets(counted), "targets")
    named = targets.withColumnRenamed("source", "name")
    sizes = counted.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    return sizes, targets


def mixed_words(docs: DataFrame) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken) for every row of ``docs`` (doc_id, text, source).

    ``taken`` is how many words of the document the mix holds, repeats included.
    NULL texts have no words; a NULL source is a source of its own; other columns
    are ignored.  The same documents always give the same mix.
    """
    sizes, targets = _sized(docs, F.monotonically_increasing_id())
    taken = mix_layout(sizes, targets, "row").groupBy("row").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix as rows of ``docs`` (doc_id, text, source and others, ``n_chars`` kept right).

    A document comes once for each turn that takes it whole; a turn that takes only
    some of its blocks gives a row for each stretch of words between the gaps.
    A document without words is in no block and so not in the mix.  Every row is a
    document of its own, also where doc_id is NULL or repeated.
    """
    rows = numbered(docs, "rows")
    sizes, targets = _sized(rows, F.col("__row"))
    parts = mix_layout(sizes, targets, "row")
    by_turn = Window.partitionBy("row", "turn").orderBy("first_word")
    gap = F.coalesce(F.lag(F.col("first_word") + F.col("words")).over(by_turn), F.lit(-1)) != F.col("first_word")
    stretches = parts.withColumn("gap", gap.cast("int")).withColumn("stretch", F.sum("gap").over(by_turn))
    stretches = stretches.groupBy("row", "turn", "stretch").agg(F.min("first_word").alias("__first"), F.sum("words").alias("__words"))
    stretches = stretches.join(sizes.select("row", F.col("size").alias("__size")), "row").drop("turn", "stretch")
    taken = rows.join(stretches.withColumnRenamed("row", "__row"), "__row")
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = F.array_join(F.slice(words, F.col("__first").cast("int") + 1, F.col("__words").cast("int")), "")
    taken = taken.withColumn("text", F.when(F.col("__words") == F.col("__size"), F.col("text")).otherwise(part))
    if "n_chars" in docs.columns:
        taken = taken.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return taken.select(docs.columns)


def source_mix_query(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixed_words(read_table(spark, tables, "documents"))
