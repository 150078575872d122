"""Split a corpus into shards of near equal bytes by histogram sort.

Rows are ordered by (hash of the text, doc_id), which keeps equal texts together.
Each pass over the narrow key table counts the bytes between evenly spaced probes
around every boundary still sought, and the driver keeps the interval that holds the
boundary.  A probe is accepted as soon as the bytes below it are within the tolerance
of the wanted share.  A boundary that falls into a group of equal texts moves to the
group's nearer end, so the group stays whole; only a group that outweighs a whole
shard is divided, by doc_id.  With the splitters known, the documents are exchanged once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.storage import stored
from starling.operators.sequence import running_sum_in_group
from starling.session import read_table

SHARDS = 8
#: Accepted difference between a boundary and its wanted place, as a share of a shard.
TOLERANCE = 0.01
PROBES = 1024
#: Bits of a text's key: two fewer than a long has, so that no probe overflows.
KEY_BITS = 62


@dataclass
class Splitter:
    """A boundary being sought: rows whose key is below (text, doc) go before it."""

    wanted: float
    low: int = 0
    high: int = 1 << KEY_BITS
    below: int = 0
    text: int | None = None
    doc: int | None = None
    found: bool = False

    def width(self) -> int:
        return -(-(self.high - self.low) // PROBES)

    def probe(self) -> Column:
        """The probe interval that a row falls in, NULL outside the sought interval."""
        key, inside = "text_key", f"text_key >= {self.low} AND text_key < {self.high}"
        if self.text is not None:
            key, inside = "doc_id", f"text_key = {self.text} AND doc_id >= {self.low} AND doc_id < {self.high}"
        return F.expr(f"CASE WHEN {inside} THEN CAST(({key} - {self.low}) DIV {self.width()} AS int) END")

    def refine(self, sizes: dict[int, int], shard_size: float, doc_range: tuple[int, int]) -> None:
        """Accept the nearest probe, or go on in the interval that holds the wanted place."""
        width, below, edges = self.width(), self.below, [(self.low, self.below)]
        for i in sorted(sizes):
            edges.append((self.low + i * width, below))
            below += sizes[i]
            edges.append((self.low + (i + 1) * width, below))
        at, reached = min(edges, key=lambda e: abs(e[1] - self.wanted))
        inner = max((e for e in edges if e[1] <= self.wanted), key=lambda e: (e[1], e[0]), default=edges[0])
        # At width 1 an interval holds one group of equal texts, or one row of such a group.
        last = width == 1 and (self.text is not None or sizes.get(inner[0] - self.low, 0) <= shard_size)
        if abs(reached - self.wanted) <= TOLERANCE * shard_size or last or not sizes:
            self.found = True
            self.text, self.doc = (at, None) if self.text is None else (self.text, at)
        elif width == 1:
            self.text, self.below = inner[0], inner[1]
            self.low, self.high = doc_range[0], doc_range[1] + 1
        else:
            self.low, self.high, self.below = inner[0], min(inner[0] + width, self.high), inner[1]


def find_splitters(keys: DataFrame, shards: int) -> list[Splitter]:
    """Boundaries of ``shards`` parts of near equal size over ``keys`` (text_key, doc_id, size)."""
    total, first, last = keys.agg(F.sum("size"), F.min("doc_id"), F.max("doc_id")).first()
    splitters = [Splitter((total or 0) * i / shards) for i in range(1, shards)]
    while sought := [s for s in splitters if not s.found]:
        probes = F.array_compact(F.array(*[F.when(s.probe().isNotNull(), F.struct(F.lit(i).alias("i"), s.probe().alias("probe"))) for i, s in enumerate(sought)]))
        counted = keys.select("size", F.explode(probes).alias("p")).groupBy("p").agg(F.sum("size").alias("size")).collect()
        for i, s in enumerate(sought):
            s.refine({r.p.probe: r["size"] for r in counted if r.p.i == i}, (total or 0) / shards, (first, last))
    return splitters


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Return (doc_id, text, shard, slot): every row of ``docs`` (doc_id, text) in its shard.

    Slots number the rows of a shard from 0 without gaps.  A row weighs its text's
    UTF-8 bytes and one more, so NULL and empty texts count too, as equal ones; other
    columns are ignored.  An empty table gives an empty result.
    """
    text_key = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - KEY_BITS)
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    keys = stored(docs.select(text_key.alias("text_key"), "doc_id", size.alias("size")), "shard_keys")
    shard = F.lit(0)
    for s in find_splitters(keys, shards):
        after = F.col("text_key") >= F.lit(s.text)
        if s.doc is not None:
            after = (F.col("text_key") > s.text) | ((F.col("text_key") == s.text) & (F.col("doc_id") >= F.lit(s.doc)))
        shard = shard + after.cast("int")
    placed = docs.select("doc_id", "text", text_key.alias("text_key")).withColumn("shard", shard)
    placed = placed.select("doc_id", "text", "shard", F.xxhash64("doc_id").alias("draw"), F.lit(1).alias("one"))
    slots = running_sum_in_group(placed, ["shard"], ["draw", "doc_id"], "one", F.shiftright("draw", 54), "slot")
    return slots.select("doc_id", "text", "shard", (F.col("slot") - 1).alias("slot"))


def balanced_shards_query(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    return shard_documents(read_table(spark, tables, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
