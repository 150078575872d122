"""Near-duplicate classes by ProbMinHash signatures, banding and exact verification.

Each text is a set of runs of five words, weighted by how often they occur.  In
ProbMinHash every element sends a Poisson process of arrivals, at a rate equal to
its weight, to random registers of the signature; a register keeps the element
that arrived first.  Two texts agree on a register with the probability Jaccard
similarity of their weighted sets.  An element stops as soon as its next arrival
is later than every register's, so most elements send only a few.

Texts that agree on all registers of a band meet in that band's bucket.  A text that
repeats runs also has a signature in which every run weighs 1, as in the similarity
that decides, so repetition in what tells two texts apart doesn't hide a link.  Pairs
from the buckets count as links only if the exact Jaccard similarity of their
sets reaches the threshold, and linked texts form classes.  Each bucket first links
its texts to two pivots, which settles most buckets; where several classes are left
in one, the texts outside its main class are compared with all others, tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import byte_words
from starling.llm.groups import with_possible_member
from starling.llm.storage import numbered, stored
from starling.operators.components import connected_components
from starling.session import read_table

WORDS = 5
SIMILARITY = 0.8
#: A pair at the threshold misses all bands with probability (1 - 0.8**7)**40 = 0.00008.
BANDS, ROWS = 40, 7
#: A tile of a bucket holds about so many texts, or bytes of their sets.
TILE_TEXTS, TILE_BYTES = 64, 4_000_000


def weighted_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct word runs of each text: (first row, rows, row number, element, count), by pass.

    Letters count in lower case and punctuation separates words.  Elements are
    48-bit hashes, ascending within each text.
    """
    for start, part in byte_words.passes(pc.utf8_lower(texts)):
        raw, ends = byte_words.bytes_of(part)
        starts, _, hashes = byte_words.words_of(raw, byte_words.NON_WORD)
        runs, doc = byte_words.shingles(hashes, np.searchsorted(ends, starts), WORDS)
        keys = np.sort((doc.astype(np.uint64) << np.uint64(48)) | (runs >> np.uint64(16)))
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        counts = np.diff(first, append=len(keys))
        keys = keys[first]
        yield start, len(part), (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64(2**48 - 1), counts


def signatures(doc: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """The ProbMinHash signature of every document: an (n_docs, size) array of elements, 0 where it has none."""
    arrived = np.full(n_docs * size, np.inf)
    kept = np.zeros(n_docs * size, np.uint64)
    time, turn = np.zeros(len(doc)), np.uint64(0)
    while len(doc):
        turn += np.uint64(1)
        random = byte_words.mix(elements + (turn << np.uint64(48)))
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weights
        register = ((byte_words.mix(random) >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        slot = doc * size + register.astype(np.int64)
        np.minimum.at(arrived, slot, time)
        first = arrived[slot] == time
        kept[slot[first]] = elements[first]
        going = time < arrived.reshape(n_docs, size).max(axis=1)[doc]
        doc, elements, weights, time = doc[going], elements[going], weights[going], time[going]
    return kept.reshape(n_docs, size)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of each signature; keys of different bands differ."""
    rows = signature.reshape(len(signature), bands, signature.shape[1] // bands)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), rows.shape[:2])
    for i in range(rows.shape[2]):
        key = byte_words.mix(key ^ rows[:, :, i])
    return key.view(np.int64)


def text_bands(doc: np.ndarray, elements: np.ndarray, counts: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """The band keys of every document and which of them count: two (n_docs, 2 * BANDS) arrays.

    The first half is drawn with weight 1 for every element.  The second is drawn with
    weights by count; it counts where a document repeats elements and the keys differ.
    """
    plain = band_keys(signatures(doc, elements, np.ones(len(doc)), n_docs, BANDS * ROWS), BANDS)
    repeats = np.bincount(doc[counts > 1], minlength=n_docs) > 0
    some, number = repeats[doc], np.cumsum(repeats) - 1
    weighted = plain.copy()
    weighted[repeats] = band_keys(
        signatures(number[doc[some]], elements[some], 1 + np.log(counts[some]), int(repeats.sum()), BANDS * ROWS), BANDS,
    )
    filled = np.bincount(doc, minlength=n_docs) > 0
    return np.hstack((plain, weighted)), np.hstack((np.repeat(filled[:, None], BANDS, axis=1), weighted != plain))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, copies, texts = batch.columns
        for start, n, doc, elements, counts in weighted_sets(texts):
            keys, used = text_bands(doc, elements, counts, n)
            offsets = np.concatenate(([0], np.cumsum(used.sum(axis=1)))).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[used]))
            yield pa.RecordBatch.from_arrays([ids.slice(start, n), copies.slice(start, n), bands], ["doc_id", "copy", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        for start, n, doc, elements, _ in weighted_sets(texts):
            cuts = np.searchsorted(doc, np.arange(n + 1))
            sets = pa.array([elements[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([ids.slice(start, n), sets, pc.binary_length(sets)], ["doc_id", "elements", "size"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, left, right = batch.columns
        keep = []
        for x, y in zip(left, right, strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate((x, y)))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(common >= SIMILARITY * (len(both) - common))
        keep = pa.array(keep, pa.bool_())
        yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], ["a", "b"])


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``left`` shares with each set of ``right``."""
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    _, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)))
    for first in range(0, int(column[-1]) + 1, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        has = np.zeros((len(left) + len(right), 4096), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has[:len(left)] @ has[len(left):].T
    return common


def _linked_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = set()
        for tiles in zip(*batch.columns, strict=True):
            classes = [t.values.field("class_id").to_numpy() for t in tiles]
            sets = [[np.frombuffer(s.as_buffer(), np.uint64) for s in t.values.field("elements")] for t in tiles]
            common = common_counts(*sets)
            sizes = [np.array([len(s) for s in some]) for some in sets]
            alike = common >= SIMILARITY * (sizes[0][:, None] + sizes[1] - common)
            i, j = np.nonzero(alike & (classes[0][:, None] != classes[1]))
            found.update(zip(classes[0][i].tolist(), classes[1][j].tolist(), strict=True))
        columns = zip(*found, strict=True) if found else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])


def linked_classes(buckets: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes with a link between them, from the buckets that hold more than one class.

    ``buckets`` has (key, doc_id), ``classes`` (doc_id, class_id) and ``sets`` (doc_id,
    elements, size).  A pair of texts of two classes has one outside the bucket's main
    class, so only the tiles of those meet all tiles.
    """
    members = buckets.join(classes, "doc_id").join(sets.select("doc_id", "size"), "doc_id").select("key", "doc_id", "class_id", "size")
    parts = members.groupBy("key", "class_id").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    several = parts.groupBy("key").agg(
        F.max(F.struct("n", "class_id"))["class_id"].alias("main"),
        F.ceil(F.greatest(F.sum("n") / TILE_TEXTS, F.sum("bytes") / TILE_BYTES)).alias("tiles"),
        F.count("*").alias("classes"),
    ).where("classes > 1")
    tiled = members.join(several, "key").select(
        "key", "doc_id", "class_id", F.expr("class_id <> main").alias("outside"), F.expr("pmod(xxhash64(doc_id), tiles)").alias("tile"),
    )
    texts = F.collect_list(F.struct("class_id", "elements")).alias("texts")
    tiles = stored(tiled.join(sets, "doc_id").groupBy("key", "tile", "outside").agg(texts), "tiles")
    outside = tiles.where("outside").select("key", F.col("texts").alias("left"))
    return outside.join(tiles.select("key", F.col("texts").alias("right")), "key").select("left", "right").mapInArrow(
        _linked_classes, "a long, b long",
    )


def candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) to verify from ``buckets`` (key, doc_id, n): a text with two pivots of each bucket it is in.

    One pivot is the text that shares buckets with most others, which in a group of
    edited copies is its centre; the other is drawn anew for every bucket.  A bucket
    of n texts so gives at most 2n pairs, and texts that are alike share many buckets.
    """
    degree = buckets.groupBy("doc_id").agg(F.sum("n").alias("degree"))
    ranked = buckets.join(degree, "doc_id")
    pivots = ranked.groupBy("key").agg(
        F.max(F.struct("degree", "doc_id")).alias("hub"),
        F.min(F.struct(F.xxhash64("key", "doc_id").alias("draw"), "doc_id")).alias("drawn"),
    ).select("key", F.array("hub.doc_id", "drawn.doc_id").alias("pivots"))
    pairs = buckets.join(pivots, "key").select("doc_id", F.explode("pivots").alias("pivot")).where("doc_id <> pivot")
    return pairs.select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()


def shared_buckets(bands: DataFrame) -> DataFrame:
    """The buckets that several texts of ``bands`` (doc_id, bands) are in: (key, doc_id, n texts).

    Texts that are much alike meet in many buckets; of buckets that hold the same texts,
    told by two sums of hashes, one is enough.
    """
    rows = bands.select("doc_id", F.explode("bands").alias("key"))
    # Sums of 32-bit values can't overflow.
    halves = [F.sum(F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(i)), 32)).alias(f"sum{i}") for i in (0, 1)]
    kept = rows.groupBy("key").agg(F.count("*").alias("n"), *halves).where("n > 1")
    kept = kept.groupBy("n", "sum0", "sum1").agg(F.min("key").alias("key"))
    return rows.join(kept.select("key", "n"), "key")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Return (doc_id, class_id) for every row of ``docs`` (doc_id, text); other columns are ignored.

    A class holds equal texts and texts linked, directly or through others, by a
    similarity of 0.8 or more; ``class_id`` is its smallest doc_id.  NULL counts as
    an empty text, and texts without a word are alike only if they are equal.  Rows
    that repeat a doc_id are expected to repeat its text.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = texts.select("doc_id", F.md5("text").alias("copy"), "text")
    signed = stored(signed.mapInArrow(_signed, "doc_id long, copy string, bands array<long>"), "signatures")
    first = signed.groupBy("copy").agg(F.min("doc_id").alias("first"))
    copies = signed.select("doc_id", "copy").join(first, "copy").select("doc_id", "first")
    distinct = signed.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    buckets = stored(shared_buckets(distinct.dropDuplicates(["doc_id"])), "buckets")
    pairs = stored(candidate_pairs(buckets), "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Only few texts are needed again: the others are left out before the join moves them.
    texts = with_possible_member(texts, F.xxhash64("doc_id"), wanted.select(F.xxhash64("doc_id").alias("key")), "wanted").where("wanted")
    sets = texts.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, elements binary, size int")
    sets = stored(sets, "elements")
    left = sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    near = connected_components(both.mapInArrow(_similar, "a long, b long")).withColumnRenamed("node", "doc_id")
    classes = wanted.join(near, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
    classes = stored(classes, "classes")
    merged = connected_components(linked_classes(buckets, classes, sets)).withColumnRenamed("node", "class_id")
    classes = classes.join(merged, "class_id", "left").select(F.col("doc_id").alias("first"), F.coalesce("component", "class_id").alias("class_id"))
    return copies.join(classes, "first", "left").select("doc_id", F.coalesce("class_id", "first").alias("class_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class, the row with the smallest doc_id stays.

    A doc_id may be NULL, which counts as the largest, or come several times; each row is judged by its own text.
    """
    rows = numbered(docs, "rows")
    classes = near_duplicate_classes(rows.select(F.col("__row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "__row")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "__row")
    kept = classes.join(rows.select("__row", "doc_id"), "__row").groupBy("class_id").agg(F.min(order)["__row"].alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def near_duplicates_query(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables, "documents"))
