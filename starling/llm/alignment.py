"""Align the tokens of two tokenizers over the same texts.

A is a byte-level ``tokenizers`` file, B a ``sentencepiece`` model.  Both cut a text
into tokens that cover its bytes.  The incidence matrix of a tokenizer has a row for
every token and a column for every byte; the product A times B transposed holds the
bytes that two tokens share, so its entries are the overlap links.  Where tokens of
both end at the same byte, a group ends; the product of the token-by-group matrices
links all tokens of a group.

Neither tokenizer merges across a single space between two other signs, so texts are
cut there.  The pieces recur, and each worker aligns a piece once.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.groups import join_groups
from starling.llm.storage import numbered, stored
from starling.llm.tokens import Recent
from starling.session import read_table

#: A worker keeps the pieces of the last so many characters of new ones, and as many from before.
KEPT_CHARS = 5_000_000
#: Pairs of ids in over this share of all (document, pair) rows are large groups.
LARGE = 1 / 20_000

_CUT = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACE = re.compile(r"\s\s|^\s|\s$|[^\S ]")


@dataclass(frozen=True)
class Matrix:
    """A sparse matrix by rows: entries ``starts[i]`` to ``starts[i + 1]`` of ``columns`` and ``values`` are row i."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Matrix:
        """The same entries by columns."""
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width))))
        return Matrix(starts, self.rows()[order], self.values[order], len(self.starts) - 1)

    def times(self, other: Matrix) -> Matrix:
        """The product, row by row: each entry (i, k) adds row k of ``other``, scaled, to row i."""
        lengths = np.diff(other.starts)[self.columns]
        firsts = np.cumsum(lengths) - lengths
        taken = np.arange(lengths.sum()) - np.repeat(firsts - other.starts[self.columns], lengths)
        keys = np.repeat(self.rows(), lengths) * other.width + other.columns[taken]
        values = np.repeat(self.values, lengths) * other.values[taken]
        order = np.argsort(keys, kind="stable")
        keys, first = np.unique(keys[order], return_index=True)
        sums = np.add.reduceat(values[order], first) if len(first) else values
        starts = np.searchsorted(keys, np.arange(len(self.starts)) * other.width)
        return Matrix(starts, keys % other.width, sums, other.width)


def incidence(rows: np.ndarray, columns: np.ndarray, height: int, width: int) -> Matrix:
    """A matrix of ones at the given places; rows ascend."""
    return Matrix(np.searchsorted(rows, np.arange(height + 1)), columns, np.ones(len(rows), np.int64), width)


def overlaps(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Matrix:
    """How many bytes each token of A shares with each token of B; the lengths cover the same bytes."""
    size = int(lengths_a.sum())
    by_bytes = [incidence(np.repeat(np.arange(len(n)), n), np.arange(size), len(n), size) for n in (lengths_a, lengths_b)]
    return by_bytes[0].times(by_bytes[1].transposed())


def token_groups(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The group of every token of A and of B, and how many groups there are."""
    ends = [np.cumsum(n) for n in (lengths_a, lengths_b)]
    common = np.intersect1d(*ends)
    return np.searchsorted(common, ends[0]), np.searchsorted(common, ends[1]), len(common)


def group_links(groups_a: np.ndarray, groups_b: np.ndarray, n_groups: int) -> Matrix:
    """A one for each token of A and token of B in the same group."""
    by_group = [incidence(np.arange(len(g)), g, len(g), n_groups) for g in (groups_a, groups_b)]
    return by_group[0].times(by_group[1].transposed())


def _byte_signs() -> dict[str, int]:
    """The signs by which byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True, slots=True, eq=False)
class Piece:
    """An aligned stretch of text: its groups as text, each with its end mark, links as pairs of ids, and counts."""

    groups: str
    links: bytes
    counts: bytes


class Aligner:
    """Aligns texts; keeps the pieces it has met."""

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        signs = _byte_signs()
        self.bytes_a = {i: bytes(signs.get(c, 0) for c in piece) for piece, i in self.a.get_vocab().items()}
        pieces = ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        self.bytes_b = {i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces}
        self.lengths_a, self.lengths_b = (np.array([len(t.get(i, b"")) for i in range(max(t) + 1)]) for t in (self.bytes_a, self.bytes_b))
        self.recent = Recent(KEPT_CHARS)

    def learn(self, texts: list[str]) -> None:
        """Align pieces of text, each with a space before it; a piece whose tokens give other bytes gets None."""
        pairs = []
        batch = self.a.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)
        for text, a, b in zip(texts, batch, self.b.encode(texts, num_threads=1), strict=True):
            whole, a = f" {text}".encode(), a.ids
            if b"".join(map(self.bytes_a.get, a)) == whole == b"".join(map(self.bytes_b.get, b)):
                pairs.append((text, a, b))
            else:
                self.recent.known[text] = None
        if not pairs:
            return
        ids = [np.fromiter(itertools.chain.from_iterable(pair[side] for pair in pairs), np.int64) for side in (1, 2)]
        lengths = [table[some] for table, some in zip((self.lengths_a, self.lengths_b), ids, strict=True)]
        overlap, (group_a, group_b, n_groups) = overlaps(*lengths), token_groups(*lengths)
        shared = group_links(group_a, group_b, n_groups)
        links = (ids[0][overlap.rows()] << 32) | ids[1][overlap.columns]
        # Tokens in the order of the text: those of A, then those of B, group by group.
        side = np.concatenate((2 * group_a, 2 * group_b + 1))
        order = np.argsort(side, kind="stable")
        ends = np.diff(side[order], append=2 * n_groups) != 0
        signs = np.array([",", "|", ";"])[np.where(ends, 1 + (side[order] & 1), 0)]
        tokens = [f"{i}{sign}" for i, sign in zip(np.concatenate(ids)[order].tolist(), signs.tolist(), strict=True)]
        at_a, at_b = (np.cumsum([0, *(len(pair[side]) for pair in pairs)]) for side in (1, 2))
        at_group, at_link, at_shared = np.concatenate((group_a, [n_groups]))[at_a], overlap.starts[at_a], shared.starts[at_a]
        counts = np.column_stack([np.diff(at) for at in (at_a, at_b, at_group, at_link, at_shared)])
        for i, (text, _, _) in enumerate(pairs):
            groups = "".join(tokens[at_a[i] + at_b[i]:at_a[i + 1] + at_b[i + 1]])
            self.recent.known[text] = Piece(groups, links[at_link[i]:at_link[i + 1]].tobytes(), counts[i].tobytes())

    def align(self, texts: list[str | None]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
        """Groups, distinct links, how often each occurs, and the five counts of every text."""
        cut = [[] if not t else _CUT.split(t) if _OTHER_SPACE.search(t) else t.split(" ") for t in texts]
        for some in itertools.batched(self.recent.missing(itertools.chain.from_iterable(cut)), 2000):
            self.learn(list(some))
        nothing = "", np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(5, np.int64)
        for pieces in cut:
            found = [self.recent.known[p] for p in pieces]
            if not found or None in found:
                yield nothing
                continue
            links, times = np.unique(np.frombuffer(b"".join([p.links for p in found]), np.int64), return_counts=True)
            counts = np.frombuffer(b"".join([p.counts for p in found]), np.int64).reshape(-1, 5).sum(axis=0)
            yield "".join([p.groups for p in found])[:-1], links, times, counts


@functools.cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """The worker's aligner for two tokenizer files."""
    return Aligner(path_a, path_b)


def aligned_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Return (doc_id, n_a, n_b, n_groups, n_links, n_shared, groups, links) for every row of ``docs`` (doc_id, text).

    ``groups`` lists the ids of each group, as in ``a1,a2|b1;a3|b2,b3``.  ``links`` has
    each pair of ids whose tokens overlap (``pair``: A's id in the high half) and how
    often it does.  ``n_shared`` counts the pairs of tokens in the same group.  A text is
    read with a space before it.  NULL and empty texts, and those that a tokenizer
    changes, have no tokens.  Rows that repeat a doc_id are aligned one by one; other
    columns are ignored.
    """
    names = ["n_a", "n_b", "n_groups", "n_links", "n_shared"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                groups, links, times, counts = zip(*aligner(path_a, path_b).align(part.column(1).to_pylist()), strict=True)
                offsets = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(links)), pa.array(np.concatenate(times))], ["pair", "times"])
                columns = [part.column(0), *map(pa.array, np.array(counts).T.copy()), pa.array(groups), pa.ListArray.from_arrays(offsets, pairs)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names, "groups", "links"])

    schema = "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", groups string, links array<struct<pair:long,times:long>>"
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def link_strengths(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how common they are: ``n_best`` and ``count_sum``.

    A pair's count is the number of rows that hold it.  ``count_sum`` adds the counts over
    a row's links, repeats included; ``n_best`` is how many of the links have the highest
    count that A's id reaches with any id of B.
    """
    rows = numbered(aligned, "aligned")
    links = rows.select("__row", F.explode("links").alias("link")).select("__row", "link.pair", "link.times")
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("group_rows")), "pair_counts")
    # One row for each id of A's vocabulary.
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("group_rows").alias("highest"))
    judged = counts.join(highest, F.shiftright("pair", 32) == F.col("a"))
    judged = stored(judged.select("pair", "group_rows", (F.col("group_rows") == F.col("highest")).alias("best")), "pairs")
    sums = join_groups(links, judged, ["pair"], LARGE).groupBy("__row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("group_rows")).alias("count_sum"),
    )
    found = rows.drop("links").join(sums, "__row", "left").drop("__row")
    return found.fillna(0, ["n_best", "count_sum"])


def alignment_query(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables, "documents")
    aligned = aligned_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return link_strengths(aligned.withColumn("groups", digest)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"), "n_shared",
    )
