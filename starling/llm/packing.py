"""Pack documents into few sequences of at most 2048 tokens by linear grouping.

Only the table of piece lengths, at most 2048 counts, reaches the driver.  There
the large lengths are put into groups of equal cardinality and rounded up to the
largest of their group.  A linear programme finds how many sequences of which
configuration hold these few sizes best, the actual lengths take their places, and the
small ones and what is left over then go where they fit best.  The plan is a
list of runs of equal bins, so its size depends on the number of lengths and not on
the number of documents.  Tasks rank the pieces within their length and look their
places up in the plan.
"""

from __future__ import annotations

import bisect
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.storage import stored
from starling.llm.tokens import default_tokenizer, encode_documents
from starling.operators.sequence import running_sum_in_group
from starling.session import read_table

CAPACITY = 2048
#: Lengths up to this are small: they fill what the configurations leave.
SMALL = 256
GROUPS = 64
#: The configurations may need so much more than the fewest sequences, as a share.
NEARLY = 5e-4

#: A run of equal bins: how many, and the (length, first rank) of each piece in them.
Run = tuple[int, list[tuple[int, int]]]


def round_up(counts: dict[int, int], groups: int) -> list[tuple[int, list[list[int]]]]:
    """Groups of equal cardinality, largest first: (rounded size, [[length, first rank, count], ...]).

    Groups that round to the same size are one.
    """
    share, found, room = -(-sum(counts.values()) // groups), [], 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            if not room:
                room = share
                if not found or found[-1][0] != length:
                    found.append((length, []))
            taken = min(room, counts[length] - rank)
            found[-1][1].append([length, rank, taken])
            rank, room = rank + taken, room - taken
    return found


def most_valuable(sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many pieces of each size give one sequence its greatest value."""
    best, picks = np.zeros(CAPACITY + 1), []
    for _ in range(CAPACITY // int(sizes.min())):
        more, pick = best.copy(), np.full(CAPACITY + 1, -1)
        for i, size in enumerate(sizes.tolist()):
            value = best[:-size] + values[i]
            better = value > more[size:] + 1e-12
            more[size:][better] = value[better]
            pick[size:][better] = i
        best = more
        picks.append(pick)
    chosen, room = np.zeros(len(sizes)), int(best.argmax())
    for pick in reversed(picks):
        if pick[room] >= 0:
            chosen[pick[room]] += 1
            room -= int(sizes[pick[room]])
    return chosen


def optimal_configurations(sizes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (columns: pieces of each size) and how many sequences of each hold all pieces in the fewest.

    Solves the linear programme by generating columns: starting from sequences of one
    size, the configuration that is worth most at the current prices of the sizes enters,
    until none is worth more than a sequence and a little, ``NEARLY``.
    """
    per_sequence = CAPACITY // sizes
    columns, uses = np.diag(per_sequence).astype(float), counts / per_sequence
    for _ in range(50 * len(sizes)):
        prices = np.linalg.solve(columns.T, np.ones(len(sizes)))
        entering = most_valuable(sizes, prices)
        if entering @ prices <= 1 + NEARLY:
            break
        change = np.linalg.solve(columns, entering)
        ratios = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        leaving = int(ratios.argmin())
        uses = np.maximum(uses - ratios[leaving] * change, 0)
        uses[leaving], columns[:, leaving] = ratios[leaving], entering
    return columns.round().astype(int), uses


def configured(groups: list[tuple[int, list[list[int]]]]) -> Iterator[Run]:
    """Sequences by the optimal configurations of the groups' sizes, with actual lengths in the places.

    A configuration is used a whole number of times; the pieces that are left over stay in ``groups``.
    """
    if not groups:
        return
    sizes = np.array([size for size, _ in groups])
    columns, uses = optimal_configurations(sizes, np.array([sum(c for _, _, c in members) for _, members in groups]))
    for configuration, times in zip(columns.T.tolist(), np.floor(uses + 1e-6).astype(int).tolist(), strict=True):
        chosen = [(members, n) for (_, members), n in zip(groups, configuration, strict=True) if n]
        # Rounding can ask for a piece more than there is.
        times = min([times, *(sum(c for _, _, c in members) // n for members, n in chosen)])
        while times:
            # As many sequences as get the same actual lengths: each group gives its pieces in order.
            run = min([times, *(max(1, members[0][2] // n) for members, n in chosen)])
            pieces = []
            for members, n in chosen:
                for _ in range(n):
                    length, rank, count = members[0]
                    taken = min(run, count)
                    pieces.append((length, rank))
                    members[0][1:] = [rank + taken, count - taken]
                    if count == taken:
                        members.pop(0)
            yield run, pieces
            times -= run


def best_fit(runs: list[Run], left: list[tuple[int, int, int]]) -> list[Run]:
    """Add the pieces left, (length, first rank, count), largest first, each to the fullest sequences with room for it."""
    order = itertools.count()
    open_runs = sorted((CAPACITY - sum(s for s, _ in pieces), next(order), n, pieces) for n, pieces in runs)
    for length, rank, left_over in sorted(left, reverse=True):
        while left_over:
            at = bisect.bisect_left(open_runs, (length,))
            if at == len(open_runs):
                per_bin = CAPACITY // length
                bins = max(1, left_over // per_bin)
                each = min(per_bin, left_over)
                pieces = [(length, rank + i * bins) for i in range(each)]
                bisect.insort(open_runs, (CAPACITY - each * length, next(order), bins, pieces))
                rank, left_over = rank + each * bins, left_over - each * bins
                continue
            room, _, n, pieces = open_runs.pop(at)
            used = min(n, left_over)
            bisect.insort(open_runs, (room - length, next(order), used, [*pieces, (length, rank)]))
            if used < n:
                bisect.insort(open_runs, (room, next(order), n - used, [(s, r + used) for s, r in pieces]))
            rank, left_over = rank + used, left_over - used
    return [(n, pieces) for _, _, n, pieces in open_runs]


def packing_plan(counts: dict[int, int]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset) for pieces of the given lengths, in order.

    The piece of a length whose rank is k above the row's first rank goes to the k-th
    sequence after the row's, at that offset.
    """
    large = {s: c for s, c in counts.items() if s > SMALL}
    groups = round_up(large, GROUPS)
    runs = list(configured(groups))
    left = [tuple(member) for _, members in groups for member in members]
    left += [(s, 0, c) for s, c in counts.items() if s <= SMALL]
    plan, sequence = [(0, 0, 0, 0)], 0
    for n, pieces in best_fit(runs, left):
        offset = 0
        for length, rank in pieces:
            plan.append((length, rank, sequence, offset))
            offset += length
        sequence += n
    return np.array(sorted(plan), np.int64)


def token_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return (doc_id, piece, start, length, ids_crc32) for ``docs`` (doc_id, text).

    A document is its token IDs and an end mark.  One of more than 2048 is cut from its
    end into full pieces, so that only the first can be shorter.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_documents((t.as_py() for t in batch.column(1)), tokenizer), strict=True):
                n = len(ids) // 4
                cuts = [0, *range(n % CAPACITY or CAPACITY, n + 1, CAPACITY)] if n > CAPACITY else [0, n]
                for piece, (a, b) in enumerate(itertools.pairwise(cuts)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame) -> DataFrame:
    """Add (sequence_id, offset) to every row of ``pieces``, which has a length of 1 to 2048."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts)
    columns = [*pieces.columns, "rank"]
    keyed = pieces.withColumn("draw", F.xxhash64("doc_id", "piece")).withColumn("one", F.lit(1))
    ranked = running_sum_in_group(keyed, ["length"], ["draw", "doc_id", "piece"], "one", F.shiftright("draw", 56), "rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = np.searchsorted(keys, (length << 48) + rank - 1, "right") - 1
            sequence = plan[row, 2] + rank - 1 - plan[row, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(plan[row, 3])],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(columns).mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack all ``docs`` (doc_id, text): one row per piece with its sequence and its place there.

    A NULL text is an empty one, which still has its end mark; repeated rows are
    packed one by one; other columns are ignored.
    """
    return pack(stored(token_pieces(docs, tokenizer), "pieces"))


def packed_sequences_query(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables, "documents"), default_tokenizer())
