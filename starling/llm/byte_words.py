"""Word statistics over Arrow text batches, vectorized on the UTF-8 bytes.

The functions work on one Arrow string array at a time and never loop over
words in Python.  Words are runs of bytes that are not separators; a word is
known by a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy pass takes; a longer text makes a pass of its own.
PASS_BYTES = 2_000_000

_MIX1, _MIX2, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The 64-bit finalizer of the SplitMix generator: a fixed pseudorandom bijection."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


#: One random value for each of 64 positions and 256 byte values.
_BYTE_VALUES = mix(np.arange(64 * 256, dtype=np.uint64))

#: White space as in the pattern [\x20\x09-\x0D].
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII that is neither a letter nor a digit.
NON_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def passes(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Split an array into runs of about ``PASS_BYTES``, with the row each run starts at."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + PASS_BYTES, "right")))
        yield start, texts.slice(start, end - start)
        start = end


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes, each text followed by a line feed, and the text each byte run ends at.

    Returns the bytes and the end offset of every text (its line feed excluded);
    NULL counts as an empty text.
    """
    kind = pa.large_string()
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(kind), ""), pa.scalar("", kind), pa.scalar("\n", kind))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
    data = ended.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return raw, offsets[1:] - offsets[0] - 1


def words_of(raw: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word in ``raw``, which ends with a separator."""
    inside = ~separator[raw]
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64)
    lengths = ends - starts
    where = np.flatnonzero(inside)
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    inner = np.arange(len(where)) - np.repeat(firsts, lengths)
    values = _BYTE_VALUES[((inner & 63) << 8) | raw[where]] * (inner.astype(np.uint64) | np.uint64(1))
    return starts, ends, mix(np.add.reduceat(values, firsts) + lengths.astype(np.uint64))


def shingles(hashes: np.ndarray, doc: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every run of ``width`` words; a shorter text gives one shingle of all its words.

    ``doc`` is the ascending document number of each word.
    """
    if not len(hashes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    counts = np.bincount(doc)
    padded, firsts = counts.copy(), np.concatenate(([0], np.cumsum(counts)[:-1]))
    padded[(counts > 0) & (counts < width)] = width
    if padded.sum() != len(hashes):
        target = np.concatenate(([0], np.cumsum(padded)[:-1]))
        spread = np.zeros(padded.sum(), np.uint64)
        spread[np.arange(len(hashes)) - firsts[doc] + target[doc]] = hashes
        hashes, doc = spread, np.repeat(np.arange(len(padded)), padded)
    if len(hashes) < width:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    n = len(hashes) - width + 1
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = mix(total) + hashes[i:i + n]
    whole = doc[:n] == doc[width - 1:]
    return mix(total)[whole], doc[:n][whole]
