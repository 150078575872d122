"""A wavelet matrix in one compressed file: random access, counts and occurrences.

The matrix holds one bit-plane for each bit of the values, highest first; after each
plane the values are stably parted by that bit.  Planes are stored in compressed
blocks of ``BLOCK`` bits, with the number of ones before every block, so a lookup
reads one block of each plane.

Layout: magic, header length (8 bytes), JSON header, then the blocks.
"""

from __future__ import annotations

import json
import zlib
from typing import BinaryIO

import numpy as np

MAGIC = b"WAVELET1"
BLOCK = 1 << 19


def _compressed(block: bytes) -> bytes:
    """Bit-planes repeat little but runs of equal bytes, so only those are looked for."""
    packer = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return packer.compress(block) + packer.flush()


def write_matrix(values: np.ndarray, extra: dict, out: BinaryIO) -> None:
    """Write ``values`` (unsigned, below 2**32) and the JSON-ready ``extra``."""
    planes, body = [], []
    narrow = values.astype(np.uint16) if len(values) and values.max() < 65536 else values
    for bit in range(int(values.max()).bit_length() - 1 if len(values) else -1, -1, -1):
        ones = (narrow & narrow.dtype.type(1 << bit)).astype(bool)
        packed = np.packbits(ones)
        blocks = [_compressed(packed[i:i + BLOCK // 8].tobytes()) for i in range(0, len(packed), BLOCK // 8)]
        counts = [int(np.count_nonzero(ones[i:i + BLOCK])) for i in range(0, len(ones), BLOCK)]
        planes.append({"bit": bit, "sizes": [len(b) for b in blocks], "ones": counts})
        body += blocks
        narrow = np.concatenate((narrow.compress(~ones), narrow.compress(ones)))
    header = json.dumps({"length": len(values), "planes": planes, "extra": extra}).encode()
    out.write(MAGIC + len(header).to_bytes(8, "little") + header)
    for block in body:
        out.write(block)


class WaveletFile:
    """Reads a matrix that ``write_matrix`` wrote; ``source`` must be seekable."""

    def __init__(self, source: BinaryIO):
        self.source = source
        if source.read(8) != MAGIC:
            raise ValueError("not a wavelet matrix file")
        size = int.from_bytes(source.read(8), "little")
        header = json.loads(source.read(size))
        self.length, self.planes, self.extra = header["length"], header["planes"], header["extra"]
        at = 16 + size
        for plane in self.planes:
            plane["offsets"] = np.concatenate(([0], np.cumsum(plane["sizes"]))) + at
            plane["before"] = np.concatenate(([0], np.cumsum(plane["ones"])))
            at = int(plane["offsets"][-1])

    def _block(self, plane: dict, i: int) -> np.ndarray:
        self.source.seek(int(plane["offsets"][i]))
        bits = np.frombuffer(zlib.decompress(self.source.read(plane["sizes"][i])), np.uint8)
        return np.unpackbits(bits, count=min(BLOCK, self.length - i * BLOCK))

    def _ones(self, plane: dict, i: int) -> int:
        """Ones among the first ``i`` bits."""
        block, inner = divmod(i, BLOCK)
        return int(plane["before"][block]) + (int(self._block(plane, block)[:inner].sum()) if inner else 0)

    def _find(self, plane: dict, bit: int, k: int) -> int:
        """Position of the k-th (from 0) bit of that value."""
        before = plane["before"] if bit else np.minimum(np.arange(len(plane["before"])) * BLOCK, self.length) - plane["before"]
        block = int(np.searchsorted(before, k, "right")) - 1
        return block * BLOCK + int(np.flatnonzero(self._block(plane, block) == bit)[k - before[block]])

    def access(self, i: int) -> int:
        """The value at position ``i``."""
        value = 0
        for plane in self.planes:
            ones = self._ones(plane, i)
            if self._block(plane, i // BLOCK)[i % BLOCK]:
                value |= 1 << plane["bit"]
                i = self.length - int(plane["before"][-1]) + ones
            else:
                i -= ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie after the last plane."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for plane in self.planes:
            a, b = self._ones(plane, start), self._ones(plane, end)
            zeros = self.length - int(plane["before"][-1])
            start, end = (zeros + a, zeros + b) if value >> plane["bit"] & 1 else (start - a, end - b)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end`` (anywhere if None)."""
        first, last = self._range(value, self.length if end is None else end)
        return last - first

    def occurrence(self, value: int, k: int) -> int:
        """Position of the k-th occurrence (from 0) of ``value``."""
        first, last = self._range(value, self.length)
        if not 0 <= k < last - first:
            raise IndexError(f"{value} occurs {last - first} times")
        at = first + k
        for plane in reversed(self.planes):
            bit = value >> plane["bit"] & 1
            zeros = self.length - int(plane["before"][-1])
            at = self._find(plane, bit, at - zeros * bit)
        return at

    def values(self) -> np.ndarray:
        """All values in order, from one pass over the planes."""
        found = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for plane in reversed(self.planes):
            ones = np.concatenate([self._block(plane, i) for i in range(len(plane["sizes"]))]).view(bool)
            zeros = self.length - int(plane["before"][-1])
            parted = np.empty_like(found)
            parted[~ones] = found[:zeros]
            parted[ones] = found[zeros:] | found.dtype.type(1 << plane["bit"])
            found = parted
        return found
