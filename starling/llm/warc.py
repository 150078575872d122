"""Write web pages as WARC records in Zstandard archives with an embedded dictionary.

Every archive starts with a skippable frame that holds a dictionary built from its
first records, and every record is a frame of its own, compressed with it, so a
record can be read alone.  Pages with the same payload are stored once: the others
are revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.storage import open_file, stored
from starling.session import new_workdir, read_table

#: The skippable frame that readers of compressed WARC files look for.
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
DICTIONARY_BYTES = 64_000
#: Uncompressed bytes of records that a dictionary is built from.
SAMPLE_BYTES = 4_000_000
#: An archive is closed after so many bytes of payload.
ARCHIVE_BYTES = 1_000_000_000
#: Payloads of fewer bytes are stored again each time.
LEAST_BYTES = 0
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """What an archive says of a page; ``refers_to`` is set for revisits."""

    page_id: int
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """The bytes of a response record, or of a revisit record without its payload."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date, "WARC-Target-URI": " ".join((url or "urn:unknown").split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archive(records: Iterator[bytes], out: BinaryIO) -> int:
    """Write records up to ``ARCHIVE_BYTES`` and return how many; the rest stay in the iterator."""
    import zstandard as zstd

    sample, held = [], 0
    for record in records:
        sample.append(record)
        held += len(record)
        if held >= SAMPLE_BYTES:
            break
    try:
        dictionary = zstd.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstd.ZstdError:  # too few records to train on: their text itself serves
        dictionary = b"".join(r[:DICTIONARY_BYTES // 8] for r in sample[:8])
    out.write(DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary)
    packer = zstd.ZstdCompressor(level=3, dict_data=zstd.ZstdCompressionDict(dictionary))
    written = size = 0
    for record in itertools.chain(sample, records):
        out.write(packer.compress(record))
        written, size = written + 1, size + len(record)
        if size >= ARCHIVE_BYTES and written >= len(sample):
            break
    return written


def read_archive(source: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order, one at a time."""
    import zstandard as zstd

    if source.read(4) != DICTIONARY_FRAME:
        raise ValueError("no dictionary frame at the start of the archive")
    dictionary = zstd.ZstdCompressionDict(source.read(int.from_bytes(source.read(4), "little")))
    frames = zstd.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
    text = io.BufferedReader(frames, 1 << 20)

    def fields() -> dict[str, str]:
        lines = iter(lambda: text.readline().rstrip(b"\r\n").decode(), "")
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}

    while text.readline():
        head = fields()
        page_id = int(head["warc-record-id"].strip("<>").rpartition(":")[2])
        before = int(head["content-length"])
        status = text.readline()
        lines = list(iter(lambda: text.readline(), b"\r\n"))
        size = next(int(line.partition(b":")[2]) for line in lines if line.lower().startswith(b"content-length:"))
        payload = text.read(before - len(status) - sum(map(len, lines)) - 2)
        text.read(4)
        if head["warc-type"] == "revisit":
            refers_to = int(head["warc-refers-to"].strip("<>").rpartition(":")[2])
            yield Record(page_id, size, head["warc-payload-digest"].removeprefix("sha1:"), "revisit", refers_to)
        else:
            yield Record(page_id, len(payload), digest(payload), "response", None)


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Add ``refers_to``: for a page whose payload a page with a larger page_id has too, the largest such page_id."""
    payload = F.coalesce("html", F.lit(""))
    narrow = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    narrow = narrow.where(F.col("bytes") >= least_bytes)
    kept = narrow.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = narrow.join(kept, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.select("page_id", "url", "html").join(revisits, "page_id", "left")


def write_warcs(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``; return a row per archive (file, records).

    A NULL html is an empty payload.  The returned table lists only archives of tasks
    that finished.  ``date`` is the records' WARC date.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (zip(*(c.to_pylist() for c in b.select(["page_id", "url", "html", "refers_to"]).columns), strict=True) for b in batches)
        records = (warc_record(*row, date) for row in itertools.chain.from_iterable(rows))
        files, counts = [], []
        for first in records:
            files.append(f"{folder}/{uuid.uuid4().hex}.warc.zst")
            with open_file(files[-1], "wb") as out:
                counts.append(write_archive(itertools.chain([first], records), out))
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string()), pa.array(counts, pa.int64())], ["file", "records"])

    return stored(with_revisits(pages).mapInArrow(write, "file string, records long"), "archives")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
    for name in itertools.chain.from_iterable(b.column("file").to_pylist() for b in batches):
        with open_file(name) as source:
            for some in itertools.batched(read_archive(source), 5000):
                columns = [pa.array(c, k) for c, k in zip(zip(*some, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, list(Record._fields))


def read_warcs(archives: DataFrame) -> DataFrame:
    """Read archives (file) back: one row per record."""
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = archives.select("file").repartition(tasks, "file")
    return spread.mapInArrow(_read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def web_archive_query(spark: SparkSession, tables: str) -> DataFrame:
    """What the archives of all pages say of each page."""
    pages = read_table(spark, tables, "pages")
    return read_warcs(write_warcs(pages, new_workdir(spark, "warc"), "2024-01-01T00:00:00Z"))
