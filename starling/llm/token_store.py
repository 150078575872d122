"""Store a corpus as token IDs in wavelet-matrix files, in ascending order of doc_id.

Documents are ranged by doc_id over tasks.  Each task encodes its texts and writes
files of about ``FILE_TOKENS`` IDs; a document is never cut.  The table of files
lists only what finished tasks wrote, so files of lost attempts are never read.
"""

from __future__ import annotations

import itertools
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.storage import open_file, stored
from starling.llm.tokens import default_tokenizer, encode_documents
from starling.llm.wavelet import WaveletFile, write_matrix
from starling.session import new_workdir, read_table

FILE_TOKENS = 2_000_000


def write_tokens(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder``; return (file, first_doc, tokens, start).

    Every document ends with ID 0; a NULL text is only that.  ``start`` counts the
    IDs in all files before.  Rows that repeat a doc_id are stored one by one.
    """

    def save(ids: list[int], parts: list[bytes]) -> tuple[str, int, int]:
        name = f"{folder}/{uuid.uuid4().hex}.wavelet"
        values = np.frombuffer(b"".join(parts), "<u4")
        with open_file(name, "wb") as out:
            write_matrix(values, {"doc_ids": ids, "tokens": [len(p) // 4 for p in parts]}, out)
        return name, ids[0], len(values)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, ids, parts, held = [], [], [], 0
        rows = ((b.column(0).to_pylist(), encode_documents((t.as_py() for t in b.column(1)), tokenizer)) for b in batches)
        for doc_id, part in itertools.chain.from_iterable(zip(i, p, strict=True) for i, p in rows):
            ids.append(doc_id)
            parts.append(part)
            held += len(part) // 4
            if held >= FILE_TOKENS:
                files.append(save(ids, parts))
                ids, parts, held = [], [], 0
        if ids:
            files.append(save(ids, parts))
        columns = zip(*files, strict=True) if files else ([], [], [])
        kinds = (pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["file", "first_doc", "tokens"])

    ranged = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ranged.mapInArrow(write, "file string, first_doc long, tokens long"), "token_files")
    before = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
            with open_file(name) as source:
                matrix = WaveletFile(source)
                ids = matrix.values()
            ends = np.cumsum(matrix.extra["tokens"])
            starts = ends - matrix.extra["tokens"]
            crcs = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (matrix.extra["doc_ids"], starts + start, matrix.extra["tokens"], crcs)],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_documents(files: DataFrame) -> DataFrame:
    """Read the files back: (doc_id, start, n_tokens, ids_crc32) for every document, one task per few files."""
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.select("file", "start").repartition(tasks, "file")
    return spread.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_store_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place, length and checksum, from the token files of the whole corpus."""
    docs = read_table(spark, tables, "documents")
    return read_documents(write_tokens(docs, new_workdir(spark, "tokens"), default_tokenizer()))
