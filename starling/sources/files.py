"""CSV and Parquet sources and sinks.

Delivered CSV files have a header row, UTF-8 text, comma separators and
quoted fields that may hold commas, doubled quotes and line breaks.  Large files are
split over tasks.  Where quoted values hold line breaks, a first pass finds out which
splits start inside such a value.  The record separator (``\\n`` or ``\\r\\n``)
is detected from the file's first line and set explicitly, which keeps line
breaks inside quoted values byte for byte.  An unquoted empty field is NULL
and a quoted empty field is the empty string.

Parquet writes replace their target; partitioned writes replace only the
partitions present in the new data (dynamic partition overwrite).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marks NULL inside the CSV reader; a NUL character never occurs in text.
_NULL_MARK = "\u0000"
#: Bytes of a file with line breaks in values that one task reads.
SPLIT_BYTES = 128 << 20
# Whole fields, then one whose opening quote is not closed.
_OPEN = re.compile(r'(?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+)?,)*+"(?:[^"]|"")*+')


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, for listings."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return fs.exists(p)


def record_separator(spark: SparkSession, path: str) -> str:
    """``\\r\\n`` when the file's first line ends with a carriage return, else ``\\n``."""
    first = spark.read.option("lineSep", "\n").text(path).limit(1).collect()
    return "\r\n" if first and first[0][0].endswith("\r") else "\n"


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether a record may go on after the end of its line: some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.option("lineSep", "\n").text(path).where(quotes % 2 == 1).isEmpty()


def _ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a quoted value goes on after the line; ``quoted`` says whether one goes on at its start."""
    return _OPEN.fullmatch(f'"{line}' if quoted else line) is not None if '"' in line else quoted


def _first_record(lines: Iterable[str], quoted: bool) -> tuple[list[str], bool]:
    """The lines up to the first end of a record, and whether there was one."""
    record = []
    for line in lines:
        record.append(line)
        quoted = _ends_quoted(line, quoted)
        if not quoted:
            return record, True
    return record, False


def csv_records(lines: RDD, separator: str) -> RDD:
    """The records of a CSV file whose lines are given: lines that a quoted value spans are joined.

    Only whether a split starts inside a value, and the rest of that one record, pass through the driver.
    """
    def ends(split: Iterator[str]) -> Iterator[tuple[bool, bool]]:
        plain, quoted = False, True
        for line in split:
            if '"' in line:
                same = plain == quoted
                plain = _ends_quoted(line, plain)
                quoted = plain if same else _ends_quoted(line, quoted)
        yield plain, quoted

    starts = [False]
    for state in lines.mapPartitions(ends).collect():
        starts.append(state[starts[-1]])

    def rest(n: int, split: Iterator[str]) -> Iterator[tuple[int, tuple[list[str], bool]]]:
        if starts[n]:
            yield n, _first_record(split, True)

    rests = dict(lines.mapPartitionsWithIndex(rest).collect())

    def records(n: int, split: Iterator[str]) -> Iterator[str]:
        if starts[n] and not _first_record(split, True)[1]:
            return
        while True:
            record, ended = _first_record(split, False)
            if not record:
                return
            while not ended and n + 1 in rests:
                n += 1
                more, ended = rests[n]
                record += more
            yield separator.join(record)

    return lines.mapPartitionsWithIndex(records)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one delivered CSV file; every column is text unless ``schema`` says otherwise."""
    multi_line, separator = spans_lines(spark, path), record_separator(spark, path)
    options = dict(multiLine=multi_line, encoding="UTF-8", quote='"', escape='"', lineSep=separator, nullValue=_NULL_MARK,
                   mode="FAILFAST")
    reader = spark.read.options(header="true", **options)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    whole = reader.csv(path)
    file, fs = hadoop_path(spark, path)
    if not multi_line or fs.getFileStatus(file).getLen() <= SPLIT_BYTES:
        return whole
    whole.head(1)  # compares the header with the schema
    split = "mapreduce.input.fileinputformat.split."
    lines = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
        conf={"textinputformat.record.delimiter": separator, f"{split}minsize": str(SPLIT_BYTES), f"{split}maxsize": str(SPLIT_BYTES)},
    ).values()
    records = csv_records(lines, separator).mapPartitionsWithIndex(lambda n, rows: islice(rows, int(n == 0), None))
    return spark.read.options(header="false", **options).schema(whole.schema).csv(records)


def list_csv_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> list[str]:
    """Files directly inside ``folder`` whose name matches ``pattern`` (case-sensitive).

    Only the listing (one path per file) reaches the driver.
    """
    p, fs = hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    out = []
    for status in fs.listStatus(p):
        if status.isFile() and glob.accept(status.getPath()):
            out.append(status.getPath().toString())
    return sorted(out)


def file_stem(path: str, suffix: str = ".csv") -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name[: -len(suffix)] if name.endswith(suffix) else name


def write_parquet(df: DataFrame, path: str) -> None:
    """Unpartitioned Parquet write that replaces whatever ``path`` held."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: Iterable[str]) -> None:
    """Partitioned write that replaces only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def count_observed(df: DataFrame, name: str):
    """Attach a row-count observation; the count is filled by the next action."""
    from pyspark.sql import Observation

    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
