"""Session-level helpers: the shared work folder and table loading.

Intermediate tables, streaming checkpoints and published layers must live on
storage every executor can reach.  The cluster names that place in
``spark.checkpoint.dir``; the helpers here read it from the session.  Only a
local-mode session without the setting gets a fresh temporary folder, which in
local mode is shared by construction.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    In local mode an unset setting is filled with a new temporary folder; on a
    cluster an unset setting is an error, because a machine-local folder is not
    visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage"
            )
        root = tempfile.mkdtemp(prefix="starling-")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workdir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/starling/{purpose}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``.

    Both ``<root>/<name>.parquet`` (a delivered file or folder) and
    ``<root>/<name>`` (a table this library wrote) are accepted.
    """
    root = root.rstrip("/")
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        path = jvm.org.apache.hadoop.fs.Path(candidate)
        if path.getFileSystem(hconf).exists(path):
            return spark.read.parquet(candidate)
    raise FileNotFoundError(f"no table {name!r} under {root}")


class Tables:
    """Lazy access to the tables stored under one folder, by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
