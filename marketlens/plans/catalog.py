"""Derived tables of one input folder, built once per Spark session.

The cleaned tables and the wide tables (item master, detail master, BI
table) are each written once as Parquet under the session's checkpoint
folder (``spark.checkpoint.dir``) and read back by every later job. That cuts the
lineage: a lost executor re-reads the written table instead of re-running
the joins, and every report scans only the columns it needs.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from urllib.parse import urlparse
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.cleaning import CLEANERS
from marketlens.operators.masters import bi_table, detail_master, item_master
from marketlens.sources.schemas import MASTER_INPUTS
from marketlens.sources.tables import read_raw_table

_LOCK = threading.RLock()
_BUILT: dict[tuple, DataFrame] = {}
_KEY_LOCKS: dict[tuple, threading.RLock] = {}
_RUN_DIRS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    Only a local session without that setting gets a private temporary
    folder; a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
        root = spark.sparkContext.getCheckpointDir()
    if root.startswith("file:"):
        root = urlparse(root).path
    return root


def _run_dir(spark: SparkSession) -> str:
    app = spark.sparkContext.applicationId
    if app not in _RUN_DIRS:
        _RUN_DIRS[app] = os.path.join(checkpoint_root(spark), f"marketlens-{uuid.uuid4().hex}")
    return _RUN_DIRS[app]


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs under this session's run folder."""
    return os.path.join(_run_dir(spark), f"{name}-{uuid.uuid4().hex}")


def resumable_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder of a job that goes on where an earlier session stopped: the same for the same input path."""
    return os.path.join(checkpoint_root(spark), f"marketlens-{name}-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path, on any file system, is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under this session's run folder and return a scan of it.

    Most bytes are ids of random hexadecimal digits, which Zstandard halves and Snappy does not.
    """
    path = os.path.join(_run_dir(spark), name)
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return spark.read.parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in a fresh folder of its own."""
    return materialize(df.sparkSession, df, f"{name}-{uuid.uuid4().hex}")


def written_model(model):
    """A fitted MLlib model, written and read back, which leaves out its training summary.

    The summary refers to the session. Once any table has been observed in the
    session, it can no longer be sent to tasks, and the model neither.
    """
    path = run_folder(SparkSession.active(), "model")
    model.save(path)
    return type(model).load(path)


def _input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Name, size and modification time of every file of an input folder, on any file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def memo(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """Build a derived frame of ``data_dir`` once per session and state of its files, and reuse it.

    Each frame has its own lock, so different frames can be built at the same
    time from several threads.
    """
    key = (spark.sparkContext.applicationId, data_dir, _input_state(spark, data_dir), name)
    with _LOCK:
        lock = _KEY_LOCKS.setdefault(key, threading.RLock())
    with lock:
        if key not in _BUILT:
            _BUILT[key] = build()
        return _BUILT[key]


def memo_value(spark: SparkSession, data_dir: str, name: str, build):
    """Like :func:`memo` for any value (for example the paths a stream wrote)."""
    return memo(spark, data_dir, name, build)


def clean_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One cleaned table (``orders``, ``items``, ...), written once per session.

    Cleaning takes a global percentile, medians and a repeat-removal shuffle;
    every later reader (both masters, rollups, samples) scans the written
    table instead of repeating that work.
    """
    return memo(
        spark, data_dir, f"clean_{table}",
        lambda: materialize(
            spark, CLEANERS[table](read_raw_table(spark, data_dir, table)),
            f"clean_{table}-{uuid.uuid4().hex}",
        ),
    )


def clean_tables(spark: SparkSession, data_dir: str, tables=MASTER_INPUTS) -> dict[str, DataFrame]:
    """Several cleaned tables; the ones not yet written are written concurrently."""
    tables = list(tables)
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        frames = list(pool.map(lambda t: clean_table(spark, data_dir, t), tables))
    return dict(zip(tables, frames))


def item_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item master of ``data_dir``, written once per session."""
    return memo(
        spark, data_dir, "item_master",
        lambda: materialize(
            spark, item_master(clean_tables(spark, data_dir)), f"item_master-{uuid.uuid4().hex}"
        ),
    )


def detail_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail master of ``data_dir``, written once per session."""
    return memo(
        spark, data_dir, "detail_master",
        lambda: materialize(
            spark, detail_master(clean_tables(spark, data_dir)),
            f"detail_master-{uuid.uuid4().hex}",
        ),
    )


def bi_table_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The BI table of ``data_dir``, written once per session.

    It is stored by purchase time: each file covers a short span, so a date filter reads few of them.
    """
    by_time = lambda master: master.repartitionByRange("order_purchase_timestamp").sortWithinPartitions("order_purchase_timestamp")
    return memo(
        spark, data_dir, "bi_table",
        lambda: materialize(
            spark, bi_table(by_time(item_master_table(spark, data_dir))), f"bi_table-{uuid.uuid4().hex}"
        ),
    )
