"""Dated versions of a table, each kept whole, and what changed between them."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored_versions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and path of every complete version in ``folder``, by name."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    paths = sorted((f.getPath().getParent() for f in found), key=str, reverse=True)
    return dict(sorted((p.getParent().getName(), p.toString()) for p in paths))


def store_version(rows: DataFrame, folder: str, version: str) -> None:
    """Keep ``rows`` as ``version``; a version that is there already stays as it is.

    Each attempt writes a folder of its own, which counts once it is complete.
    So a stopped run leaves nothing half stored and is simply repeated.
    """
    if not re.fullmatch(r"[\w-][\w.-]*", version, re.ASCII) or version.startswith("_"):
        raise ValueError(f"a version is named with letters, digits, '.', '_' and '-', not {version!r}")
    if version not in stored_versions(rows.sparkSession, folder):
        rows.write.parquet(f"{folder}/{version}/{uuid.uuid4().hex}")


def read_version(spark: SparkSession, folder: str, version: str) -> DataFrame:
    """The rows of ``version`` as they were stored."""
    return spark.read.parquet(stored_versions(spark, folder)[version])


def version_changes(spark: SparkSession, folder: str, key: str, rows: str = "rows") -> DataFrame:
    """Per version, in order of name: its rows, and how many the version before it lacks, has otherwise or alike.

    ``key`` tells the rows of a version apart; ``rows`` names the column with their number. Missing values
    equal each other. All versions are read in one scan and each meets its neighbour in one join.
    """
    stored = stored_versions(spark, folder)
    counts = ["added", "removed", "changed", "unchanged"]
    names = spark.createDataFrame(list(enumerate(stored)), "place int, version string")
    if not stored:
        return names.select("version", *[F.lit(0).cast("bigint").alias(c) for c in (rows, *counts)])
    table = spark.read.option("mergeSchema", True).parquet(*stored.values())
    version = F.element_at(F.split("_metadata.file_path", "/"), -3)
    places = F.create_map(*[F.lit(x) for place, name in enumerate(stored) for x in (name, place)])
    placed = table.select(F.col(key).alias("key"), places[version].alias("place"), F.struct(*table.columns).alias("now"))
    before = placed.select("key", (F.col("place") + 1).alias("place"), F.col("now").alias("before")).where(F.col("place") < len(stored))
    now, old = F.col("now"), F.col("before")
    found = placed.join(before, ["key", "place"], "full").groupBy("place").agg(
        F.count("now").alias(rows), F.count_if(old.isNull()).alias("added"), F.count_if(now.isNull()).alias("removed"),
        F.count_if(now.isNotNull() & old.isNotNull() & ~now.eqNullSafe(old)).alias("changed"), F.count_if(now.eqNullSafe(old)).alias("unchanged"))
    return names.join(found, "place", "left").select("version", *[F.coalesce(c, F.lit(0)).alias(c) for c in (rows, *counts)])
