"""Reading inputs and writing intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.catalog import run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared folder.

    Later reads start from the table, so a lost executor costs a read of its
    part and not the work behind it. The planner knows the table's size, so a
    join broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``.

    Tasks hold a whole row group of a file in memory, and Parquet puts at least 100
    rows into one. With ``large_rows``, for rows of many megabytes, each row is a group.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.options(**{"parquet.block.row.count.limit": 1} if large_rows else {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(documents: DataFrame) -> DataFrame:
    """``(row, doc)``: each whole input row with a number of its own, written so that every later read sees the same one."""
    return written(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents")


def in_order(*more: str) -> Column:
    """What rows with ``doc_id`` and ``row`` are compared by: the id, rows without one last, then the row number and ``more``."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", *more)
