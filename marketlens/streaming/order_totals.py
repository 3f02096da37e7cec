"""A table of orders that is kept current from arriving orders, lines, payments and reviews.

Two queries work one after the other. The first cleans the rows of all four
extracts, drops those that came before, and appends the rest to one narrow
table. The second reads that table and keeps a few sums per order in its
state, so lines that arrive before their order wait there; each batch writes
only the orders it changed, and every so often all orders, so that readers need no
older batches. Checkpoints make both go on where they stopped.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_sum
from marketlens.operators.cleaning import line_features, order_features, payment_features, review_features
from marketlens.sources.schemas import RAW_TABLES
from marketlens.streaming.orders import FILES_PER_BATCH

_ARRIVAL = "order_id string, kind string, digest string, order_stage string, is_late_delivery int, amount double, counted int"
#: Per extract: its row-by-row cleaner, the amount of a row, and what makes it count.
_KINDS = {
    "orders": (order_features, None, None),
    "items": (line_features, "item_total_value", "order_item_id"),
    "payments": (payment_features, "payment_value", "payment_value"),
    "reviews": (review_features, "review_score", "order_id"),
}


def _arrivals(raw: DataFrame, kind: str) -> DataFrame:
    """Rows of one extract in the form that all share; ``digest`` stands for the whole cleaned row."""
    clean, amount, counted = _KINDS[kind]
    rows = clean(raw).where(F.col("order_id").isNotNull())
    own = lambda c, dtype: (F.col(c) if kind == "orders" else F.lit(None)).cast(dtype).alias(c)
    return rows.select(
        "order_id", F.lit(kind).alias("kind"), F.md5(F.to_json(F.struct(*sorted(rows.columns)), {"ignoreNullFields": "false"})).alias("digest"),
        own("order_stage", "string"), own("is_late_delivery", "int"),
        (F.col(amount) if amount else F.lit(None)).cast("double").alias("amount"),
        (F.col(counted).isNotNull() if counted else F.lit(True)).cast("int").alias("counted"))


def order_totals(arrivals: DataFrame) -> DataFrame:
    """Per order its stage, lateness and sums over its lines, payments and reviews; null where it has none.

    ``is_order`` tells whether the order itself has arrived.
    """
    of = lambda kind, value: F.when(F.col("kind") == kind, F.col(value))
    some = lambda kind, value: F.when(F.count_if(F.col("kind") == kind) > 0, value)
    amount: dict[str, Column] = {kind: of(kind, "amount") for kind in _KINDS}
    return arrivals.groupBy("order_id").agg(
        (F.count_if(F.col("kind") == "orders") > 0).alias("is_order"),
        F.max("order_stage").alias("order_stage"), F.max("is_late_delivery").alias("is_late_delivery"),
        some("items", F.sum(of("items", "counted"))).alias("order_item_count"),
        some("items", exact_sum(amount["items"])).alias("order_items_total_value"),
        some("payments", exact_sum(amount["payments"])).alias("total_payment_value"),
        F.avg(amount["reviews"]).alias("avg_review_score"),
        some("reviews", F.sum(of("reviews", "counted"))).alias("review_row_count"))


def _latest(rows: DataFrame) -> DataFrame:
    """Each order as its latest batch left it."""
    latest = F.row_number().over(Window.partitionBy("order_id").orderBy(F.desc("batch")))
    return rows.withColumn("_n", latest).where("_n = 1").drop("_n")


def _versions(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """What the last batch that wrote all orders and those after it have written; ``before`` leaves out that batch and later ones."""
    rows = spark.read.parquet(os.path.join(root, "orders"))
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    whole = rows.where("whole = 1").agg(F.max("batch")).first()[0]
    return rows if whole is None else rows.where(F.col("batch") >= whole)


def load_arrived(
    spark: SparkSession, inbox: Mapping[str, str], root: str, files_per_batch: int = FILES_PER_BATCH, merge_every: int = 20
) -> None:
    """Bring the table under ``root`` up to date with all files that have arrived.

    ``inbox`` names the folder where each of ``orders``, ``items``,
    ``payments`` and ``reviews`` arrives as Parquet files. Files loaded before are
    not read again, and a batch that was interrupted is repeated as a whole. A
    batch takes at most ``files_per_batch`` files of each folder, and one in
    ``merge_every`` writes all orders and not only those that changed.
    """
    table = os.path.join(root, "arrivals")
    arriving = lambda schema: spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    streams = [_arrivals(arriving(RAW_TABLES[kind][1]).parquet(inbox[kind]), kind) for kind in _KINDS]
    new = reduce(DataFrame.unionAll, streams).dropDuplicates(["order_id", "kind", "digest"])
    new.writeStream.option("checkpointLocation", os.path.join(root, "_checkpoints", "arrivals")).trigger(availableNow=True).start(
        table, format="parquet", outputMode="append").awaitTermination()

    def write_changed(changed: DataFrame, batch: int) -> None:
        whole = batch > 0 and batch % merge_every == 0
        if whole:
            earlier = _versions(spark, root, before=batch).drop("whole")
            changed = _latest(earlier.unionByName(changed.withColumn("batch", F.lit(batch)))).drop("batch")
        changed.write.mode("overwrite").parquet(os.path.join(root, "orders", f"whole={int(whole)}", f"batch={batch}"))

    totals = order_totals(arriving(_ARRIVAL).parquet(table))
    totals.writeStream.outputMode("update").option("checkpointLocation", os.path.join(root, "_checkpoints", "orders")).foreachBatch(
        write_changed).trigger(availableNow=True).start().awaitTermination()


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The orders that have arrived, each as its latest batch left it."""
    return _latest(_versions(spark, root)).where("is_order").drop("is_order", "batch", "whole")
