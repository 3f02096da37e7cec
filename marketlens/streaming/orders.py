"""Incremental order ingestion and running daily counts.

``ingest_orders`` reads order extract files as they arrive, cleans each
micro-batch with the batch cleaner's row logic and keeps one row per
``order_id`` across batches with streaming deduplication (the keys seen so
far live in the state store; no watermark, so late rows are never dropped).
It appends to a Parquet table whose commit log, together with the
checkpoint, makes a restart resume after the last committed batch without
duplicating or losing rows.

``daily_order_counts`` reads that cleaned table as a stream of its own
(a second, independent query) and maintains per-purchase-date counts; each
batch replaces the small result table, which is idempotent on replay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.cleaning import order_features
from marketlens.sources.schemas import ORDERS

CLEAN_ORDER_SCHEMA = (
    "order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
    "order_estimated_delivery_date timestamp_ntz, delivery_time_days bigint, "
    "is_delivered_clean int, order_stage string, is_completed_order int, is_late_delivery int"
)


#: Files that a batch takes at most, so that a long history is loaded in many batches.
FILES_PER_BATCH = 1000


def order_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """A stream of raw order rows from Parquet files arriving in ``source_dir``."""
    return spark.readStream.schema(ORDERS).option("pathGlobFilter", file_glob).option(
        "maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)


def cleaned_unique_orders(raw: DataFrame) -> DataFrame:
    """Clean streamed order rows and keep the first row of each ``order_id`` across batches."""
    return order_features(raw).where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])


def ingest_orders(
    raw: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start the ingestion query writing the cleaned, unique orders to ``table_path``."""
    writer = (
        cleaned_unique_orders(raw).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_path)


def daily_counts(clean_orders: DataFrame) -> DataFrame:
    """Orders, delivered and late orders per purchase date (streaming or batch input)."""
    ts = F.col("order_purchase_timestamp")
    return (
        clean_orders.where(ts.isNotNull())
        .groupBy(F.to_date(ts).alias("purchase_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("is_delivered_clean") == 1).alias("delivered_orders"),
            F.count_if(F.col("is_late_delivery") == 1).alias("late_orders"),
        )
    )


def maintain_daily_counts(
    spark: SparkSession, clean_table_path: str, result_path: str, checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query that keeps ``result_path`` equal to the daily counts of the cleaned table."""
    stream = spark.readStream.schema(CLEAN_ORDER_SCHEMA).parquet(clean_table_path)

    def replace_result(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (
        daily_counts(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(replace_result)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_paths(root: str) -> dict[str, str]:
    """Table and checkpoint folders of both queries under one root."""
    return {
        "orders": os.path.join(root, "clean_orders"),
        "orders_checkpoint": os.path.join(root, "_checkpoints", "clean_orders"),
        "daily": os.path.join(root, "daily_orders"),
        "daily_checkpoint": os.path.join(root, "_checkpoints", "daily_orders"),
    }


def run_order_streams(
    spark: SparkSession, source_dir: str, root: str, file_glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH
) -> dict[str, str]:
    """Run both queries until the files present have been processed; return their paths.

    Calling it again with the same ``root`` resumes from the checkpoints and
    only processes files that arrived since.
    """
    paths = stream_paths(root)
    ingest_orders(
        order_stream(spark, source_dir, file_glob, files_per_batch), paths["orders"], paths["orders_checkpoint"]
    ).awaitTermination()
    maintain_daily_counts(
        spark, paths["orders"], paths["daily"], paths["daily_checkpoint"]
    ).awaitTermination()
    return paths


def _stream_sql() -> tuple[str, str]:
    from marketlens.operators.cleaning import CLEAN_ORDERS_SQL

    daily = f"""
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS orders,
       count(*) FILTER (WHERE is_delivered_clean = 1) AS delivered_orders,
       count(*) FILTER (WHERE is_late_delivery = 1) AS late_orders
FROM ({CLEAN_ORDERS_SQL}) WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""
    return CLEAN_ORDERS_SQL, daily


# Reference SQL (DuckDB): once the whole order extract has arrived, the
# ingested table equals the batch-cleaned orders and the counts follow from it.
ORDER_STREAM_INGEST_SQL, STREAMING_DAILY_ORDERS_SQL = _stream_sql()
