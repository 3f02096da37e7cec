import os
import tempfile

from pyspark.sql import functions as F

from marketlens.operators.cleaning import clean_orders
from marketlens.sources.tables import read_raw_table
from marketlens.streaming.orders import daily_counts, run_order_streams


def test_stream_over_several_arrivals_equals_batch_cleaning(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    raw = read_raw_table(spark, data, "orders")
    src = tempfile.mkdtemp(prefix="run-")
    root = tempfile.mkdtemp(prefix="run-")
    # Later arrivals repeat rows of earlier ones, so deduplication must hold across batches.
    first, second = raw.randomSplit([0.6, 0.4], seed=5)
    for part in (first, second, first.limit(20)):
        part.write.mode("append").parquet(src)
        paths = run_order_streams(spark, src, root, files_per_batch=2)
    expected = clean_orders(raw)
    got = spark.read.parquet(paths["orders"])
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    daily = spark.read.parquet(paths["daily"])
    assert daily.exceptAll(daily_counts(expected)).count() == 0
    assert daily.agg(F.sum("orders")).first()[0] == expected.count()
