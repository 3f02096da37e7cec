import os
import tempfile

import pytest
from pyspark.sql import functions as F
from marketlens.operators.profiling import table_summary
from marketlens.plans import catalog, jobs, runs
from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.tables import MissingColumnsError


def _copy_raw(spark, src, dst, drop=None):
    for name, (stem, _, _) in RAW_TABLES.items():
        df = spark.read.parquet(os.path.join(src, f"{stem}.parquet"))
        if drop and name == drop[0]:
            df = df.drop(*drop[1])
        df.write.parquet(os.path.join(dst, f"{stem}.parquet"))


def test_etl_run_checks_every_table_before_writing(spark, data_root):
    raw = tempfile.mkdtemp(prefix="run-")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    _copy_raw(spark, os.path.join(data_root, "sf0.001"), raw, drop=("payments", ["payment_type", "payment_value"]))
    with pytest.raises(MissingColumnsError) as err:
        runs.etl_run(spark, raw, out)
    assert "payments" in str(err.value)
    assert "payment_type" in str(err.value) and "payment_value" in str(err.value)
    assert not os.path.exists(out)


def test_etl_run_writes_ten_tables_and_sorted_master(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    manifest = {r.table_name: r for r in runs.etl_run(spark, os.path.join(data_root, "sf0.001"), out).collect()}
    assert set(manifest) == {"orders", "items", "products", "customers", "payments", "reviews",
                             "translation", "sellers", "geolocation", "master"}
    assert manifest["master"].column_count == 61
    master = spark.read.parquet(os.path.join(out, "master"))
    assert master.count() == manifest["master"].row_count
    rows = master.select("order_purchase_timestamp", "order_id").withColumn("at", F.monotonically_increasing_id())
    found = [tuple(r)[:2] for r in rows.orderBy("at").collect()]
    assert found == sorted(found, key=lambda r: (r[0] is None, r[0], r[1]))


def test_a_second_etl_run_replaces_what_a_stopped_one_left(spark, data_root, tmp_path):
    raw, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "out")
    spark.range(5).write.parquet(os.path.join(out, "orders"))  # left by a run that stopped midway
    first = sorted(map(tuple, runs.etl_run(spark, raw, out).collect()))
    assert sorted(map(tuple, runs.etl_run(spark, raw, out).collect())) == first
    written = {name: spark.read.parquet(os.path.join(out, name)) for name in sorted(os.listdir(out))}
    assert sorted(map(tuple, table_summary(written).collect())) == first


def test_analysis_runs_write_what_their_operators_return(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    master = catalog.item_master_table(spark, data)
    for run, some in ((runs.eda_run, {"state_report": jobs.state_report, "null_profile": jobs.null_profile}),
                      (runs.stats_run, {"strong_pairs": jobs.strong_pairs, "regression_metrics": jobs.regression_metrics})):
        manifest = {r.result_name: r for r in run(spark, master, str(tmp_path / run.__name__)).collect()}
        assert len(manifest) >= 15
        for name, job in some.items():
            rows = spark.read.parquet(manifest[name].path).collect()
            assert len(rows) == manifest[name].row_count and sorted(map(str, rows)) == sorted(map(str, job(spark, data).collect()))
