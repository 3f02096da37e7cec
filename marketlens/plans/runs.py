"""Whole runs: cleaning (ETL), exploratory analysis and statistics.

Each run writes its tables under an output folder, overwriting what a
previous (possibly interrupted) run left, and returns a manifest DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import cities, models, profiling, reports, stats
from marketlens.operators.cleaning import CLEANERS
from marketlens.operators.findings import findings_summary
from marketlens.operators.masters import ITEM_MASTER_COLUMNS, bi_table, item_master, sort_master
from marketlens.plans.catalog import written
from marketlens.sources.csv import read_csv_table, write_csv, written_fields
from marketlens.sources.tables import read_raw_tables

TABLE_NAMES = (
    "orders", "items", "products", "customers", "payments", "reviews", "translation", "sellers",
    "geolocation",
)


def _publish(df: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write a table, counting its rows and null cells on the way; the written table and both counts."""
    seen = Observation()
    nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    df.observe(seen, F.count(F.lit(1)).alias("row_count"), nulls.alias("null_cells")).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get


def etl_run(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Read, validate and clean the nine extracts, build the item master, write all ten tables.

    Every table is checked for its required columns before anything is
    written. The master is written sorted by purchase time, then order id,
    nulls last. Returns rows, columns and null cells of each written table,
    counted while they were written.
    """
    raw = read_raw_tables(spark, raw_dir, TABLE_NAMES)
    clean = {name: CLEANERS[name](df) for name, df in raw.items()}
    published = {name: _publish(df, os.path.join(out_dir, name)) for name, df in clean.items()}
    master = sort_master(item_master({name: df for name, (df, _) in published.items()}))
    published["master"] = _publish(master, os.path.join(out_dir, "master"))
    rows = [(name, counts["row_count"], len(df.columns), counts["null_cells"]) for name, (df, counts) in published.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int, null_cells bigint")


def csv_etl_run(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """The cleaning run from CSV extracts to CSV outputs; the manifest counts the written files.

    All nine extracts are checked before anything is written. Besides the
    cleaned tables and the sorted item master, the BI table is written with its
    numbers in their narrowest types. Joins read the cleaned tables from Parquet, so
    no CSV is parsed twice.
    """
    raw = {name: read_csv_table(spark, csv_dir, name) for name in TABLE_NAMES}
    with ThreadPoolExecutor(max_workers=4) as pool:
        frames = pool.map(lambda n: written(CLEANERS[n](raw[n]), f"clean-{n}"), TABLE_NAMES)
        clean = dict(zip(TABLE_NAMES, frames))
        master = written(item_master(clean), "item-master")
        bi = bi_table(master)
        outputs = clean | {"master": sort_master(master), "bi_table": profiling.apply_narrow_types(bi, profiling.narrow_types(bi))}
        list(pool.map(lambda n: write_csv(outputs[n], os.path.join(out_dir, n)), outputs))
    return profiling.table_summary({n: written_fields(spark, os.path.join(out_dir, n)) for n in (*TABLE_NAMES, "master")})


def standard_cities_run(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write ``cities`` and the cleaned customers, sellers and geolocation with standard city names; the cities."""
    names, _ = _publish(cities.standard_cities(tables), os.path.join(out_dir, "cities"))
    for name, side in cities.PLACES.items():
        cities.with_standard_city(tables[name], side, names).write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return names


def _write_all(
    spark: SparkSession, results: Mapping[str, Callable[[], DataFrame]], out_dir: str,
    parallel: int = 4,
) -> DataFrame:
    """Write every result under ``out_dir``, several Spark jobs at a time; return the manifest.

    The results are independent, so their jobs are submitted from a few
    threads and share the cluster instead of running one after another.
    """

    def write(item):
        name, build = item
        path = os.path.join(out_dir, name)
        build().write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        paths = list(pool.map(write, results.items()))
    rows = [
        spark.read.parquet(path).agg(
            F.lit(name).alias("result_name"), F.count(F.lit(1)).alias("row_count"),
            F.lit(path).alias("path"),
        )
        for name, path in paths
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def eda_run(spark: SparkSession, master: DataFrame, out_dir: str) -> DataFrame:
    """Profiles, top values, correlations and business reports of an item master.

    Writes each result under ``out_dir`` and returns (result_name, row_count, path).
    """
    m = master.select(*ITEM_MASTER_COLUMNS)
    profile = reports.customer_profile(m)
    trend = reports.monthly_trend(m)
    results = {
        "schema_profile": lambda: profiling.schema_profile(m),
        "null_profile": lambda: profiling.null_profile(m),
        "describe_numeric": lambda: profiling.describe_numeric(m),
        "histogram": lambda: profiling.histogram(m),
        "value_counts": lambda: reports.value_counts(m),
        "pearson_matrix": lambda: stats.pearson_matrix(m),
        "strong_pairs": lambda: stats.strong_pairs(stats.pearson_matrix(m)),
        "state_report": lambda: reports.state_report(m),
        "category_report": lambda: reports.category_report(m),
        "monthly_trend": lambda: trend,
        "latest_months": lambda: reports.latest_months(trend),
        "weekday_counts": lambda: reports.weekday_counts(m),
        "hour_counts": lambda: reports.hour_counts(m),
        "customer_profile": lambda: profile,
        "repeat_rate": lambda: reports.repeat_rate(profile),
        "order_frequency": lambda: reports.order_frequency(profile),
        "top_customers": lambda: reports.top_customers(profile),
        "price_by_score": lambda: reports.price_by_score(m),
        "delivery_by_score": lambda: reports.delivery_by_score(m),
        "value_by_payment_type": lambda: reports.value_by_payment_type(m),
        "leaders": lambda: reports.leaders(m),
        "business_overview": lambda: reports.business_overview(m),
    }
    return _write_all(spark, results, out_dir)


def stats_run(spark: SparkSession, master: DataFrame, out_dir: str) -> DataFrame:
    """Shape statistics, normality screens, correlations, tests, trend line and both models.

    Writes each result under ``out_dir`` and returns (result_name, row_count, path).
    """
    m = master.select(*ITEM_MASTER_COLUMNS)
    positive = m.where((F.col("delivery_time_days") > 0) & (F.col("avg_review_score") > 0))
    reg = models.standardize(
        models.holdout_split(models.regression_rows(m)).withColumn("label", F.col("avg_review_score"))
    )
    sat = models.standardize(models.holdout_split(models.satisfaction_rows(m)))
    # The fits are eager and small; do them first so every result below is independent.
    linear = models.fit_linear(reg, "label")
    logistic = models.fit_logistic(sat, "label")

    def screen():
        return stats.normality_screen(m)

    def pairs():
        return stats.strong_pairs(stats.pearson_matrix(m))

    def metrics():
        return models.regression_metrics(models.regression_residuals(reg, linear))

    results = {
        "shape_stats": lambda: profiling.shape_stats(m),
        "normality_screen": screen,
        "qq_points": lambda: stats.qq_points(m),
        "pearson_matrix": lambda: stats.pearson_matrix(m),
        "spearman_matrix": lambda: stats.spearman_matrix(m),
        "strong_pairs": pairs,
        "pearson_test": lambda: stats.pearson_test(positive, "delivery_time_days", "avg_review_score"),
        "trend_line": lambda: stats.trend_line(positive, "delivery_time_days", "avg_review_score"),
        "anova_payment": lambda: stats.one_way_anova(
            stats.keep_top_groups(m, "dominant_payment_type", 4), "dominant_payment_type",
            "total_payment_value",
        ),
        "anova_state": lambda: stats.one_way_anova(
            stats.keep_top_groups(m, "customer_state", 5).where(F.col("avg_review_score") > 0),
            "customer_state", "avg_review_score",
        ),
        "review_score_regression": lambda: linear,
        "regression_metrics": metrics,
        "satisfaction_logistic": lambda: logistic,
        "classification_report": lambda: models.classification_report(
            models.satisfaction_scores(sat, logistic)
        ),
        "findings_summary": lambda: findings_summary(screen(), pairs(), metrics()),
    }
    return _write_all(spark, results, out_dir)



def _etl_run_sql() -> str:
    from marketlens.operators.profiling import TABLE_SUMMARY_SQL

    return TABLE_SUMMARY_SQL


# Reference SQL (DuckDB) of the cleaning run's manifest.
ETL_RUN_SQL = _etl_run_sql()
