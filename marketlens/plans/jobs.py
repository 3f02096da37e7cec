"""One job per query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder of the raw Parquet extracts (``shop_orders``,
``order_lines``, ...). Each job reads them lazily, or reuses the wide tables
that :mod:`marketlens.plans.catalog` builds once per session, and returns an
unevaluated DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import (
    audit, basic, baskets, cities, cleaning, comments, dashboard, drilldown, lanes, models, order_views, predictions, profiling, reports, stats,
)
from marketlens.operators.masters import ITEM_MASTER_COLUMNS, dashboard_extract as extract_columns
from marketlens.operators.rollups import item_rollup as _item_rollup
from marketlens.operators.rollups import payment_rollup as _payment_rollup
from marketlens.operators.rollups import review_rollup as _review_rollup
from marketlens.plans import catalog
from marketlens.plans.catalog import (
    bi_table_frame,
    clean_table,
    detail_master_table,
    item_master_table,
)
from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.csv import write_csv
from marketlens.sources.tables import read_raw_table
from marketlens.plans import runs
from marketlens.streaming import orders as order_streams

# --- cleaned tables -------------------------------------------------------


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, "orders")


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, "items")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, "products")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, "customers")


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, "payments")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, "reviews")


def clean_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, "translation")


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, "sellers")


def clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, "geolocation")


# --- rollups and wide tables ----------------------------------------------


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _item_rollup(clean_table(spark, data_dir, "items"))


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _payment_rollup(clean_table(spark, data_dir, "payments"))


def review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _review_rollup(clean_table(spark, data_dir, "reviews"))


def item_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_master_table(spark, data_dir)


def detail_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return detail_master_table(spark, data_dir)


def bi_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi_table_frame(spark, data_dir)


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-column dashboard extract, also written as a headered CSV folder."""
    extract = extract_columns(detail_master_table(spark, data_dir))
    write_csv(extract, catalog.run_folder(spark, "dashboard_extract"))
    return extract


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    """The ``n`` cleaned order lines with the smallest seeded key hash (a distributed top-k)."""
    lines = clean_table(spark, data_dir, "items")
    return basic.sample_rows(lines, n, ["order_id", "order_item_id"])


def _sample_rows_sql() -> str:
    from marketlens.operators.cleaning import CLEAN_ORDER_LINES_SQL

    h = "CAST(('0x' || substr(md5('42:' || order_id || ':' || CAST(order_item_id AS VARCHAR)), 1, 8)) AS BIGINT)"
    return (
        f"SELECT *, {h} AS sample_hash FROM ({CLEAN_ORDER_LINES_SQL}) "
        "ORDER BY sample_hash, order_id, order_item_id LIMIT 5000"
    )


# Reference SQL (DuckDB) of ``sample_rows``.
SAMPLE_ROWS_SQL = _sample_rows_sql()


# --- profiles --------------------------------------------------------------


def _master(spark, data_dir):
    return item_master_table(spark, data_dir).select(*ITEM_MASTER_COLUMNS)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: clean_table(spark, data_dir, name) for name in RAW_TABLES}
    tables["master"] = _master(spark, data_dir)
    return profiling.table_summary(tables)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {stem: read_raw_table(spark, data_dir, name) for name, (stem, _, _) in RAW_TABLES.items()}
    return profiling.duplicate_count(tables)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.schema_profile(_master(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(_master(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(_master(spark, data_dir))


def shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.shape_stats(_master(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(_master(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(_master(spark, data_dir), "total_payment_value", "dominant_payment_type")


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_numeric_profile(_master(spark, data_dir))


def approx_distinct_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_overview(
        _master(spark, data_dir),
        ["order_id", "customer_unique_id", "product_id", "seller_id", "customer_state",
         "product_category_name_english"],
    )


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.narrow_types(_master(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.value_counts(_master(spark, data_dir))


# --- reports ---------------------------------------------------------------


def seller_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: lines, orders, item revenue, freight, late share and share of all lines."""
    from marketlens.operators.sellers import seller_report as _seller_report

    return _seller_report(
        clean_table(spark, data_dir, "items"), clean_table(spark, data_dir, "orders"),
        clean_table(spark, data_dir, "sellers"),
    )


def leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.leaders(_master(spark, data_dir))


def business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.business_overview(_master(spark, data_dir))


def state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_report(_master(spark, data_dir))


def _order_categories(spark, data_dir):
    return order_views.order_categories(*[clean_table(spark, data_dir, t) for t in ("items", "products", "translation")])


def category_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share and actual against estimated days per category, each order once."""
    return order_views.category_delivery_report(clean_table(spark, data_dir, "orders"), _order_categories(spark, data_dir))


def order_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """True revenue per category, month and payment type, each order once."""
    return order_views.order_value_report(
        clean_table(spark, data_dir, "orders"), _order_categories(spark, data_dir),
        payment_rollup(spark, data_dir), review_rollup(spark, data_dir),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who of each month's new customers orders again, month by month."""
    return order_views.cohort_retention(
        clean_table(spark, data_dir, "orders"), clean_table(spark, data_dir, "customers"), payment_rollup(spark, data_dir))


def comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How satisfied every written review comment sounds."""
    written = read_raw_table(spark, data_dir, "reviews").where(F.col("review_comment_message").isNotNull())
    return comments.comment_sentiment(catalog.written(cleaning.clean_reviews(written), "comments"))


def shipping_lane_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery days, lateness, freight and distance from each seller state to each customer state."""
    return lanes.shipping_lane_report(*[
        clean_table(spark, data_dir, t) for t in ("orders", "items", "customers", "sellers", "geolocation")])


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per check of the cleaned tables; the failing rows' keys are written to a quarantine table."""
    tables = catalog.clean_tables(spark, data_dir, RAW_TABLES)
    failures = catalog.materialize(spark, audit.failing_rows(tables), f"quarantine-{uuid.uuid4().hex}")
    return audit.audit_counts(tables, failures)


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_report(_master(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(_master(spark, data_dir))


def latest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_months(reports.monthly_trend(_master(spark, data_dir)))


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_counts(_master(spark, data_dir))


def hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hour_counts(_master(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_profile(_master(spark, data_dir))


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_rate(customer_profile(spark, data_dir))


def order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_frequency(customer_profile(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(customer_profile(spark, data_dir))


def price_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_by_score(_master(spark, data_dir))


def delivery_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_by_score(_master(spark, data_dir))


def value_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.value_by_payment_type(_master(spark, data_dir))


# --- detail-master tests ------------------------------------------------------


def payment_sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.crosstab(detail_master_table(spark, data_dir), "payment_type", "sentiment")


def crosstab_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.crosstab_shares(payment_sentiment_crosstab(spark, data_dir), "payment_type")


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.chi_square(payment_sentiment_crosstab(spark, data_dir), "payment_type", "sentiment")


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.mann_whitney(detail_master_table(spark, data_dir), "is_credit_card", "payment_value")


# --- dashboard ---------------------------------------------------------------


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_kpis(bi_table_frame(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_trend(bi_table_frame(spark, data_dir))


def stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.stage_distribution(bi_table_frame(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.payment_mix(bi_table_frame(spark, data_dir))


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.delivery_report(bi_table_frame(spark, data_dir))


def sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sentiment_mix(bi_table_frame(spark, data_dir))


def dashboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_slice(bi_table_frame(spark, data_dir))


# --- correlations and tests -----------------------------------------------------


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pearson_matrix(_master(spark, data_dir))


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.spearman_matrix(_master(spark, data_dir))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations among all numeric columns of the item master."""
    master = _master(spark, data_dir)
    return stats.correlations(master, profiling.numeric_columns(master))


def strong_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.strong_pairs(pearson_matrix(spark, data_dir))


def _positive_delivery_rows(spark, data_dir):
    m = _master(spark, data_dir)
    return m.where((F.col("delivery_time_days") > 0) & (F.col("avg_review_score") > 0))


def pearson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pearson_test(
        _positive_delivery_rows(spark, data_dir), "delivery_time_days", "avg_review_score"
    )


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.trend_line(
        _positive_delivery_rows(spark, data_dir), "delivery_time_days", "avg_review_score"
    )


def anova_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _master(spark, data_dir)
    return stats.one_way_anova(
        stats.keep_top_groups(m, "dominant_payment_type", 4), "dominant_payment_type",
        "total_payment_value",
    )


def anova_state(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _master(spark, data_dir)
    top = stats.keep_top_groups(m, "customer_state", 5)
    return stats.one_way_anova(
        top.where(F.col("avg_review_score") > 0), "customer_state", "avg_review_score"
    )


def normality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.normality_screen(_master(spark, data_dir))


def seller_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each seller's prices and freight charges are normally distributed."""
    return stats.normality_screen(_master(spark, data_dir), ["price", "freight_value"], by=["seller_id"])


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.qq_points(_master(spark, data_dir))


# --- models ------------------------------------------------------------------------


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = models.regression_rows(_master(spark, data_dir))
    return models.holdout_split(rows).select("order_id", "order_item_id", "split")


def _regression_scaled(spark, data_dir):
    rows = models.regression_rows(_master(spark, data_dir))
    split = models.holdout_split(rows).withColumn("label", F.col("avg_review_score"))
    return models.standardize(split)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regression_scaled(spark, data_dir).select(
        "order_id", "order_item_id", "split",
        *[f"z_{c}" for c in models.FEATURES], "label",
    )


def review_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.memo(
        spark, data_dir, "review_score_regression",
        lambda: models.fit_linear(_regression_scaled(spark, data_dir), "label"),
    )


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.regression_residuals(
        _regression_scaled(spark, data_dir), review_score_regression(spark, data_dir)
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.regression_metrics(regression_residuals(spark, data_dir))


def _satisfaction_scaled(spark, data_dir):
    rows = models.satisfaction_rows(_master(spark, data_dir))
    return models.standardize(models.holdout_split(rows))


def satisfaction_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.memo(
        spark, data_dir, "satisfaction_logistic",
        lambda: models.fit_logistic(_satisfaction_scaled(spark, data_dir), "label"),
    )


def satisfaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.satisfaction_scores(
        _satisfaction_scaled(spark, data_dir), satisfaction_logistic(spark, data_dir)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.classification_report(satisfaction_scores(spark, data_dir))


def installment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review score and satisfaction explained with the number of installments."""
    return models.installment_models(detail_master_table(spark, data_dir))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = satisfaction_scores(spark, data_dir).select(
        "label", F.col("probability").alias("value")
    )
    return profiling.binned_counts(scores, ["label"], 30)


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats_findings(
        normality_screen(spark, data_dir), strong_pairs(spark, data_dir),
        regression_metrics(spark, data_dir),
    )


def stats_findings(screen: DataFrame, pairs: DataFrame, metrics: DataFrame) -> DataFrame:
    from marketlens.operators.findings import findings_summary as _findings

    return _findings(screen, pairs, metrics)


# --- customers, products and shipments -----------------------------------------------


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that are ordered together, and how much more often than chance."""
    return baskets.bought_together(catalog.written(baskets.baskets(clean_order_lines(spark, data_dir)), "baskets"))


def dashboard_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures with all subtotals of purchase time, customer place and order stage."""
    t = catalog.clean_tables(spark, data_dir, ("orders", "items", "customers", "payments"))
    return drilldown.dashboard_drilldown(t["orders"], t["items"], t["customers"], _payment_rollup(t["payments"]))


def customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person's chance of placing no order in the next 180 days."""
    t = catalog.clean_tables(spark, data_dir, ("orders", "customers", "payments", "reviews"))
    histories = predictions.customer_histories(t["orders"], t["customers"], _payment_rollup(t["payments"]), t["reviews"])
    return predictions.customer_churn(catalog.written(histories, "histories"))


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every shipment still under way is to arrive late."""
    t = catalog.clean_tables(spark, data_dir, ("orders", "items", "customers", "sellers"))
    sent = predictions.shipments(t["orders"], t["items"], t["customers"], t["sellers"])
    return predictions.late_delivery_risk(catalog.written(sent, "shipments"))


def standard_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a city with its standard name; also writes the tables with that name added."""
    return runs.standard_cities_run(catalog.clean_tables(spark, data_dir, tuple(cities.PLACES)), catalog.run_folder(spark, "cities"))


# --- whole runs and streams ------------------------------------------------------


def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all nine extracts and the item master into a fresh output folder; the manifest."""
    return runs.etl_run(spark, data_dir, catalog.run_folder(spark, "etl"))


def eda_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.eda_run(spark, item_master_table(spark, data_dir), catalog.run_folder(spark, "eda"))


def stats_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.stats_run(spark, item_master_table(spark, data_dir), catalog.run_folder(spark, "stats"))


def _order_streams(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Bring both order streams up to date with the order extract, a single file or a folder of part files."""
    name = RAW_TABLES["orders"][0] + ".parquet"
    table = f"{data_dir.rstrip('/')}/{name}"
    source = (table, "*.parquet") if catalog.is_folder(spark, table) else (data_dir, name)
    return catalog.memo_value(
        spark, data_dir, "order_streams",
        lambda: order_streams.run_order_streams(
            spark, source[0], catalog.resumable_folder(spark, data_dir, "order-streams"), file_glob=source[1]))


def order_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders, one per order id, as maintained by the ingestion stream."""
    return spark.read.parquet(_order_streams(spark, data_dir)["orders"])


def streaming_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order counts as maintained by the counting stream."""
    return spark.read.parquet(_order_streams(spark, data_dir)["daily"])
