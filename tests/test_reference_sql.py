import os

import duckdb
import pandas as pd
import pytest

from marketlens.operators.cleaning import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_ORDER_LINES_SQL,
    CLEAN_PAYMENTS_SQL,
    CLEAN_SELLERS_SQL,
    CLEAN_TRANSLATION_SQL,
)
from marketlens.operators import audit, baskets, cities, cleaning, dashboard, drilldown, lanes, models, profiling, reports, rollups, stats
from marketlens.operators.cleaning import CLEAN_ORDERS_SQL, CLEAN_PRODUCTS_SQL, CLEAN_REVIEWS_SQL
from marketlens.operators.masters import (
    BI_TABLE_SQL,
    DASHBOARD_EXTRACT_SQL,
    DETAIL_MASTER_SQL,
    ITEM_MASTER_SQL,
)
from marketlens.operators.profiling import DUPLICATE_COUNT_SQL
from marketlens.plans import jobs
from marketlens.plans.jobs import SAMPLE_ROWS_SQL
from marketlens.plans.runs import ETL_RUN_SQL
from marketlens.streaming.orders import ORDER_STREAM_INGEST_SQL, STREAMING_DAILY_ORDERS_SQL
from marketlens.sources.schemas import RAW_TABLES

CASES = {
    "clean_sellers": CLEAN_SELLERS_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_translation": CLEAN_TRANSLATION_SQL,
    "clean_payments": CLEAN_PAYMENTS_SQL,
    "clean_order_lines": CLEAN_ORDER_LINES_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_reviews": CLEAN_REVIEWS_SQL,
    "item_master": ITEM_MASTER_SQL,
    "state_report": reports.STATE_REPORT_SQL,
    "category_report": reports.CATEGORY_REPORT_SQL,
    "monthly_trend": reports.MONTHLY_TREND_SQL,
    "latest_months": reports.LATEST_MONTHS_SQL,
    "weekday_counts": reports.WEEKDAY_COUNTS_SQL,
    "hour_counts": reports.HOUR_COUNTS_SQL,
    "customer_profile": reports.CUSTOMER_PROFILE_SQL,
    "repeat_rate": reports.REPEAT_RATE_SQL,
    "order_frequency": reports.ORDER_FREQUENCY_SQL,
    "top_customers": reports.TOP_CUSTOMERS_SQL,
    "price_by_score": reports.PRICE_BY_SCORE_SQL,
    "delivery_by_score": reports.DELIVERY_BY_SCORE_SQL,
    "value_by_payment_type": reports.VALUE_BY_PAYMENT_TYPE_SQL,
    "business_overview": reports.BUSINESS_OVERVIEW_SQL,
    "value_counts": reports.VALUE_COUNTS_SQL,
    "bi_table_build": BI_TABLE_SQL,
    "dashboard_kpis": dashboard.DASHBOARD_KPIS_SQL,
    "revenue_trend": dashboard.REVENUE_TREND_SQL,
    "stage_distribution": dashboard.STAGE_DISTRIBUTION_SQL,
    "payment_mix": dashboard.PAYMENT_MIX_SQL,
    "sentiment_mix": dashboard.SENTIMENT_MIX_SQL,
    "delivery_report": dashboard.DELIVERY_REPORT_FULL_SQL,
    "dashboard_slice": dashboard.DASHBOARD_SLICE_SQL,
    "detail_master_build": DETAIL_MASTER_SQL,
    "null_profile": profiling.NULL_PROFILE_SQL,
    "describe_numeric": profiling.DESCRIBE_NUMERIC_SQL,
    "narrow_types": profiling.NARROW_TYPES_SQL,
    "box_stats": profiling.BOX_STATS_SQL,
    "shape_stats": profiling.SHAPE_STATS_SQL,
    "histogram": profiling.HISTOGRAM_SQL,
    "table_summary": profiling.TABLE_SUMMARY_SQL,
    "clean_geolocation": cleaning.CLEAN_GEOLOCATION_SQL,
    "etl_run": ETL_RUN_SQL,
    "order_stream_ingest": ORDER_STREAM_INGEST_SQL,
    "streaming_daily_orders": STREAMING_DAILY_ORDERS_SQL,
    "dashboard_extract": DASHBOARD_EXTRACT_SQL,
    "item_rollup": rollups.ITEM_ROLLUP_FULL_SQL,
    "payment_rollup": rollups.PAYMENT_ROLLUP_FULL_SQL,
    "review_rollup": rollups.REVIEW_ROLLUP_FULL_SQL,
    "schema_profile": profiling.SCHEMA_PROFILE_SQL,
    "pearson_matrix": stats.PEARSON_MATRIX_SQL,
    "spearman_matrix": stats.SPEARMAN_MATRIX_SQL,
    "strong_pairs": stats.STRONG_PAIRS_SQL,
    "trend_line": stats.TREND_LINE_SQL,
    "payment_sentiment_crosstab": stats.PAYMENT_SENTIMENT_CROSSTAB_SQL,
    "crosstab_shares": stats.CROSSTAB_SHARES_SQL,
    "holdout_split": models.HOLDOUT_SPLIT_SQL,
    "standardize_features": models.STANDARDIZE_FEATURES_SQL,
    "sample_rows": SAMPLE_ROWS_SQL,
    "leaders": reports.LEADERS_SQL,
    "shipping_lane_report": lanes.SHIPPING_LANES_SQL,
    "data_quality_audit": audit.AUDIT_SQL,
    "bought_together": baskets.BOUGHT_TOGETHER_SQL,
    "dashboard_drilldown": drilldown.DASHBOARD_DRILLDOWN_SQL,
    "standard_cities": cities.STANDARD_CITIES_SQL,
}


def _normalize(df, cols):
    df = df[cols].copy()
    for c in cols:
        if str(df[c].dtype).startswith("datetime") or c.endswith("_date"):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].astype("string")
    return df.sort_values(cols, na_position="last").reset_index(drop=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    data = os.path.join(data_root, scale)
    if not os.path.isdir(data):
        pytest.skip(f"{scale} is not available")
    con = duckdb.connect()
    for stem, _, _ in RAW_TABLES.values():
        con.execute(f"CREATE VIEW {stem} AS SELECT * FROM read_parquet('{data}/{stem}.parquet')")
    expected = con.execute(CASES[name]).df()
    got = getattr(jobs, name)(spark, data).toPandas()
    cols = list(expected.columns)
    pd.testing.assert_frame_equal(
        _normalize(expected, cols), _normalize(got, cols), check_dtype=False, rtol=1e-9, atol=1e-9
    )
