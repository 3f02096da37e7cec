"""Cleaners for the nine raw extracts.

Each cleaner normalizes headers, checks the columns it needs, coerces types
(bad text becomes null), derives its features and removes whole-row repeats.
Step order is part of the result: orders, lines, products,
payments and reviews are deduplicated after their changes; customers,
sellers, the category lookup and geolocation before normalizing text, so raw
rows that differed only in case or spacing stay separate.

Repeat removal hashes every column, so even a key holding a large share of
the rows spreads evenly over tasks; later joins on a key use the planner's
own shuffles, which adaptive execution can split when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parse import nan_to_null, parse_decimal, parse_timestamp
from marketlens.functions.text import normalize_text, state_city_key
from marketlens.operators.basic import impute_median, quantile_flag
from marketlens.operators.features import (
    delivery_time,
    installment_value,
    item_total,
    late_flag,
    order_stage,
    payment_flags,
    product_volume,
    review_sentiment,
)
from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.tables import normalize_headers, require_columns

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
EXPENSIVE_QUANTILE = 0.95


def _prepare(df: DataFrame, table: str) -> DataFrame:
    df = normalize_headers(df)
    require_columns(df, RAW_TABLES[table][2], table)
    return df


def _replace(df: DataFrame, new: dict) -> DataFrame:
    """Replace existing columns in place and append new ones, in one projection."""
    cols = [new[c].alias(c) if c in new else F.col(c) for c in df.columns]
    cols += [expr.alias(name) for name, expr in new.items() if name not in df.columns]
    return df.select(*cols)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse lifecycle times; add delivery days, stage and completion and lateness flags.

    ``delivery_time_days`` is floored whole days from purchase to customer
    delivery, null when negative. The stage is the furthest lifecycle step
    with a time. Lateness compares full timestamps, so a delivery a few hours
    after a midnight estimate is late. Status text is kept as exported.
    Whole-row repeats are removed last.
    """
    return order_features(orders).dropDuplicates()


def order_features(orders: DataFrame) -> DataFrame:
    """The row-by-row part of :func:`clean_orders` (no repeat removal), also usable on streams."""
    df = _prepare(orders, "orders")
    df = _replace(df, {c: parse_timestamp(c) for c in ORDER_TIMESTAMPS if c in df.columns})
    return late_flag(order_stage(delivery_time(df)))


def clean_order_lines(items: DataFrame) -> DataFrame:
    """Parse order lines; add item totals and the expensive-item flag.

    ``item_total_value`` is price plus freight with nulls as 0. An item is
    expensive when its price is strictly above the global 95th percentile of
    non-null prices over all input rows (repeats included), interpolated
    linearly; the threshold is a scalar subquery evaluated once.
    """
    return quantile_flag(line_features(items), "price", EXPENSIVE_QUANTILE, "is_expensive_item").dropDuplicates()


def line_features(items: DataFrame) -> DataFrame:
    """The row-by-row part of :func:`clean_order_lines`, also usable on streams."""
    df = _prepare(items, "items")
    new = {"price": nan_to_null("price"), "freight_value": nan_to_null("freight_value")}
    if "shipping_limit_date" in df.columns:
        new["shipping_limit_date"] = parse_timestamp("shipping_limit_date")
    if "order_item_id" in df.columns:
        new["order_item_id"] = F.col("order_item_id").try_cast("bigint")
    return item_total(_replace(df, new))


def clean_products(products: DataFrame) -> DataFrame:
    """Fill and normalize categories, impute measures with exact medians, add volume.

    A null category becomes ``unknown`` before stripping and lower-casing.
    Each measure's nulls (NaN included) take that column's exact median over
    all input rows; ``product_volume_cm3`` is length x height x width with
    leftover nulls as 0.
    """
    df = _prepare(products, "products")
    measures = [c for c in PRODUCT_MEASURES if c in df.columns]
    df = _replace(
        df,
        {
            "product_category_name": normalize_text(
                F.coalesce(F.col("product_category_name"), F.lit("unknown"))
            ),
            **{c: nan_to_null(c) for c in measures},
        },
    )
    df = impute_median(df, measures)
    df = product_volume(df)
    return df.dropDuplicates()


def _clean_place(df: DataFrame, city: str, state: str, key: bool = True) -> DataFrame:
    new = {city: normalize_text(city), state: normalize_text(state)}
    df = _replace(df, new)
    if key:
        df = _replace(df, {"state_city": state_city_key(state, city)})
    return df


def clean_customers(customers: DataFrame) -> DataFrame:
    """Drop repeated rows, then normalize city and state and add ``state_city``."""
    df = _prepare(customers, "customers").dropDuplicates()
    return _clean_place(df, "customer_city", "customer_state")


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Drop repeated rows, then normalize city and state and add ``state_city``."""
    df = _prepare(sellers, "sellers").dropDuplicates()
    return _clean_place(df, "seller_city", "seller_state")


def clean_payments(payments: DataFrame) -> DataFrame:
    """Coerce numbers, normalize the type, add per-installment value and flags.

    The per-installment value is the full value when installments are 0 or
    null. ``is_credit_card`` tests the normalized type; ``is_full_payment``
    tests for exactly one installment.
    """
    return payment_features(payments).dropDuplicates()


def payment_features(payments: DataFrame) -> DataFrame:
    """The row-by-row part of :func:`clean_payments`, also usable on streams."""
    df = _prepare(payments, "payments")
    df = _replace(
        df,
        {
            "payment_installments": F.col("payment_installments").try_cast("bigint"),
            "payment_value": nan_to_null("payment_value"),
            "payment_type": normalize_text("payment_type"),
        },
    )
    return payment_flags(installment_value(df))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Parse scores and dates, fill missing comment text, add sentiment and a negative flag.

    A score of 4 or more is positive, 3 neutral, anything else (null
    included) negative; ``is_negative_review`` needs a score of at most 2.
    """
    return review_features(reviews).dropDuplicates()


def review_features(reviews: DataFrame) -> DataFrame:
    """The row-by-row part of :func:`clean_reviews`, also usable on streams."""
    df = _prepare(reviews, "reviews")
    new = {"review_score": parse_decimal("review_score")}
    for c in ("review_creation_date", "review_answer_timestamp"):
        if c in df.columns:
            new[c] = parse_timestamp(c)
    if "review_comment_title" in df.columns:
        new["review_comment_title"] = F.coalesce(F.col("review_comment_title"), F.lit("no_title"))
    if "review_comment_message" in df.columns:
        new["review_comment_message"] = F.coalesce(
            F.col("review_comment_message"), F.lit("no_comment")
        )
    return review_sentiment(_replace(df, new))


def clean_translation(translation: DataFrame) -> DataFrame:
    """Drop repeated lookup rows, then normalize both category name columns."""
    df = _prepare(translation, "translation").dropDuplicates()
    return _replace(
        df,
        {
            "product_category_name": normalize_text("product_category_name"),
            "product_category_name_english": normalize_text("product_category_name_english"),
        },
    )


def clean_geolocation(geolocation: DataFrame) -> DataFrame:
    """Drop repeated fixes, null out NaN coordinates, normalize city and state.

    Many fixes per zip prefix remain; coordinates are not range-checked.
    """
    df = _prepare(geolocation, "geolocation").dropDuplicates()
    new = {
        "geolocation_lat": nan_to_null("geolocation_lat"),
        "geolocation_lng": nan_to_null("geolocation_lng"),
    }
    for c in ("geolocation_city", "geolocation_state"):
        if c in df.columns:
            new[c] = normalize_text(c)
    return _replace(df, new)


CLEANERS = {
    "orders": clean_orders,
    "items": clean_order_lines,
    "products": clean_products,
    "customers": clean_customers,
    "payments": clean_payments,
    "reviews": clean_reviews,
    "translation": clean_translation,
    "sellers": clean_sellers,
    "geolocation": clean_geolocation,
}


# Reference SQL (DuckDB) for the text cleaners, over the raw extracts
# registered as views under their file names. Edge white space is the same
# set the Spark cleaners strip: Unicode spaces, tabs, line breaks and the
# ASCII separators 0x1C-0x1F.
_EDGE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"


def _sql_norm(col: str) -> str:
    return f"lower(regexp_replace({col}, '^{_EDGE}+|{_EDGE}+$', '', 'g'))"


def _sql_num(col: str) -> str:
    """NaN to NULL; tested on the text form, which also catches NaNs read from Parquet."""
    return f"CASE WHEN lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {col} END"


def _sql_ts(col: str) -> str:
    text = f"regexp_replace({col}, '^{_EDGE}+|{_EDGE}+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN try_cast({text} AS TIMESTAMP) END"
    )


def _sql_days(start: str, end: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {start}, {end}) / 86400000000) AS BIGINT)"



CLEAN_SELLERS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix,
       {_sql_norm('seller_city')} AS seller_city,
       {_sql_norm('seller_state')} AS seller_state,
       coalesce({_sql_norm('seller_state')}, '') || '_' || coalesce({_sql_norm('seller_city')}, '')
         AS state_city
FROM (SELECT DISTINCT * FROM shop_sellers)
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       {_sql_norm('customer_city')} AS customer_city,
       {_sql_norm('customer_state')} AS customer_state,
       coalesce({_sql_norm('customer_state')}, '') || '_' || coalesce({_sql_norm('customer_city')}, '')
         AS state_city
FROM (SELECT DISTINCT * FROM shop_customers)
"""

CLEAN_TRANSLATION_SQL = f"""
SELECT {_sql_norm('product_category_name')} AS product_category_name,
       {_sql_norm('product_category_name_english')} AS product_category_name_english
FROM (SELECT DISTINCT * FROM category_names)
"""

CLEAN_PAYMENTS_SQL = f"""
WITH p AS (
  SELECT order_id, payment_sequential, {_sql_norm('payment_type')} AS payment_type,
         payment_installments,
         {_sql_num('payment_value')} AS payment_value
  FROM order_payments
)
SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value,
       CASE WHEN payment_installments IS NOT NULL AND payment_installments <> 0
            THEN payment_value / payment_installments ELSE payment_value END
         AS payment_value_per_installment,
       CASE WHEN payment_type = 'credit_card' THEN 1 ELSE 0 END AS is_credit_card,
       CASE WHEN payment_installments = 1 THEN 1 ELSE 0 END AS is_full_payment
FROM p
"""

CLEAN_ORDER_LINES_SQL = f"""
WITH l AS (
  SELECT order_id, order_item_id, product_id, seller_id,
         {_sql_ts('shipping_limit_date')} AS shipping_limit_date,
         {_sql_num('price')} AS price,
         {_sql_num('freight_value')} AS freight_value
  FROM order_lines
), t AS (SELECT quantile_cont(price, 0.95) AS threshold FROM l)
SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
       freight_value, coalesce(price, 0) + coalesce(freight_value, 0) AS item_total_value,
       CASE WHEN price > (SELECT threshold FROM t) THEN 1 ELSE 0 END AS is_expensive_item
FROM l
"""


CLEAN_ORDERS_SQL = f"""
WITH o AS (
  SELECT order_id, customer_id, order_status,
         {_sql_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
         {_sql_ts('order_approved_at')} AS order_approved_at,
         {_sql_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {_sql_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
         {_sql_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM shop_orders
), s AS (
  SELECT *,
         CASE WHEN order_delivered_customer_date IS NOT NULL THEN 'delivered'
              WHEN order_delivered_carrier_date IS NOT NULL THEN 'shipped_not_delivered'
              WHEN order_approved_at IS NOT NULL THEN 'approved_not_shipped'
              ELSE 'created_only' END AS order_stage,
         {_sql_days('order_purchase_timestamp', 'order_delivered_customer_date')} AS days
  FROM o
)
SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       CASE WHEN days >= 0 THEN days END AS delivery_time_days,
       CASE WHEN order_delivered_customer_date IS NOT NULL THEN 1 ELSE 0 END AS is_delivered_clean,
       order_stage,
       CASE WHEN order_stage = 'delivered' THEN 1 ELSE 0 END AS is_completed_order,
       CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END
         AS is_late_delivery
FROM s
"""

_MEASURES_SQL = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
)

CLEAN_PRODUCTS_SQL = f"""
WITH p AS (
  SELECT product_id,
         {_sql_norm("coalesce(product_category_name, 'unknown')")} AS product_category_name,
         {", ".join(f"{_sql_num(c)} AS {c}" for c in _MEASURES_SQL)}
  FROM shop_products
), med AS (
  SELECT {", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in _MEASURES_SQL)} FROM p
), f AS (
  SELECT p.product_id, p.product_category_name,
         {", ".join(f"coalesce(p.{c}, med.{c}) AS {c}" for c in _MEASURES_SQL)}
  FROM p, med
)
SELECT DISTINCT *,
       coalesce(product_length_cm, 0) * coalesce(product_height_cm, 0) * coalesce(product_width_cm, 0)
         AS product_volume_cm3
FROM f
"""

CLEAN_REVIEWS_SQL = f"""
WITH r AS (
  SELECT review_id, order_id,
         CASE WHEN regexp_matches(regexp_replace(review_score, '^{_EDGE}+|{_EDGE}+$', '', 'g'),
                                  '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
              THEN CAST(regexp_replace(review_score, '^{_EDGE}+|{_EDGE}+$', '', 'g') AS DOUBLE) END
           AS review_score,
         coalesce(review_comment_title, 'no_title') AS review_comment_title,
         coalesce(review_comment_message, 'no_comment') AS review_comment_message,
         {_sql_ts('review_creation_date')} AS review_creation_date,
         {_sql_ts('review_answer_timestamp')} AS review_answer_timestamp
  FROM order_reviews
)
SELECT DISTINCT *,
       CASE WHEN review_score >= 4 THEN 'positive' WHEN review_score = 3 THEN 'neutral'
            ELSE 'negative' END AS sentiment,
       CASE WHEN review_score <= 2 THEN 1 ELSE 0 END AS is_negative_review
FROM r
"""

CLEAN_GEOLOCATION_SQL = f"""
SELECT geolocation_zip_code_prefix,
       {_sql_num('geolocation_lat')} AS geolocation_lat,
       {_sql_num('geolocation_lng')} AS geolocation_lng,
       {_sql_norm('geolocation_city')} AS geolocation_city,
       {_sql_norm('geolocation_state')} AS geolocation_state
FROM (SELECT DISTINCT * FROM geo_points)
"""
