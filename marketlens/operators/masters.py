"""Wide analysis tables: the item master, the detail master and the BI table.

Join plan. Customers are joined to orders, and products to lines, while both
are still narrow. All ``order_id`` joins come last and share one partitioning,
so the wide rows are never shuffled. The customer and product joins use the
planner's own shuffles, so adaptive execution may broadcast a side that turns
out small or split a hot key (one product can hold a large share of the lines).

Repeat removal. Every input is a set of distinct rows and each output row
carries all columns of the rows it was built from, so two output rows can
only be equal when an input held equal rows. The cleaned customers and
category lookup may hold rows made equal by normalizing; deduplicating those
two small inputs gives the same result as deduplicating the wide output,
without shuffling all of its columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.basic import strip_text
from marketlens.operators.features import (
    ZERO_FILL,
    bi_features,
    delivery_delay,
    fill_policy,
    late_flag,
)
from marketlens.operators.rollups import (
    ITEM_ROLLUP_COLUMNS,
    item_rollup,
    payment_rollup,
    review_rollup,
)

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "delivery_time_days", "is_delivered_clean", "order_stage",
    "is_completed_order", "is_late_delivery",
)
CUSTOMER_COLUMNS = (
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "state_city",
)
ITEM_COLUMNS = (
    "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    "item_total_value", "is_expensive_item",
)
PRODUCT_COLUMNS = (
    "product_category_name", "product_name_lenght", "product_description_lenght",
    "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
    "product_width_cm", "product_volume_cm3",
)
PAYMENT_ROLLUP_COLUMNS = (
    "total_payment_value", "payment_row_count", "payment_method_count", "dominant_payment_type",
    "average_payment_installments", "average_payment_value_per_installment",
    "credit_card_payment_rows", "full_payment_rows",
)
REVIEW_ROLLUP_COLUMNS = (
    "avg_review_score", "min_review_score", "max_review_score", "review_row_count",
    "negative_review_count", "dominant_sentiment",
)
PAYMENT_COLUMNS = (
    "payment_sequential", "payment_type", "payment_installments", "payment_value",
    "payment_value_per_installment", "is_credit_card", "is_full_payment",
)
REVIEW_COLUMNS = (
    "review_id", "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date", "review_answer_timestamp", "sentiment", "is_negative_review",
)

#: Into how many shares rows without a join key are dealt where they match each other.
NULL_SHARES = 64

ITEM_MASTER_COLUMNS = (
    ORDER_COLUMNS + CUSTOMER_COLUMNS + ITEM_COLUMNS + PRODUCT_COLUMNS
    + ("product_category_name_english",) + ITEM_ROLLUP_COLUMNS
    + PAYMENT_ROLLUP_COLUMNS + REVIEW_ROLLUP_COLUMNS
    + ("delivery_delay_vs_estimate_days", "actual_delivery_days")
)
DETAIL_MASTER_COLUMNS = (
    ORDER_COLUMNS + CUSTOMER_COLUMNS + ITEM_COLUMNS + PRODUCT_COLUMNS + PAYMENT_COLUMNS
    + REVIEW_COLUMNS + ("product_category_name_english",)
)
BI_FEATURE_COLUMNS = (
    "order_total_with_freight", "shipping_cost_percentage", "item_price_variance",
    "payment_concentration", "order_complexity", "order_month", "order_year",
    "order_month_str", "delivery_performance", "review_quality", "order_fulfillment",
)


def _suffix_clashes(taken: Iterable[str], right: DataFrame, key: str, suffix: str) -> DataFrame:
    """Rename right-side columns whose names are taken (join key excepted)."""
    taken = set(taken) - {key}
    return right.withColumnsRenamed({c: f"{c}{suffix}" for c in right.columns if c in taken})


def _distinct_lookup(df: DataFrame) -> DataFrame:
    """Cleaned lookup rows made identical by normalizing, kept once."""
    return df.dropDuplicates()


def match(left: DataFrame, right: DataFrame, key: str, how: str, nulls_match: bool = False) -> DataFrame:
    """Inner or left join on one key; with ``nulls_match``, rows without a key match each other.

    Each left row without a key goes to one of ``NULL_SHARES`` shares, and the
    right ones to all of them, so no task gets all rows without a key.
    """
    if not nulls_match:
        return left.join(right, key, how)
    share = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*left.columns), F.lit(NULL_SHARES))).otherwise(0)
    shares = F.when(F.col(key).isNull(), F.sequence(F.lit(0), F.lit(NULL_SHARES - 1))).otherwise(F.array(F.lit(0)))
    dealt = right.withColumn("_of", F.explode(shares)).withColumnRenamed(key, "_key")
    found = left.withColumn("_share", share).join(dealt, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_share") == F.col("_of")), how)
    return found.select(key, *[c for c in found.columns if c not in (key, "_key", "_share", "_of")])


def attach_rollups(df: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Attach the per-order line, payment and review rollups to every row (null without a match)."""
    df = df.join(item_rollup(items), "order_id", "left")
    df = df.join(payment_rollup(payments), "order_id", "left")
    return df.join(review_rollup(reviews), "order_id", "left")


def join_customers(df: DataFrame, customers: DataFrame, nulls_match: bool = False, taken: Iterable[str] = ()) -> DataFrame:
    """Left join of the order's customer; names that clash with ``df`` or are ``taken`` get ``_customer``."""
    if not nulls_match:  # one shuffle serves the repeat removal and the join
        customers = customers.where(F.col("customer_id").isNotNull()).repartition("customer_id")
    customers = _suffix_clashes([*df.columns, *taken], _distinct_lookup(customers), "customer_id", "_customer")
    return match(df, customers, "customer_id", "left", nulls_match)


def join_products(df: DataFrame, products: DataFrame, nulls_match: bool = False, taken: Iterable[str] = ()) -> DataFrame:
    """Left join of the line's product; names that clash with ``df`` or are ``taken`` get ``_product``."""
    return match(df, _suffix_clashes([*df.columns, *taken], products, "product_id", "_product"), "product_id", "left", nulls_match)


def translate_categories(df: DataFrame, lookup: DataFrame, missing: str | None = "unknown") -> DataFrame:
    """Left lookup of ``product_category_name_english``; a miss becomes ``missing``."""
    df = df.join(_distinct_lookup(lookup), "product_category_name", "left")
    if missing is None:
        return df
    english = F.coalesce(F.col("product_category_name_english"), F.lit(missing))
    return df.withColumn("product_category_name_english", english)


def item_master(t: Mapping[str, DataFrame], nulls_match: bool = False) -> DataFrame:
    """The 61-column item master: one row per order line of an order.

    ``t`` maps ``orders``, ``items``, ``products``, ``customers``,
    ``payments``, ``reviews`` and ``translation`` to cleaned tables. Orders
    without lines are dropped (inner join); each line carries its order's
    customer, product, English category (``unknown`` when missing) and the
    per-order line, payment and review rollups, which repeat on every line of
    the order. Adds floored ``delivery_delay_vs_estimate_days`` (delivered
    minus estimated) and ``actual_delivery_days`` (delivered minus purchase),
    negatives kept. Null join keys match nothing, or with ``nulls_match``
    those of lines, customers and products match each other.
    """
    lines = _suffix_clashes(t["orders"].columns, t["items"], "order_id", "_item")
    taken = [*t["orders"].columns, *lines.columns, *ITEM_ROLLUP_COLUMNS, *PAYMENT_ROLLUP_COLUMNS, *REVIEW_ROLLUP_COLUMNS]
    orders = join_customers(t["orders"], t["customers"], nulls_match, taken)
    lines = translate_categories(join_products(lines, t["products"], nulls_match, [*taken, *orders.columns]), t["translation"])
    df = match(orders, lines, "order_id", "inner", nulls_match)
    df = late_flag(delivery_delay(attach_rollups(df, t["items"], t["payments"], t["reviews"])))
    extra = [c for c in dict.fromkeys([*taken, *df.columns]) if c not in ITEM_MASTER_COLUMNS]
    return df.select(*ITEM_MASTER_COLUMNS, *extra)


def sort_master(master: DataFrame) -> DataFrame:
    """Export order: purchase time, then ``order_id``, nulls last (a range shuffle)."""
    return master.orderBy(
        F.col("order_purchase_timestamp").asc_nulls_last(), F.col("order_id").asc_nulls_last()
    )


def detail_master(t: Mapping[str, DataFrame]) -> DataFrame:
    """Every order with its customer, lines, products, payments, reviews and English category.

    Left joins throughout, so an order yields lines x payments x reviews
    rows (at least one). No rollups are attached and a missing English name
    stays null.
    """
    taken = [c for name in ("orders", "items", "payments", "reviews") for c in t[name].columns]
    orders = join_customers(t["orders"], t["customers"], taken=taken)
    lines = translate_categories(join_products(t["items"], t["products"], taken=[*taken, *orders.columns]), t["translation"], missing=None)
    df = orders.join(lines, "order_id", "left")
    df = df.join(t["payments"], "order_id", "left")
    df = df.join(t["reviews"], "order_id", "left")
    extra = [c for c in dict.fromkeys([*taken, *df.columns]) if c not in DETAIL_MASTER_COLUMNS]
    return df.select(*DETAIL_MASTER_COLUMNS, *extra)


DASHBOARD_EXTRACT_COLUMNS = (
    "order_id", "order_status", "order_purchase_timestamp", "customer_id", "customer_unique_id",
    "customer_state", "customer_city", "product_id", "product_category_name",
    "product_category_name_english", "price", "payment_type", "payment_value",
    "payment_installments", "review_score", "sentiment", "is_negative_review",
    "delivery_time_days", "is_delivered_clean", "freight_value", "item_total_value",
)


def dashboard_extract(detail: DataFrame) -> DataFrame:
    """The dashboard columns that exist, in list order; every row kept."""
    return detail.select(*[c for c in DASHBOARD_EXTRACT_COLUMNS if c in detail.columns])


def bi_table(master: DataFrame, complete_ids: bool = False) -> DataFrame:
    """The 72-column BI table: item master with fills, 11 derived features and stripped text.

    Fills: zero for missing delivery, review and payment measures,
    ``no_review`` for the dominant sentiment, ``unknown`` for every other
    missing text, ids included, so every row of the master stays. With
    ``complete_ids`` rows missing an order, customer or product id are left out instead.
    """
    if complete_ids:
        master = master.dropna(subset=["order_id", "customer_id", "product_id"])
    return strip_text(bi_features(fill_policy(master)))


def _with_clean_tables_sql() -> str:
    from marketlens.operators import cleaning, rollups

    return f"""
WITH orders AS ({cleaning.CLEAN_ORDERS_SQL}),
items AS ({cleaning.CLEAN_ORDER_LINES_SQL}),
products AS ({cleaning.CLEAN_PRODUCTS_SQL}),
customers AS ({cleaning.CLEAN_CUSTOMERS_SQL}),
payments AS ({cleaning.CLEAN_PAYMENTS_SQL}),
reviews AS ({cleaning.CLEAN_REVIEWS_SQL}),
translation AS ({cleaning.CLEAN_TRANSLATION_SQL}),
item_rollup AS ({rollups.ITEM_ROLLUP_SQL.format(source="items")}),
payment_rollup AS ({rollups.PAYMENT_ROLLUP_SQL.format(source="payments")}),
review_rollup AS ({rollups.REVIEW_ROLLUP_SQL.format(source="reviews")})
"""


def _item_master_select() -> str:
    cols = []
    for c in ITEM_MASTER_COLUMNS:
        if c == "product_category_name_english":
            cols.append("coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english")
        elif c == "delivery_delay_vs_estimate_days":
            cols.append(
                "CAST(floor(date_diff('microsecond', o.order_estimated_delivery_date, "
                "o.order_delivered_customer_date) / 86400000000) AS BIGINT) AS delivery_delay_vs_estimate_days"
            )
        elif c == "actual_delivery_days":
            cols.append(
                "CAST(floor(date_diff('microsecond', o.order_purchase_timestamp, "
                "o.order_delivered_customer_date) / 86400000000) AS BIGINT) AS actual_delivery_days"
            )
        elif c in ORDER_COLUMNS:
            cols.append(f"o.{c}")
        elif c in CUSTOMER_COLUMNS:
            cols.append(f"c.{c}")
        elif c in ITEM_COLUMNS:
            cols.append(f"i.{c}")
        elif c in PRODUCT_COLUMNS:
            cols.append(f"p.{c}")
        elif c in ITEM_ROLLUP_COLUMNS:
            cols.append(f"ir.{c}")
        elif c in PAYMENT_ROLLUP_COLUMNS:
            cols.append(f"pr.{c}")
        else:
            cols.append(f"rr.{c}")
    return ", ".join(cols)


# Reference SQL (DuckDB) of the item master over the raw extracts.
ITEM_MASTER_SQL = _with_clean_tables_sql() + f"""
SELECT DISTINCT {_item_master_select()}
FROM orders o
JOIN items i ON i.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN translation t ON t.product_category_name = p.product_category_name
LEFT JOIN item_rollup ir ON ir.order_id = o.order_id
LEFT JOIN payment_rollup pr ON pr.order_id = o.order_id
LEFT JOIN review_rollup rr ON rr.order_id = o.order_id
"""


def _bi_select() -> str:
    zero = set(ZERO_FILL)
    text = {
        "order_id", "customer_id", "order_status", "order_stage", "customer_unique_id",
        "customer_city", "customer_state", "state_city", "product_id", "seller_id",
        "product_category_name", "product_category_name_english", "dominant_payment_type",
        "dominant_sentiment",
    }
    edge = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
    cols = []
    for c in ITEM_MASTER_COLUMNS:
        if c in zero:
            cols.append(f"coalesce({c}, 0) AS {c}")
        elif c in text:
            default = "no_review" if c == "dominant_sentiment" else "unknown"
            cols.append(
                f"regexp_replace(coalesce({c}, '{default}'), '^{edge}+|{edge}+$', '', 'g') AS {c}"
            )
        else:
            cols.append(c)
    return ", ".join(cols)


# Reference SQL (DuckDB) of the BI table over the raw extracts.
BI_TABLE_SQL = f"""
WITH item_master AS ({ITEM_MASTER_SQL}),
f AS (SELECT {_bi_select()} FROM item_master)
SELECT *,
  order_items_total_value + order_items_total_freight AS order_total_with_freight,
  round_even(order_items_total_freight
             / CASE WHEN order_items_total_value = 0 THEN 1.0 ELSE order_items_total_value END
             * 100 * 100, 0) / 100 AS shipping_cost_percentage,
  max_item_price - min_item_price AS item_price_variance,
  coalesce(round_even(credit_card_payment_rows
             / CAST(CASE WHEN payment_row_count = 0 THEN 1 ELSE payment_row_count END AS DOUBLE)
             * 100 * 100, 0) / 100, 0) AS payment_concentration,
  order_item_count * distinct_sellers AS order_complexity,
  strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
  CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
  strftime(order_purchase_timestamp, '%Y-%m') AS order_month_str,
  CASE WHEN is_late_delivery = 0 THEN 'on_time' WHEN is_late_delivery = 1 THEN 'late'
       ELSE 'unknown' END AS delivery_performance,
  CASE WHEN avg_review_score > -0.1 AND avg_review_score <= 0 THEN 'no_review'
       WHEN avg_review_score > 0 AND avg_review_score <= 2 THEN 'poor'
       WHEN avg_review_score > 2 AND avg_review_score <= 3 THEN 'fair'
       WHEN avg_review_score > 3 AND avg_review_score <= 4 THEN 'good'
       WHEN avg_review_score > 4 AND avg_review_score <= 5 THEN 'excellent' END AS review_quality,
  CASE WHEN is_completed_order = 1 THEN 'completed' ELSE 'incomplete' END AS order_fulfillment
FROM f
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
"""


# Numeric columns of the item master (0/1 flags included), in table order.
ITEM_MASTER_NUMERIC = (
    "delivery_time_days", "is_delivered_clean", "is_completed_order", "is_late_delivery",
    "customer_zip_code_prefix", "order_item_id", "price", "freight_value", "item_total_value",
    "is_expensive_item", "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    "product_volume_cm3", "order_item_count", "distinct_products", "distinct_sellers",
    "order_items_total_value", "order_items_total_freight", "average_item_price",
    "average_item_freight", "max_item_price", "min_item_price", "total_payment_value",
    "payment_row_count", "payment_method_count", "average_payment_installments",
    "average_payment_value_per_installment", "credit_card_payment_rows", "full_payment_rows",
    "avg_review_score", "min_review_score", "max_review_score", "review_row_count",
    "negative_review_count", "delivery_delay_vs_estimate_days", "actual_delivery_days",
)


# Reference SQL (DuckDB) of the detail master over the raw extracts.
DETAIL_MASTER_SQL = _with_clean_tables_sql() + """
SELECT DISTINCT o.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       c.state_city, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
       i.freight_value, i.item_total_value, i.is_expensive_item, p.product_category_name,
       p.product_name_lenght, p.product_description_lenght, p.product_photos_qty, p.product_weight_g,
       p.product_length_cm, p.product_height_cm, p.product_width_cm, p.product_volume_cm3,
       pay.payment_sequential, pay.payment_type, pay.payment_installments, pay.payment_value,
       pay.payment_value_per_installment, pay.is_credit_card, pay.is_full_payment,
       r.review_id, r.review_score, r.review_comment_title, r.review_comment_message,
       r.review_creation_date, r.review_answer_timestamp, r.sentiment, r.is_negative_review,
       t.product_category_name_english
FROM orders o
LEFT JOIN items i ON i.order_id = o.order_id
LEFT JOIN payments pay ON pay.order_id = o.order_id
LEFT JOIN reviews r ON r.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN translation t ON t.product_category_name = p.product_category_name
"""

# Reference SQL (DuckDB) of the dashboard extract: every detail-master row, 21 columns.
DASHBOARD_EXTRACT_SQL = (
    f"SELECT {', '.join(DASHBOARD_EXTRACT_COLUMNS)} FROM ({DETAIL_MASTER_SQL})"
)
