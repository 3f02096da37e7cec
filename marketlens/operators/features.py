"""Row-level features of the cleaned tables and the BI table.

Each function adds (or replaces) named columns in one projection; existing
columns keep their place and new ones are appended in the order listed. A
0/1 flag is 0 when its condition is null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions.numeric import flag, round2, whole_days


def with_columns(df: DataFrame, new: Mapping[str, Column]) -> DataFrame:
    """Replace existing columns in place and append new ones, in one projection."""
    cols = [new[c].alias(c) if c in new else F.col(c) for c in df.columns]
    cols += [expr.alias(name) for name, expr in new.items() if name not in df.columns]
    return df.select(*cols)


def _col(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def delivery_time(orders: DataFrame) -> DataFrame:
    """``delivery_time_days``: floored days from purchase to delivery; null if negative."""
    days = whole_days(
        _col(orders, "order_purchase_timestamp", "timestamp_ntz"),
        _col(orders, "order_delivered_customer_date", "timestamp_ntz"),
    )
    return with_columns(orders, {"delivery_time_days": F.when(days >= 0, days)})


def order_stage(orders: DataFrame) -> DataFrame:
    """``is_delivered_clean``, ``order_stage`` (furthest step with a time), ``is_completed_order``."""
    delivered = _col(orders, "order_delivered_customer_date", "timestamp_ntz")
    stage = (
        F.when(delivered.isNotNull(), "delivered")
        .when(_col(orders, "order_delivered_carrier_date", "timestamp_ntz").isNotNull(),
              "shipped_not_delivered")
        .when(_col(orders, "order_approved_at", "timestamp_ntz").isNotNull(), "approved_not_shipped")
        .otherwise("created_only")
    )
    return with_columns(
        orders,
        {
            "is_delivered_clean": flag(delivered.isNotNull()),
            "order_stage": stage,
            "is_completed_order": flag(stage == "delivered"),
        },
    )


def late_flag(df: DataFrame) -> DataFrame:
    """``is_late_delivery``: delivered after the estimate, on full timestamps."""
    delivered = _col(df, "order_delivered_customer_date", "timestamp_ntz")
    estimated = _col(df, "order_estimated_delivery_date", "timestamp_ntz")
    return with_columns(df, {"is_late_delivery": flag(delivered > estimated)})


def delivery_delay(master: DataFrame) -> DataFrame:
    """Floored ``delivery_delay_vs_estimate_days`` and ``actual_delivery_days``, negatives kept."""
    delivered = F.col("order_delivered_customer_date")
    return with_columns(
        master,
        {
            "delivery_delay_vs_estimate_days": whole_days("order_estimated_delivery_date", delivered),
            "actual_delivery_days": whole_days("order_purchase_timestamp", delivered),
        },
    )


def item_total(items: DataFrame) -> DataFrame:
    """``item_total_value`` = price + freight, nulls taken as 0."""
    return with_columns(
        items,
        {
            "item_total_value": F.coalesce(F.col("price"), F.lit(0.0))
            + F.coalesce(F.col("freight_value"), F.lit(0.0)),
        },
    )


def product_volume(products: DataFrame) -> DataFrame:
    """``product_volume_cm3`` = length x height x width, nulls as 0; null if a column is absent."""
    dims = ("product_length_cm", "product_height_cm", "product_width_cm")
    if all(c in products.columns for c in dims):
        volume = F.lit(1.0)
        for c in dims:
            volume = volume * F.coalesce(F.col(c), F.lit(0.0))
    else:
        volume = F.lit(None).cast("double")
    return with_columns(products, {"product_volume_cm3": volume})


def installment_value(payments: DataFrame) -> DataFrame:
    """``payment_value_per_installment``; the full value when installments are 0 or null."""
    n, v = F.col("payment_installments"), F.col("payment_value")
    return with_columns(
        payments,
        {"payment_value_per_installment": F.when(n.isNotNull() & (n != 0), v / n).otherwise(v)},
    )


def payment_flags(payments: DataFrame) -> DataFrame:
    """``is_credit_card`` (normalized type is credit_card) and ``is_full_payment`` (one installment)."""
    return with_columns(
        payments,
        {
            "is_credit_card": flag(F.col("payment_type") == "credit_card"),
            "is_full_payment": flag(F.col("payment_installments") == 1),
        },
    )


def review_sentiment(reviews: DataFrame) -> DataFrame:
    """``sentiment`` (>= 4 positive, 3 neutral, else negative) and ``is_negative_review`` (<= 2)."""
    score = F.col("review_score")
    return with_columns(
        reviews,
        {
            "sentiment": F.when(score >= 4, "positive").when(score == 3, "neutral").otherwise("negative"),
            "is_negative_review": flag(score <= 2),
        },
    )


# Fill policy of the BI table: measures of missing deliveries, reviews and
# payments become 0; the five order timestamps stay null.
ZERO_FILL = (
    "delivery_time_days", "delivery_delay_vs_estimate_days", "actual_delivery_days",
    "avg_review_score", "min_review_score", "max_review_score", "review_row_count",
    "negative_review_count", "total_payment_value", "payment_row_count", "payment_method_count",
    "average_payment_installments", "average_payment_value_per_installment",
    "credit_card_payment_rows", "full_payment_rows",
)


def fill_policy(master: DataFrame) -> DataFrame:
    """Zero for missing measures, ``no_review`` for the dominant sentiment, ``unknown`` for other text."""
    fills = {c: F.coalesce(F.col(c), F.lit(0)) for c in ZERO_FILL if c in master.columns}
    for f in master.schema.fields:
        if isinstance(f.dataType, StringType):
            default = "no_review" if f.name == "dominant_sentiment" else "unknown"
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(default))
    return with_columns(master, fills)


def bi_features(master: DataFrame) -> DataFrame:
    """The eleven BI features, appended in order.

    Order total with freight (adding freight to a total that already holds
    it, a long-standing report definition), shipping cost share, item price
    range, card share of payment rows, items x sellers, month and year keys,
    and delivery, review-quality and fulfilment labels.
    """
    value, freight = F.col("order_items_total_value"), F.col("order_items_total_freight")
    rows = F.col("payment_row_count")
    score = F.col("avg_review_score")
    purchase = F.col("order_purchase_timestamp")
    late = F.col("is_late_delivery")
    return with_columns(
        master,
        {
            "order_total_with_freight": value + freight,
            "shipping_cost_percentage": round2(
                freight / F.when(value == 0, F.lit(1.0)).otherwise(value) * 100
            ),
            "item_price_variance": F.col("max_item_price") - F.col("min_item_price"),
            "payment_concentration": F.coalesce(
                round2(
                    F.col("credit_card_payment_rows")
                    / F.when(rows == 0, F.lit(1)).otherwise(rows).cast("double") * 100
                ),
                F.lit(0.0),
            ),
            "order_complexity": F.col("order_item_count") * F.col("distinct_sellers"),
            "order_month": F.date_format(purchase, "yyyy-MM"),
            "order_year": F.year(purchase),
            "order_month_str": F.date_format(purchase, "yyyy-MM"),
            "delivery_performance": F.when(late == 0, "on_time").when(late == 1, "late")
            .otherwise("unknown"),
            "review_quality": F.when((score > -0.1) & (score <= 0), "no_review")
            .when((score > 0) & (score <= 2), "poor")
            .when((score > 2) & (score <= 3), "fair")
            .when((score > 3) & (score <= 4), "good")
            .when((score > 4) & (score <= 5), "excellent"),
            "order_fulfillment": F.when(F.col("is_completed_order") == 1, "completed")
            .otherwise("incomplete"),
        },
    )
