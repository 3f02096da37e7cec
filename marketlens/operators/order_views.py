"""Reports that count every order once, whatever its number of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_avg, exact_sum, whole_days

_ENGLISH = "product_category_name_english"


def order_categories(lines: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """``(order_id, product_category_name_english)``: the categories each order has lines in, once each.

    A line without a product, or without an English name for it, is in ``unknown``;
    a category with several English names counts as each of them.
    """
    names = translation.where(F.col(_ENGLISH).isNotNull()).select("product_category_name", _ENGLISH).distinct()
    named = products.select("product_id", "product_category_name").join(names, "product_category_name").select(
        "product_id", _ENGLISH).distinct()
    return (
        lines.where(F.col("order_id").isNotNull()).select("order_id", "product_id")
        .join(named, "product_id", "left")
        .select("order_id", F.coalesce(_ENGLISH, F.lit("unknown")).alias(_ENGLISH))
        .distinct()
    )


def category_delivery_report(orders: DataFrame, categories: DataFrame) -> DataFrame:
    """Per English category: delivered, late and punctual orders, actual and estimated days.

    ``categories`` comes from :func:`order_categories`.
    """
    late = F.count_if(F.col("is_late_delivery") == 1)
    delivered = orders.where(F.col("is_delivered_clean") == 1).select(
        "order_id", "is_late_delivery", "delivery_time_days",
        whole_days("order_purchase_timestamp", "order_estimated_delivery_date").alias("estimated_days"),
    )
    return categories.join(delivered, "order_id").groupBy(_ENGLISH).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        late.alias("late_orders"),
        (F.count(F.lit(1)) - late).alias("on_time_orders"),
        (late * 100.0 / F.count(F.lit(1))).alias("pct_late"),
        F.avg("delivery_time_days").alias("avg_actual_days"),
        F.avg("estimated_days").alias("avg_estimated_days"),
    )


def order_value_report(orders: DataFrame, categories: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders, revenue, order value and score per category, purchase month and payment type.

    ``payments`` and ``reviews`` are the per-order rollups. An order counts fully in each of its categories.
    """
    group = lambda name, value: F.struct(F.lit(name).alias("dimension"), F.col(value).cast("string").alias("group_value"))
    own = categories.groupBy("order_id").agg(F.collect_list(group("category", _ENGLISH)).alias("groups"))
    rows = (
        orders.select("order_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"))
        .join(own, "order_id")
        .join(payments.select("order_id", "total_payment_value", "dominant_payment_type"), "order_id", "left")
        .join(reviews.select("order_id", "avg_review_score"), "order_id", "left")
    )
    groups = F.concat("groups", F.array(group("month", "month"), group("payment_type", "dominant_payment_type")))
    return (
        rows.select("total_payment_value", "avg_review_score", F.inline(groups))
        .where(F.col("group_value").isNotNull())
        .groupBy("dimension", "group_value")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            exact_sum("total_payment_value").alias("total_revenue"),
            exact_avg("total_payment_value").alias("avg_order_value"),
            exact_avg("avg_review_score").alias("avg_review_score"),
        )
    )


def cohort_retention(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: who orders again, how often, and for how much.

    Orders are summed per person and month before they meet their cohort, so
    a person with very many orders is spread over the tasks. Customers
    without a person id count as one person.
    """
    month = F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1
    persons = customers.groupBy("customer_id").agg(F.coalesce(F.min("customer_unique_id"), F.lit("")).alias("person"))
    active = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "customer_id", month.alias("month"))
        .join(persons, "customer_id")
        .join(payments.select("order_id", "total_payment_value"), "order_id", "left")
        .groupBy("person", "month")
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum("total_payment_value").alias("revenue"))
    )
    first = active.groupBy("person").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    grouped = active.join(first, "person").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), exact_sum("revenue").alias("revenue"))
    year, part = F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1
    return grouped.join(sizes, "cohort").select(
        F.format_string("%04d-%02d", year, part).alias("cohort_month"), F.col("months_since").cast("int").alias("months_since"),
        "cohort_customers", "active_customers", "orders", "revenue",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )
