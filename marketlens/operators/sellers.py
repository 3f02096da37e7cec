"""Seller-side view of the marketplace: how lines, revenue and lateness spread over sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_avg, exact_sum


def seller_report(lines: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: lines, distinct orders, item revenue, freight, late share and share of lines.

    Inputs are cleaned order lines, orders and sellers. Lines join orders on
    ``order_id`` for the delivery outcome and sellers on ``seller_id`` for
    the seller's place; lines without a seller are left out. One seller may
    hold a large share of all lines: the aggregation is partial before its
    shuffle and the distinct order count is two-level, so no task gathers
    that seller's lines. ``line_share`` is the seller's lines over all lines
    with a seller, in percent.
    """
    outcome = orders.select("order_id", "is_delivered_clean", "is_late_delivery")
    rows = lines.where(F.col("seller_id").isNotNull()).join(outcome, "order_id", "left")
    per_seller = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        exact_sum("price").alias("item_revenue"),
        exact_avg("freight_value").alias("avg_freight"),
        F.count_if(F.col("is_delivered_clean") == 1).alias("delivered_lines"),
        F.count_if(F.col("is_late_delivery") == 1).alias("late_lines"),
    )
    place = sellers.select("seller_id", "seller_state", "seller_city").dropDuplicates(["seller_id"])
    total = per_seller.agg(F.sum("line_count")).scalar()
    return (
        per_seller.join(place, "seller_id", "left")
        .select(
            "seller_id", "seller_state", "seller_city", "line_count", "order_count",
            "item_revenue", "avg_freight",
            F.try_divide(F.col("late_lines") * 100.0, F.col("delivered_lines")).alias("pct_late"),
            (F.col("line_count") * 100.0 / total).alias("line_share"),
        )
    )
