"""Products that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.cleaning import CLEAN_ORDER_LINES_SQL


def baskets(lines: DataFrame) -> DataFrame:
    """``(order_id, product_id)``: each product of an order once, however many lines or pieces."""
    return lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()


def bought_together(held: DataFrame) -> DataFrame:
    """Every pair of products that some order holds, and how much more often than chance.

    ``held`` comes from :func:`baskets`; it is read four times, so it should be
    a written table. Pairs are formed within single orders only and counted
    before they are shuffled. ``lift`` above 1 means more often than chance.
    """
    with_b = held.withColumnRenamed("product_id", "product_b")
    pairs = (
        held.withColumnRenamed("product_id", "product_a").join(with_b, "order_id").where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    single = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(F.count_distinct("order_id").cast("double")).scalar()
    return (
        pairs.join(single.toDF("product_a", "orders_a"), "product_a").join(single.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, product_id FROM ({CLEAN_ORDER_LINES_SQL})),
single AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
"""
