"""Per-order rollups of order lines, payments and reviews.

Each rollup is one ``groupBy("order_id")``. Those of payments and reviews
aggregate before their shuffle, so only one partial row per order and
partition is sent. Lines are shuffled once, by order; distinct products and
sellers are then counted by their first lines, so no per-order set is gathered.
The payment-method count collects the set of payment types, which is bounded
by the handful of types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_avg, exact_sum

ITEM_ROLLUP_COLUMNS = (
    "order_item_count", "distinct_products", "distinct_sellers", "order_items_total_value",
    "order_items_total_freight", "average_item_price", "average_item_freight", "max_item_price",
    "min_item_price",
)


def group_mode(col: str) -> Column:
    """Most frequent non-null value; ties go to the smallest; null when none."""
    return F.mode(col, deterministic=True)


def _sum_or_zero(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0))


def _first_of(col: str) -> Column:
    """Marks one line for each value that a column has within an order."""
    return F.col(col).isNotNull() & (F.row_number().over(Window.partitionBy("order_id", col).orderBy(col)) == 1)


def item_rollup(items: DataFrame) -> DataFrame:
    """Per order: line count, distinct products and sellers, totals and price statistics.

    Input is cleaned order lines; ``order_items_total_value`` already includes
    freight.
    """
    return (
        items.where(F.col("order_id").isNotNull())
        .repartition("order_id")
        .withColumns({"_new_product": _first_of("product_id"), "_new_seller": _first_of("seller_id")})
        .groupBy("order_id")
        .agg(
            F.count("order_item_id").alias("order_item_count"),
            F.count_if("_new_product").alias("distinct_products"),
            F.count_if("_new_seller").alias("distinct_sellers"),
            exact_sum("item_total_value").alias("order_items_total_value"),
            exact_sum("freight_value").alias("order_items_total_freight"),
            exact_avg("price").alias("average_item_price"),
            exact_avg("freight_value").alias("average_item_freight"),
            F.max("price").alias("max_item_price"),
            F.min("price").alias("min_item_price"),
        )
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: totals, row and method counts, dominant type, averages and flag counts."""
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            exact_sum("payment_value").alias("total_payment_value"),
            F.count(F.lit(1)).alias("payment_row_count"),
            F.size(F.collect_set("payment_type")).cast("bigint").alias("payment_method_count"),
            group_mode("payment_type").alias("dominant_payment_type"),
            F.avg("payment_installments").alias("average_payment_installments"),
            exact_avg("payment_value_per_installment").alias("average_payment_value_per_installment"),
            _sum_or_zero("is_credit_card").cast("bigint").alias("credit_card_payment_rows"),
            _sum_or_zero("is_full_payment").cast("bigint").alias("full_payment_rows"),
        )
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: score mean, min and max, review and negative counts, dominant sentiment."""
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.avg("review_score").alias("avg_review_score"),
            F.min("review_score").alias("min_review_score"),
            F.max("review_score").alias("max_review_score"),
            F.count(F.lit(1)).alias("review_row_count"),
            _sum_or_zero("is_negative_review").cast("bigint").alias("negative_review_count"),
            group_mode("sentiment").alias("dominant_sentiment"),
        )
    )


# Reference SQL (DuckDB) of the rollups; ``{source}`` names a relation of
# cleaned rows. The dominant value is the most frequent one, ties to the
# smallest by code point.
ITEM_ROLLUP_SQL = """
SELECT order_id, count(order_item_id) AS order_item_count,
       count(DISTINCT product_id) AS distinct_products, count(DISTINCT seller_id) AS distinct_sellers,
       coalesce(CAST(sum(CAST(item_total_value AS DECIMAL(38, 12))) AS DOUBLE), 0) AS order_items_total_value,
       coalesce(CAST(sum(CAST(freight_value AS DECIMAL(38, 12))) AS DOUBLE), 0) AS order_items_total_freight,
       CAST(avg(CAST(price AS DECIMAL(38, 12))) AS DOUBLE) AS average_item_price,
       CAST(avg(CAST(freight_value AS DECIMAL(38, 12))) AS DOUBLE) AS average_item_freight,
       max(price) AS max_item_price, min(price) AS min_item_price
FROM {source} WHERE order_id IS NOT NULL GROUP BY order_id
"""

PAYMENT_ROLLUP_SQL = """
SELECT a.order_id, total_payment_value, payment_row_count, payment_method_count,
       m.dominant_payment_type, average_payment_installments, average_payment_value_per_installment,
       credit_card_payment_rows, full_payment_rows
FROM (
  SELECT order_id,
         coalesce(CAST(sum(CAST(payment_value AS DECIMAL(38, 12))) AS DOUBLE), 0) AS total_payment_value,
         count(*) AS payment_row_count, count(DISTINCT payment_type) AS payment_method_count,
         avg(payment_installments) AS average_payment_installments,
         CAST(avg(CAST(payment_value_per_installment AS DECIMAL(38, 12))) AS DOUBLE)
           AS average_payment_value_per_installment,
         CAST(coalesce(sum(is_credit_card), 0) AS BIGINT) AS credit_card_payment_rows,
         CAST(coalesce(sum(is_full_payment), 0) AS BIGINT) AS full_payment_rows
  FROM {source} WHERE order_id IS NOT NULL GROUP BY order_id
) a LEFT JOIN (
  SELECT order_id, first(payment_type ORDER BY n DESC, payment_type) AS dominant_payment_type
  FROM (SELECT order_id, payment_type, count(*) AS n FROM {source}
        WHERE order_id IS NOT NULL AND payment_type IS NOT NULL GROUP BY order_id, payment_type)
  GROUP BY order_id
) m ON a.order_id = m.order_id
"""

REVIEW_ROLLUP_SQL = """
SELECT a.order_id, avg_review_score, min_review_score, max_review_score, review_row_count,
       negative_review_count, m.dominant_sentiment
FROM (
  SELECT order_id, avg(review_score) AS avg_review_score, min(review_score) AS min_review_score,
         max(review_score) AS max_review_score, count(*) AS review_row_count,
         CAST(coalesce(sum(is_negative_review), 0) AS BIGINT) AS negative_review_count
  FROM {source} WHERE order_id IS NOT NULL GROUP BY order_id
) a LEFT JOIN (
  SELECT order_id, first(sentiment ORDER BY n DESC, sentiment) AS dominant_sentiment
  FROM (SELECT order_id, sentiment, count(*) AS n FROM {source}
        WHERE order_id IS NOT NULL AND sentiment IS NOT NULL GROUP BY order_id, sentiment)
  GROUP BY order_id
) m ON a.order_id = m.order_id
"""


def _rollup_sql(template: str, cleaned: str) -> str:
    return template.format(source=f"({cleaned})")


def _item_rollup_sql() -> str:
    from marketlens.operators.cleaning import CLEAN_ORDER_LINES_SQL

    return _rollup_sql(ITEM_ROLLUP_SQL, CLEAN_ORDER_LINES_SQL)


def _payment_rollup_sql() -> str:
    from marketlens.operators.cleaning import CLEAN_PAYMENTS_SQL

    return _rollup_sql(PAYMENT_ROLLUP_SQL, CLEAN_PAYMENTS_SQL)


def _review_rollup_sql() -> str:
    from marketlens.operators.cleaning import CLEAN_REVIEWS_SQL

    return _rollup_sql(REVIEW_ROLLUP_SQL, CLEAN_REVIEWS_SQL)


# Reference SQL (DuckDB) of the three rollups over the raw extracts.
ITEM_ROLLUP_FULL_SQL = _item_rollup_sql()
PAYMENT_ROLLUP_FULL_SQL = _payment_rollup_sql()
REVIEW_ROLLUP_FULL_SQL = _review_rollup_sql()
