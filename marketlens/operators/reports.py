"""Business reports over the item master.

Unless a report says otherwise it works at row grain, the reporting
convention of these figures: an
order with three lines counts three times and its payment total is added
once per line. Null group keys are dropped; a sum over no values is 0 and a
mean over no values is null. Money and means that are shown rounded are
accumulated as decimals first, so the rounding never depends on the order in
which partitions are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_avg, exact_sum, round2
from marketlens.operators.ranks import exact_quantiles


def _ranked(df: DataFrame, measure: str, key: str, rank_name: str) -> DataFrame:
    """Rank groups by ``measure`` descending, ties by ``key``; runs over the grouped result."""
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return df.withColumn(rank_name, F.row_number().over(w).cast("int"))


def _order_grain(master: DataFrame, key: str) -> DataFrame:
    """One row per (key, order): order-level measures taken once, not once per line."""
    return master.where(F.col(key).isNotNull()).groupBy(key, "order_id").agg(
        F.max("total_payment_value").alias("total_payment_value"),
        F.max("avg_review_score").alias("avg_review_score"),
        F.max("delivery_time_days").alias("delivery_time_days"),
    )


def state_report(master: DataFrame, grain: str = "row") -> DataFrame:
    """Per customer state: rows, average and total order payment, score and delivery days.

    ``grain="row"`` counts item rows and adds each order's payment once per
    line (the reporting convention); ``grain="order"`` counts each order
    once and adds its payment once.
    """
    rows = _order_grain(master, "customer_state") if grain == "order" else master
    grouped = (
        rows.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            round2(exact_avg("total_payment_value")).alias("avg_payment"),
            round2(exact_sum("total_payment_value")).alias("total_revenue"),
            round2(exact_avg("avg_review_score")).alias("avg_review_score"),
            round2(exact_avg("delivery_time_days")).alias("avg_delivery_days"),
        )
    )
    return _ranked(grouped, "order_count", "customer_state", "count_rank")


def category_report(master: DataFrame) -> DataFrame:
    """Per English category: rows, average price, total order payment, score and freight."""
    key = "product_category_name_english"
    grouped = (
        master.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            round2(exact_avg("price")).alias("avg_price"),
            round2(exact_sum("total_payment_value")).alias("total_revenue"),
            round2(exact_avg("avg_review_score")).alias("avg_review_score"),
            round2(exact_avg("freight_value")).alias("avg_freight"),
        )
    )
    return _ranked(grouped, "order_count", key, "count_rank")


def monthly_trend(master: DataFrame) -> DataFrame:
    """Per purchase month (``yyyy-MM``): rows, total and mean order payment, mean score."""
    ts = F.col("order_purchase_timestamp")
    return (
        master.where(ts.isNotNull())
        .groupBy(F.date_format(ts, "yyyy-MM").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            exact_sum("total_payment_value").alias("total_revenue"),
            exact_avg("total_payment_value").alias("avg_order_value"),
            exact_avg("avg_review_score").alias("avg_review_score"),
        )
    )


def latest_months(trend: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` latest months present in a monthly trend (a top-k), ascending."""
    return trend.orderBy(F.col("order_month").desc()).limit(n).orderBy("order_month")


def weekday_counts(master: DataFrame) -> DataFrame:
    """Rows per weekday of purchase, Monday = 0; weekdays without rows are absent."""
    ts = F.col("order_purchase_timestamp")
    return (
        master.where(ts.isNotNull())
        .groupBy(
            F.weekday(ts).cast("int").alias("day_of_week"),
            F.date_format(ts, "EEEE").alias("day_name"),
        )
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def hour_counts(master: DataFrame) -> DataFrame:
    """Rows per wall-clock hour of purchase."""
    ts = F.col("order_purchase_timestamp")
    return (
        master.where(ts.isNotNull())
        .groupBy(F.hour(ts).cast("int").alias("order_hour"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def customer_profile(master: DataFrame, grain: str = "row") -> DataFrame:
    """Per person (``customer_unique_id``): rows, distinct orders, spend and means.

    ``distinct_orders`` is an exact distinct count planned as a two-level
    aggregate, so a person with a huge share of rows is still spread over
    many tasks. ``grain="order"`` first reduces to one row per order, so
    ``order_count`` counts orders and spend adds each payment once.
    """
    rows = _order_grain(master, "customer_unique_id") if grain == "order" else master
    return (
        rows.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_distinct("order_id").alias("distinct_orders"),
            round2(exact_sum("total_payment_value")).alias("total_spent"),
            round2(exact_avg("total_payment_value")).alias("avg_order_value"),
            round2(exact_avg("avg_review_score")).alias("avg_review_score"),
            round2(exact_avg("delivery_time_days")).alias("avg_delivery_days"),
        )
    )


def repeat_rate(profile: DataFrame) -> DataFrame:
    """Persons, repeat persons and repeat share, by rows (the reporting convention) and by orders."""
    customers = F.count(F.lit(1))
    repeat_rows = F.count_if(F.col("order_count") > 1)
    repeat_orders = F.count_if(F.col("distinct_orders") > 1)
    return profile.agg(
        customers.alias("customers"),
        repeat_rows.alias("repeat_customers"),
        F.try_divide(repeat_rows.cast("double"), customers).alias("repeat_rate"),
        repeat_orders.alias("repeat_customers_orders"),
        F.try_divide(repeat_orders.cast("double"), customers).alias("repeat_rate_orders"),
    )


def order_frequency(profile: DataFrame) -> DataFrame:
    """Persons per ``order_count`` value."""
    return profile.groupBy("order_count").agg(F.count(F.lit(1)).alias("customers"))


def top_customers(profile: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` persons with the highest total spent (a distributed top-k), ranked."""
    top = profile.orderBy(F.col("total_spent").desc(), F.col("customer_unique_id").asc()).limit(k)
    ranked = _ranked(top, "total_spent", "customer_unique_id", "spend_rank")
    return ranked.select(
        "customer_unique_id", "spend_rank", "order_count", "distinct_orders", "total_spent",
        "avg_order_value", "avg_review_score", "avg_delivery_days",
    )


def _summary_by(
    df: DataFrame, key: str, value: str, names: Sequence[str], count_name: str
) -> DataFrame:
    """Count, rounded mean, median and sample std of ``value`` per ``key``."""
    mean_name, median_name, std_name = names
    stats = df.groupBy(key).agg(
        F.count(value).alias(count_name),
        exact_avg(value).alias(mean_name),
        F.stddev_samp(value).alias(std_name),
    )
    med = exact_quantiles(df, value, {median_name: 0.5}, keys=[key])
    out = stats.join(med, key, "left")
    return out.select(
        key,
        count_name,
        round2(mean_name).alias(mean_name),
        round2(median_name).alias(median_name),
        round2(std_name).alias(std_name),
    )


def price_by_score(master: DataFrame) -> DataFrame:
    """Mean, median and sample std of price per exact average review score above 0."""
    rows = master.where(F.col("avg_review_score") > 0).select("avg_review_score", "price")
    return _summary_by(
        rows, "avg_review_score", "price", ("mean_price", "median_price", "std_price"), "n"
    ).select("avg_review_score", "n", "mean_price", "median_price", "std_price")


def delivery_by_score(master: DataFrame) -> DataFrame:
    """Mean, median and sample std of delivery days per score, positive score and days only."""
    rows = master.where(
        (F.col("avg_review_score") > 0) & (F.col("delivery_time_days") > 0)
    ).select("avg_review_score", F.col("delivery_time_days").cast("double"))
    return _summary_by(
        rows, "avg_review_score", "delivery_time_days",
        ("mean_days", "median_days", "std_days"), "n",
    ).select("avg_review_score", "n", "mean_days", "median_days", "std_days")


def value_by_payment_type(master: DataFrame) -> DataFrame:
    """Mean, median and count of order payment value per dominant payment type."""
    key, value = "dominant_payment_type", "total_payment_value"
    rows = master.where(F.col(key).isNotNull()).select(key, value)
    stats = rows.groupBy(key).agg(
        round2(exact_avg(value)).alias("mean_value"), F.count(value).alias("value_count")
    )
    med = exact_quantiles(rows, value, {"median_value": 0.5}, keys=[key])
    return stats.join(med, key, "left").select(
        key, "mean_value", round2("median_value").alias("median_value"), "value_count"
    )


def business_overview(master: DataFrame) -> DataFrame:
    """Headline figures: distinct orders and persons, revenue at row and order grain, means.

    Rows are first reduced per order (one shuffle by ``order_id``), keeping
    the row-grain partial sums, so the order-grain revenue needs no second pass.
    """
    per_order = (
        master.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            exact_sum("total_payment_value").alias("_pay_rows"),
            F.count("total_payment_value").alias("_pay_n"),
            F.max("total_payment_value").alias("_pay_once"),
            F.sum(F.col("avg_review_score").try_cast("decimal(38,12)")).alias("_score_sum"),
            F.count("avg_review_score").alias("_score_n"),
            F.sum("delivery_time_days").alias("_days_sum"),
            F.count("delivery_time_days").alias("_days_n"),
        )
    )
    totals = per_order.agg(
        F.count(F.lit(1)).alias("total_orders"),
        exact_sum("_pay_rows").alias("total_revenue"),
        exact_sum("_pay_once").alias("total_revenue_orders"),
        F.try_divide(exact_sum("_pay_rows"), F.sum("_pay_n")).alias("avg_order_value"),
        F.try_divide(F.sum("_score_sum"), F.sum("_score_n")).cast("double").alias("avg_review_score"),
        F.try_divide(F.sum("_days_sum").cast("double"), F.sum("_days_n")).alias("avg_delivery_days"),
    )
    persons = master.agg(F.count_distinct("customer_unique_id")).scalar()
    return totals.select(
        "total_orders", persons.alias("total_customers"), "total_revenue", "total_revenue_orders",
        "avg_order_value", "avg_review_score", "avg_delivery_days",
    )


LEADER_COLUMNS = (
    ("category", "product_category_name_english"),
    ("state", "customer_state"),
    ("payment_type", "dominant_payment_type"),
)
VALUE_COUNT_COLUMNS = (
    "order_status", "customer_state", "product_category_name_english", "dominant_payment_type",
    "dominant_sentiment", "order_stage",
)


def _long_counts(master: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows per (label, non-null value) for several columns in one aggregation."""
    pairs = F.array(
        *[F.struct(F.lit(label).alias("_label"), F.col(c).cast("string").alias("value"))
          for label, c in columns]
    )
    return (
        master.select(F.explode(pairs).alias("_p"))
        .select("_p._label", "_p.value")
        .where(F.col("value").isNotNull())
        .groupBy("_label", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def value_counts(master: DataFrame, columns: Sequence[str] = VALUE_COUNT_COLUMNS, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values of each column, ties by value; ranked from 1."""
    counts = _long_counts(master, [(c, c) for c in columns])
    w = Window.partitionBy("_label").orderBy(F.col("row_count").desc(), F.col("value").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(F.col("_label").alias("column_name"), "value", "row_count", "rank")
    )


def leaders(master: DataFrame) -> DataFrame:
    """Most frequent English category, customer state and dominant payment type."""
    top = value_counts(master, [c for _, c in LEADER_COLUMNS], k=1)
    labels = master.sparkSession.createDataFrame(
        [(m, c) for m, c in LEADER_COLUMNS], "measure string, column_name string"
    )
    return labels.join(top, "column_name", "left").select(
        "measure", "value", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


# Reference SQL (DuckDB) of the reports, each over the item master built by
# ``ITEM_MASTER_SQL``; half-to-even rounding of x * 100 as in ``round2``.
def _on_master(body: str) -> str:
    from marketlens.operators.masters import ITEM_MASTER_SQL

    return f"WITH item_master AS ({ITEM_MASTER_SQL})\n{body}"


def _r2(expr: str) -> str:
    return f"round_even(CAST(({expr}) AS DOUBLE) * 100, 0) / 100"


def _dec(col: str) -> str:
    return f"CAST({col} AS DECIMAL(38, 12))"


STATE_REPORT_SQL = _on_master(f"""
, g AS (
  SELECT customer_state, count(*) AS order_count,
         {_r2(f'avg({_dec("total_payment_value")})')} AS avg_payment,
         {_r2(f'coalesce(sum({_dec("total_payment_value")}), 0)')} AS total_revenue,
         {_r2(f'avg({_dec("avg_review_score")})')} AS avg_review_score,
         {_r2(f'avg({_dec("delivery_time_days")})')} AS avg_delivery_days
  FROM item_master WHERE customer_state IS NOT NULL GROUP BY customer_state
)
SELECT *, CAST(row_number() OVER (ORDER BY order_count DESC, customer_state) AS INTEGER) AS count_rank
FROM g
""")

CATEGORY_REPORT_SQL = _on_master(f"""
, g AS (
  SELECT product_category_name_english, count(*) AS order_count,
         {_r2(f'avg({_dec("price")})')} AS avg_price,
         {_r2(f'coalesce(sum({_dec("total_payment_value")}), 0)')} AS total_revenue,
         {_r2(f'avg({_dec("avg_review_score")})')} AS avg_review_score,
         {_r2(f'avg({_dec("freight_value")})')} AS avg_freight
  FROM item_master WHERE product_category_name_english IS NOT NULL
  GROUP BY product_category_name_english
)
SELECT *, CAST(row_number() OVER (ORDER BY order_count DESC, product_category_name_english) AS INTEGER)
         AS count_rank
FROM g
""")

MONTHLY_TREND_SQL = _on_master("""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, count(*) AS order_count,
       coalesce(sum(total_payment_value), 0) AS total_revenue,
       avg(total_payment_value) AS avg_order_value, avg(avg_review_score) AS avg_review_score
FROM item_master WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
""")

LATEST_MONTHS_SQL = f"""
SELECT * FROM ({MONTHLY_TREND_SQL}) ORDER BY order_month DESC LIMIT 12
"""

WEEKDAY_COUNTS_SQL = _on_master("""
SELECT CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS day_of_week,
       dayname(order_purchase_timestamp) AS day_name, count(*) AS row_count
FROM item_master WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
""")

HOUR_COUNTS_SQL = _on_master("""
SELECT CAST(hour(order_purchase_timestamp) AS INTEGER) AS order_hour, count(*) AS row_count
FROM item_master WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
""")

_PROFILE_BODY = f"""
SELECT customer_unique_id, count(*) AS order_count, count(DISTINCT order_id) AS distinct_orders,
       {_r2(f'coalesce(sum({_dec("total_payment_value")}), 0)')} AS total_spent,
       {_r2(f'avg({_dec("total_payment_value")})')} AS avg_order_value,
       {_r2(f'avg({_dec("avg_review_score")})')} AS avg_review_score,
       {_r2(f'avg({_dec("delivery_time_days")})')} AS avg_delivery_days
FROM item_master WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
"""

CUSTOMER_PROFILE_SQL = _on_master(_PROFILE_BODY)

REPEAT_RATE_SQL = _on_master(f"""
, p AS ({_PROFILE_BODY})
SELECT count(*) AS customers, count(*) FILTER (WHERE order_count > 1) AS repeat_customers,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE order_count > 1) / count(*) END AS repeat_rate,
       count(*) FILTER (WHERE distinct_orders > 1) AS repeat_customers_orders,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE distinct_orders > 1) / count(*) END
         AS repeat_rate_orders
FROM p
""")

ORDER_FREQUENCY_SQL = _on_master(f"""
, p AS ({_PROFILE_BODY})
SELECT order_count, count(*) AS customers FROM p GROUP BY order_count
""")

TOP_CUSTOMERS_SQL = _on_master(f"""
, p AS ({_PROFILE_BODY})
SELECT customer_unique_id,
       CAST(row_number() OVER (ORDER BY total_spent DESC, customer_unique_id) AS INTEGER) AS spend_rank,
       order_count, distinct_orders, total_spent, avg_order_value, avg_review_score, avg_delivery_days
FROM p ORDER BY total_spent DESC, customer_unique_id LIMIT 10
""")


def _summary_sql(key: str, value: str, names: tuple[str, str, str], where: str) -> str:
    mean, median, std = names
    return _on_master(f"""
SELECT {key}, count({value}) AS n, {_r2(f'avg({_dec(value)})')} AS {mean},
       {_r2(f'quantile_cont({value}, 0.5)')} AS {median},
       {_r2(f'stddev_samp({value})')} AS {std}
FROM item_master WHERE {where} GROUP BY {key}
""")


PRICE_BY_SCORE_SQL = _summary_sql(
    "avg_review_score", "price", ("mean_price", "median_price", "std_price"), "avg_review_score > 0"
)
DELIVERY_BY_SCORE_SQL = _summary_sql(
    "avg_review_score", "delivery_time_days", ("mean_days", "median_days", "std_days"),
    "avg_review_score > 0 AND delivery_time_days > 0",
)

VALUE_BY_PAYMENT_TYPE_SQL = _on_master(f"""
SELECT dominant_payment_type, {_r2(f'avg({_dec("total_payment_value")})')} AS mean_value,
       {_r2('quantile_cont(total_payment_value, 0.5)')} AS median_value,
       count(total_payment_value) AS value_count
FROM item_master WHERE dominant_payment_type IS NOT NULL GROUP BY dominant_payment_type
""")

BUSINESS_OVERVIEW_SQL = _on_master("""
SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_unique_id) AS total_customers,
       coalesce(sum(total_payment_value), 0) AS total_revenue,
       (SELECT coalesce(sum(v), 0) FROM (SELECT max(total_payment_value) AS v FROM item_master
                                         WHERE order_id IS NOT NULL GROUP BY order_id))
         AS total_revenue_orders,
       avg(total_payment_value) AS avg_order_value, avg(avg_review_score) AS avg_review_score,
       avg(delivery_time_days) AS avg_delivery_days
FROM item_master
""")

VALUE_COUNTS_SQL = _on_master(
    ", c AS ("
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS row_count "
        f"FROM item_master WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in VALUE_COUNT_COLUMNS
    )
    + """)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) AS INTEGER)
           AS rank
  FROM c
) WHERE rank <= 10
"""
)

LEADERS_SQL = _on_master(
    ", c AS ("
    + "\nUNION ALL\n".join(
        f"SELECT '{m}' AS measure, CAST({c} AS VARCHAR) AS value, count(*) AS row_count "
        f"FROM item_master WHERE {c} IS NOT NULL GROUP BY {c}"
        for m, c in LEADER_COLUMNS
    )
    + "), top AS (SELECT measure, first(value ORDER BY row_count DESC, value) AS value, "
    "max(row_count) AS row_count FROM c GROUP BY measure), names AS ("
    + " UNION ALL ".join(f"SELECT '{m}' AS measure" for m, _ in LEADER_COLUMNS)
    + ")\nSELECT names.measure, top.value, coalesce(top.row_count, 0) AS row_count "
    "FROM names LEFT JOIN top USING (measure)"
)
