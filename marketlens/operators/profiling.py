"""Data-quality profiles and distribution summaries.

Wide profiles run over a (column, value) long form, so generated code stays
small: moments are one aggregate per column, and exact quantiles come from
:mod:`marketlens.operators.ranks`, which shuffles counts and not the values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from marketlens.operators.ranks import quantiles_from_counts, quantiles_of_few, value_counts_of


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of numeric columns (0/1 flags included), in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _wide_to_long(row: DataFrame, columns: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Turn a one-row frame with ``<stat>__<i>`` columns into one row per column."""
    structs = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(i).alias("_pos"),
            *[F.col(f"{s}__{i}").alias(s) for s in stats],
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) rows for the non-null, non-NaN values of ``columns``."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
          for c in columns]
    )
    return (
        df.select(F.explode(pairs).alias("_p"))
        .select("_p.column_name", "_p.value")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def table_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns and null cells of each table (one aggregate per table, unioned)."""
    parts = []
    for name, df in tables.items():
        nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                nulls.cast("bigint").alias("null_cells"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeats of each table; nulls equal nulls and NaN equals NaN."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_rows"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, type and non-null count of every column."""
    cols = df.columns
    row = df.agg(*[F.count(c).alias(f"non_null_count__{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    long = _wide_to_long(row, cols, ["non_null_count"])
    type_col = F.element_at(
        F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))]), F.col("column_name")
    )
    return long.select(
        (F.col("_pos") + 1).cast("int").alias("position"),
        "column_name",
        type_col.alias("data_type"),
        "non_null_count",
    )


def type_counts(df: DataFrame) -> DataFrame:
    """Number of columns of each type, most frequent first (ties by name)."""
    kinds = df.sparkSession.createDataFrame([(kind,) for _, kind in df.dtypes], "column_type string")
    return kinds.groupBy("column_type").agg(F.count(F.lit(1)).alias("columns")).orderBy(F.desc("columns"), "column_type")


def null_profile(df: DataFrame, affected_only: bool = False) -> DataFrame:
    """Null count and percentage per column, or only of those with nulls, highest first (ties by name)."""
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_count__{i}") for i, c in enumerate(cols)],
    )
    long = _wide_to_long(row.drop("_rows"), cols, ["null_count"])
    total = row.select("_rows").scalar()
    return (
        long.select(
            "column_name",
            "null_count",
            F.try_divide(F.col("null_count") * 100.0, total).alias("null_percent"),
        )
        .where((F.col("null_count") > 0) | F.lit(not affected_only))
        .orderBy(F.col("null_count").desc(), F.col("column_name").asc())
    )


def _moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, max, skewness and excess kurtosis per column.

    One aggregate with a group per column, combined before its shuffle.
    Columns without values keep a row with count 0.
    """
    v = F.col("value")
    stats = long_values(df, columns).groupBy("column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.stddev_samp(v).alias("std"), F.skewness(v).alias("skewness"), F.kurtosis(v).alias("kurtosis"))
    names = df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(columns)], "column_name string, _pos int"
    )
    return names.join(stats, "column_name", "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0))
    )


def _nan_to_null(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    mom = _moments(df, cols)
    q = quantiles_of_few(long_values(df, cols), "value", QUARTILES, ["column_name"])
    return (
        mom.join(q, "column_name", "left")
        .orderBy("_pos")
        .select(
            "column_name", F.col("count").cast("bigint").alias("count"),
            _nan_to_null("mean").alias("mean"), _nan_to_null("std").alias("std"),
            "min", "p25", "p50", "p75", "max",
        )
    )


def shape_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Population skewness, excess kurtosis, exact IQR and coefficient of variation."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    mom = _moments(df, cols)
    q = quantiles_of_few(long_values(df, cols), "value", {"p25": 0.25, "p75": 0.75}, ["column_name"])
    mean = F.col("mean")
    return (
        mom.join(q, "column_name", "left")
        .orderBy("_pos")
        .select(
            "column_name",
            F.col("count").cast("bigint").alias("n"),
            _nan_to_null("skewness").alias("skewness"),
            _nan_to_null("kurtosis").alias("kurtosis"),
            (F.col("p75") - F.col("p25")).alias("iqr"),
            F.when((F.col("count") >= 2) & (mean != 0), F.col("std") / mean).alias("cv"),
        )
    )


def binned_counts(values: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Equal-width histogram of ``value`` per group over the group's own range.

    Each group spans [min, max] (widened by 0.5 each way when constant) in
    ``bins`` bins; a bin holds values in [start, end), the last one also the
    maximum. Empty bins are included. The per-group ranges are one small
    aggregate that is broadcast back to the rows.
    """
    keys = list(keys)
    rng = values.groupBy(*keys).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    rng = rng.select(
        *keys,
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    v, lo, w = F.col("value"), F.col("_lo"), F.col("_w")
    raw = F.floor((v - lo) / w).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    # Re-check against the stated bin edges so edge values land like NumPy's.
    idx = F.when((idx > 0) & (v < lo + idx * w), idx - 1).otherwise(idx)
    idx = F.when((idx < bins - 1) & (v >= lo + (idx + 1) * w), idx + 1).otherwise(idx)
    counts = (
        values.join(F.broadcast(rng), keys)
        .groupBy(*keys, idx.alias("bin"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    grid = rng.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, keys + ["bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_end"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def histogram(df: DataFrame, columns: Sequence[str] | None = None, bins: int = 50) -> DataFrame:
    """Equal-width bins with counts over the range of each numeric column."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    return binned_counts(long_values(df, cols), ["column_name"], bins)


def box_stats(df: DataFrame, value: str, by: str | None = None) -> DataFrame:
    """Quartiles, whiskers (within 1.5 IQR, never inside the box) and outliers, per group or overall.

    All figures come from the rows per distinct value, so a group with very many rows costs no more.
    """
    keys = [by] if by else []
    counts = value_counts_of(df.where(F.col(by).isNotNull()) if by else df, value, keys)
    q = quantiles_from_counts(counts, {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys).withColumn("iqr", F.col("q3") - F.col("q1"))
    figures = ("q1", "median", "q3", "iqr")
    if by:
        joined = counts.join(q, by)
    else:
        joined = counts.withColumn("_q", q.select(F.struct(*figures)).scalar()).select("_v", "_n", *[F.col("_q")[c].alias(c) for c in figures])
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col("_v")
    agg = joined.groupBy(*keys, *figures).agg(
        F.sum("_n").alias("n"),
        F.min(F.when(v >= lo_fence, v)).alias("_lw"),
        F.max(F.when(v <= hi_fence, v)).alias("_uw"),
        F.coalesce(F.sum(F.when((v < lo_fence) | (v > hi_fence), F.col("_n"))), F.lit(0)).alias("outliers"),
    )
    return agg.select(
        *keys, "n", "q1", "median", "q3", "iqr",
        F.least(F.col("_lw"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("_uw"), F.col("q3")).alias("upper_whisker"),
        "outliers",
    )


def approx_numeric_profile(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Exact count, min and max with sketch quartiles (rank error about 1 / accuracy)."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    long = long_values(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("value").alias("max"),
    )
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        names.join(stats, "column_name", "left")
        .orderBy(F.element_at(order, F.col("column_name")))
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            "min",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            "max",
        )
    )


def approx_distinct_overview(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Exact non-null rows and HyperLogLog++ distinct counts of text columns, one pass."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"exact_rows__{i}"),
            F.approx_count_distinct(F.col(c).cast("string"), rsd).alias(f"approx_distinct__{i}"),
        ]
    return _wide_to_long(df.agg(*aggs), columns, ["exact_rows", "approx_distinct"]).select(
        "column_name", "exact_rows", F.col("approx_distinct").cast("bigint").alias("approx_distinct")
    )


def narrow_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Narrowest storage type per numeric column, decided from its values in one pass.

    A double column whose non-null values are all whole becomes ``bigint``,
    otherwise ``float``; an integer column within 32 bits becomes ``int``;
    a column without values keeps its type.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    kinds = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs.append(F.count(x).alias(f"n__{i}"))
        if isinstance(kinds[c], (DoubleType, FloatType)):
            aggs.append(F.bool_and(x == F.rint(x)).alias(f"whole__{i}"))
            aggs.append(F.lit(None).cast("bigint").alias(f"lo__{i}"))
            aggs.append(F.lit(None).cast("bigint").alias(f"hi__{i}"))
        else:
            aggs.append(F.lit(None).cast("boolean").alias(f"whole__{i}"))
            aggs.append(F.min(x).cast("bigint").alias(f"lo__{i}"))
            aggs.append(F.max(x).cast("bigint").alias(f"hi__{i}"))
    long = _wide_to_long(df.agg(*aggs), cols, ["n", "whole", "lo", "hi"])
    from_type = F.element_at(
        F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(kinds[c].simpleString()))]),
        F.col("column_name"),
    )
    is_float = from_type.isin("double", "float")
    fits = (F.col("lo") >= -(2**31)) & (F.col("hi") <= 2**31 - 1)
    to_type = (
        F.when(F.col("n") == 0, from_type)
        .when(is_float & F.col("whole"), F.lit("bigint"))
        .when(is_float, F.lit("float"))
        .when(fits, F.lit("int"))
        .otherwise(F.lit("bigint"))
    )
    return long.select("column_name", from_type.alias("from_type"), to_type.alias("to_type"))


def apply_narrow_types(df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Cast columns to the types chosen by :func:`narrow_types` (collects one row per column).

    Columns of whole numbers that a ``bigint`` cannot hold, infinite ones included, keep their type.
    """
    chosen = {r["column_name"]: r["to_type"] for r in decisions.collect()}
    whole = [c for c, kind in df.dtypes if kind in ("double", "float") and chosen.get(c) == "bigint"]
    if whole:
        fits = df.agg(*[F.bool_and(F.abs(c) < 2.0**63).alias(f"c{i}") for i, c in enumerate(whole)]).first()
        chosen = {c: kind for c, kind in chosen.items() if c not in whole or fits[whole.index(c)]}
    return df.select(
        *[F.col(c).cast(chosen[c]).alias(c) if c in chosen else F.col(c) for c in df.columns]
    )


# Reference SQL (DuckDB) for the repeat count of the raw extracts.
DUPLICATE_COUNT_SQL = """
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS duplicate_rows
FROM (
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows
UNION ALL
SELECT 'order_lines' AS table_name, (SELECT count(*) FROM order_lines) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_rows
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS distinct_rows
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS distinct_rows
UNION ALL
SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS distinct_rows
UNION ALL
SELECT 'shop_products' AS table_name, (SELECT count(*) FROM shop_products) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS distinct_rows
UNION ALL
SELECT 'shop_sellers' AS table_name, (SELECT count(*) FROM shop_sellers) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_sellers)) AS distinct_rows
UNION ALL
SELECT 'geo_points' AS table_name, (SELECT count(*) FROM geo_points) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM geo_points)) AS distinct_rows
UNION ALL
SELECT 'category_names' AS table_name, (SELECT count(*) FROM category_names) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)) AS distinct_rows
)
"""


def _on_master(body: str) -> str:
    from marketlens.operators.masters import ITEM_MASTER_SQL

    return f"WITH item_master AS MATERIALIZED ({ITEM_MASTER_SQL})\n{body}"


def _numeric():
    from marketlens.operators.masters import ITEM_MASTER_NUMERIC

    return ITEM_MASTER_NUMERIC


def _all_columns():
    from marketlens.operators.masters import ITEM_MASTER_COLUMNS

    return ITEM_MASTER_COLUMNS


# Reference SQL (DuckDB) of the item-master profiles.
NULL_PROFILE_SQL = _on_master(
    "SELECT column_name, null_count, null_count * 100.0 / (SELECT count(*) FROM item_master) "
    "AS null_percent FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM item_master"
        for c in _all_columns()
    )
    + ")"
)

DESCRIBE_NUMERIC_SQL = _on_master(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
        f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, "
        f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, "
        f"CAST(max({c}) AS DOUBLE) AS max FROM item_master"
        for c in _numeric()
    )
)

_INT_COLUMNS = ("is_delivered_clean", "is_completed_order", "is_late_delivery", "is_expensive_item")
_BIGINT_COLUMNS = (
    "delivery_time_days", "customer_zip_code_prefix", "order_item_id", "order_item_count",
    "distinct_products", "distinct_sellers", "payment_row_count", "payment_method_count",
    "credit_card_payment_rows", "full_payment_rows", "review_row_count", "negative_review_count",
    "delivery_delay_vs_estimate_days", "actual_delivery_days",
)


def _narrow_sql(c: str) -> str:
    if c in _INT_COLUMNS or c in _BIGINT_COLUMNS:
        t = "int" if c in _INT_COLUMNS else "bigint"
        return (
            f"SELECT '{c}' AS column_name, '{t}' AS from_type, CASE WHEN count({c}) = 0 THEN '{t}' "
            f"WHEN min({c}) >= -2147483648 AND max({c}) <= 2147483647 THEN 'int' ELSE 'bigint' END "
            f"AS to_type FROM item_master"
        )
    return (
        f"SELECT '{c}' AS column_name, 'double' AS from_type, CASE WHEN count({c}) = 0 THEN 'double' "
        f"WHEN bool_and({c} = round_even({c}, 0)) THEN 'bigint' ELSE 'float' END AS to_type "
        f"FROM item_master"
    )


NARROW_TYPES_SQL = _on_master("\nUNION ALL\n".join(_narrow_sql(c) for c in _numeric()))

BOX_STATS_SQL = _on_master("""
, v AS (
  SELECT dominant_payment_type, total_payment_value AS x FROM item_master
  WHERE dominant_payment_type IS NOT NULL AND total_payment_value IS NOT NULL
), q AS (
  SELECT dominant_payment_type, count(*) AS n, quantile_cont(x, 0.25) AS q1,
         quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY dominant_payment_type
)
SELECT q.dominant_payment_type, n, q1, median, q3, q3 - q1 AS iqr,
       least(min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)), q1) AS lower_whisker,
       greatest(max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)), q3) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v USING (dominant_payment_type)
GROUP BY q.dominant_payment_type, n, q1, median, q3
""")

SHAPE_STATS_SQL = _on_master(
    "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, n,
  CASE WHEN n > 0 AND m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
  CASE WHEN n > 0 AND m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis,
  q75 - q25 AS iqr,
  CASE WHEN n >= 2 AND mean <> 0 THEN sd / mean END AS cv
FROM (
  SELECT count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd,
         avg(pow(x - mu, 2)) AS m2, avg(pow(x - mu, 3)) AS m3, avg(pow(x - mu, 4)) AS m4,
         quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75
  FROM (SELECT CAST({c} AS DOUBLE) AS x, avg(CAST({c} AS DOUBLE)) OVER () AS mu FROM item_master)
)"""
        for c in _numeric()
    )
)

HISTOGRAM_SQL = _on_master(
    "\nUNION ALL\n".join(
        f"""SELECT * FROM (
  WITH v AS (SELECT CAST({c} AS DOUBLE) AS x FROM item_master WHERE {c} IS NOT NULL),
  r AS (
    SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM v HAVING count(*) > 0
  ),
  b AS (SELECT lo, (hi - lo) / 50 AS w FROM r),
  idx AS (
    SELECT least(greatest(CAST(floor((x - lo) / w) AS INTEGER), 0), 49) AS i, x, lo, w FROM v, b
  ),
  fixed AS (
    SELECT CASE WHEN i > 0 AND x < lo + i * w THEN i - 1
                WHEN i < 49 AND x >= lo + (i + 1) * w THEN i + 1 ELSE i END AS bin
    FROM idx
  ),
  counts AS (SELECT bin, count(*) AS n FROM fixed GROUP BY bin)
  SELECT '{c}' AS column_name, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS bin_start,
         lo + (g.bin + 1) * w AS bin_end, coalesce(counts.n, 0) AS row_count
  FROM b, (SELECT range AS bin FROM range(50)) g LEFT JOIN counts ON counts.bin = g.bin
)"""
        for c in _numeric()
    )
)


def _table_summary_sql() -> str:
    from marketlens.operators import cleaning
    from marketlens.operators.masters import (
        CUSTOMER_COLUMNS,
        ITEM_COLUMNS,
        ITEM_MASTER_COLUMNS,
        ITEM_MASTER_SQL,
        ORDER_COLUMNS,
        PAYMENT_COLUMNS,
        PRODUCT_COLUMNS,
        REVIEW_COLUMNS,
    )

    tables = [
        ("orders", cleaning.CLEAN_ORDERS_SQL, ORDER_COLUMNS),
        ("items", cleaning.CLEAN_ORDER_LINES_SQL, ("order_id",) + ITEM_COLUMNS),
        ("products", cleaning.CLEAN_PRODUCTS_SQL, ("product_id",) + PRODUCT_COLUMNS),
        ("customers", cleaning.CLEAN_CUSTOMERS_SQL, ("customer_id",) + CUSTOMER_COLUMNS),
        ("payments", cleaning.CLEAN_PAYMENTS_SQL, ("order_id",) + PAYMENT_COLUMNS),
        ("reviews", cleaning.CLEAN_REVIEWS_SQL,
         ("review_id", "order_id") + REVIEW_COLUMNS[1:]),
        ("translation", cleaning.CLEAN_TRANSLATION_SQL,
         ("product_category_name", "product_category_name_english")),
        ("sellers", cleaning.CLEAN_SELLERS_SQL,
         ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "state_city")),
        ("geolocation", cleaning.CLEAN_GEOLOCATION_SQL,
         ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
          "geolocation_state")),
        ("master", ITEM_MASTER_SQL, ITEM_MASTER_COLUMNS),
    ]
    parts = []
    for name, sql, cols in tables:
        nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols)
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS row_count, {len(cols)} AS column_count, "
            f"{nulls} AS null_cells FROM ({sql})"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) of the manifest of the ten cleaned tables.
TABLE_SUMMARY_SQL = _table_summary_sql()


def _schema_profile_sql() -> str:
    from marketlens.operators.masters import ITEM_MASTER_COLUMNS

    timestamps = {
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date", "shipping_limit_date",
    }
    parts = []
    for i, c in enumerate(ITEM_MASTER_COLUMNS):
        if c in _INT_COLUMNS:
            t = "int"
        elif c in _BIGINT_COLUMNS:
            t = "bigint"
        elif c in _numeric():
            t = "double"
        elif c in timestamps:
            t = "timestamp_ntz"
        else:
            t = "string"
        parts.append(
            f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
            f"count({c}) AS non_null_count FROM item_master"
        )
    return _on_master("\nUNION ALL\n".join(parts))


# Reference SQL (DuckDB) of the item master's schema profile.
SCHEMA_PROFILE_SQL = _schema_profile_sql()
