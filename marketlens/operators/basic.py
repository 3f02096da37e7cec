"""Small generic operators: projections, filters, coercions, fills and labels.

Each takes a DataFrame and column names and returns a DataFrame; all are
single projections or filters (no shuffle) unless stated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from marketlens.functions.numeric import flag, sample_hash
from marketlens.functions.parse import coerce_double, parse_timestamp
from marketlens.functions.text import normalize_text, strip_edges
from marketlens.operators.ranks import quantiles_of_few


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Projection onto the listed columns that exist, in list order."""
    return df.select(*[c for c in columns if c in df.columns])


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """All numeric (0/1 flags included) or all text columns."""
    wanted = NumericType if kind == "numeric" else StringType
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, wanted)])


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.na.drop(subset=list(columns))


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every listed measure is above 0 (null fails)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) > 0)
    return df.where(cond)


def filter_members(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` is one of ``values``."""
    return df.where(F.col(column).isin(list(values)))


def strip_text(df: DataFrame) -> DataFrame:
    """Strip edge white space from every text column; case and empty text are kept."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[strip_edges(c).alias(c) if c in text else F.col(c) for c in df.columns])


def normalize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip edge white space and lower-case the listed text columns; null stays null."""
    cols = set(columns)
    return df.select(*[normalize_text(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def coerce_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text columns; anything else becomes null."""
    cols = set(columns)
    return df.select(*[parse_timestamp(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double; unparsable text and NaN become null."""
    cols = set(columns)
    return df.select(*[coerce_double(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def fill_constants(df: DataFrame, mapping: Mapping[str, object]) -> DataFrame:
    """Replace nulls of each listed column by its constant."""
    return df.na.fill({k: v for k, v in mapping.items() if k in df.columns})


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls (NaN included) with each column's exact median over all rows.

    All medians come from one distributed job over a (column, value) long
    form and are attached as one scalar subquery.
    """
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df
    df = df.select(
        *[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) if c in cols
          else F.col(c) for c in df.columns]
    )
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("_m"), F.col(c).alias("_x")) for c in cols]))
        .alias("_kv")
    ).select("_kv._m", "_kv._x")
    medians = quantiles_of_few(long, "_x", {"_median": 0.5}, keys=["_m"])
    row = medians.agg(
        F.struct(*[F.max(F.when(F.col("_m") == c, F.col("_median"))).alias(c) for c in cols])
    ).scalar()
    out = df.withColumn("_medians", row)
    out = out.select(
        *[F.coalesce(F.col(c), F.col("_medians")[c]).alias(c) if c in cols else F.col(c)
          for c in df.columns]
    )
    return out


def quantile_flag(df: DataFrame, column: str, q: float, name: str) -> DataFrame:
    """Add 0/1 ``name``: ``column`` strictly above its interpolated global ``q`` quantile."""
    threshold = quantiles_of_few(df, column, {"_threshold": q}).scalar()
    return df.withColumn(name, flag(F.col(column) > threshold))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row repeats removed; nulls equal nulls and NaN equals NaN."""
    return df.dropDuplicates()


def calendar_parts(df: DataFrame, ts: str) -> DataFrame:
    """Add ``order_year``, ``order_month`` (1-12), ``order_day_of_week`` (Monday = 0), ``order_hour``."""
    t = F.col(ts)
    return df.withColumns(
        {
            "order_year": F.year(t),
            "order_month": F.month(t),
            "order_day_of_week": F.weekday(t),
            "order_hour": F.hour(t),
        }
    )


def bin_labels(df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str], name: str) -> DataFrame:
    """Label ``column`` by right-closed bins (edges[i], edges[i+1]]; outside values get null."""
    x = F.col(column)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > lo) & (x <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return df.withColumn(name, expr)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (a distributed top-k)."""
    return df.orderBy(*order_by).limit(n)


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``key`` ascending."""
    return df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)


def below_hash_cut(df: DataFrame, hash_column: str, n: int, by: str | None = None) -> DataFrame:
    """The rows that can be among the ``n`` with the smallest hashes, in all or per value of ``by``.

    Rows are counted per leading 16 bits of their 32-bit hash; the first
    ranges that hold ``n`` rows together stay. What remains does not grow with the
    number of tasks. ``by`` must have few values, such as column names.
    """
    lead = F.shiftright(hash_column, 16)
    keys = [by] if by else []
    counts = df.groupBy(*keys, lead.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range")) - F.col("_n")
    needed = counts.withColumn("_before", before).where(F.col("_before") < n)
    if by is None:
        return df.where(lead <= needed.agg(F.max("_range")).scalar())
    cuts = needed.groupBy(by).agg(F.max("_range").alias("_cut"))
    return df.join(F.broadcast(cuts), by).where(lead <= F.col("_cut")).drop("_cut")


def sample_rows(df: DataFrame, n: int, keys: Sequence[str], seed: int = 42) -> DataFrame:
    """The ``n`` rows with the smallest seeded key hash, ties by the keys; adds ``sample_hash``.

    Rows above the hash that ``n`` rows reach are dropped before the final
    sort, and the choice does not depend on partitioning or row order.
    """
    hashed = df.withColumn("sample_hash", sample_hash(*keys, seed=seed))
    return below_hash_cut(hashed, "sample_hash", n).orderBy("sample_hash", *keys).limit(n)


def sample_groups(df: DataFrame, n: int, by: Sequence[str], keys: Sequence[str], seed: int = 42) -> DataFrame:
    """The ``n`` rows of each group with the smallest seeded key hash, ties by the keys; adds ``sample_hash``.

    Groups may be many and of any size. Those of at most ``n`` rows stay
    whole. The rows of a larger one are counted in hash ranges of about ``n / 16`` rows
    each, and only the first ranges, which hold ``n`` rows together, are sorted. Rows
    without a group are left out.
    """
    hashed = df.dropna(subset=list(by)).withColumn("sample_hash", sample_hash(*keys, seed=seed))
    large = hashed.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > n)
    known = hashed.join(large, list(by), "left").withColumn(
        "_range", F.floor(F.col("sample_hash") / 2**32 * F.col("_rows") * 16 / n))
    counts = known.where(F.col("_rows").isNotNull()).groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*by).orderBy("_range")) - F.col("_n")
    cuts = counts.withColumn("_before", before).where(F.col("_before") < n).groupBy(*by).agg(F.max("_range").alias("_cut"))
    near = known.join(cuts, list(by), "left").where(F.col("_cut").isNull() | (F.col("_range") <= F.col("_cut")))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy("sample_hash", *keys))
    return near.withColumn("_rank", rank).where(F.col("_rank") <= n).select(*df.columns, "sample_hash")
