"""Exact order statistics computed without holding a whole group in one task.

Rows are first counted per distinct value, so repeated values cost nothing.
Each distinct value then falls into an order-preserving bucket: its binary
exponent and one of 65,536 equal slices of that binade, computed from the
value alone (no extra pass over the data). A small table of bucket totals
gives every bucket its offset through a window, and running counts are taken
inside each bucket. No window ever runs over a whole column; the largest
ordered window is the bucket-total table, whose size is bounded by the
number of non-empty buckets, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES_PER_BINADE = 1 << 16
# Binary exponents of doubles lie in [-1074, 1023]; shift them to be positive.
_EXPONENT_SHIFT = 1100
_ZERO_BUCKET = (2 * _EXPONENT_SHIFT + 2) * SLICES_PER_BINADE


def order_bucket(value: Column) -> Column:
    """Order-preserving bucket number of a double: a <= b implies bucket(a) <= bucket(b).

    Positive values map above the bucket of zero, negative values below it,
    each binade split into ``SLICES_PER_BINADE`` equal slices. A log2 that
    rounds across a power of two moves the slice index out of [0, slices)
    by one, which lands the value in the neighbouring binade's edge slice,
    so the order still holds. The infinities have the two outermost buckets.
    """
    a = F.abs(value)
    e = F.floor(F.log2(a))
    slice_ = F.floor((a / F.pow(F.lit(2.0), e) - 1.0) * SLICES_PER_BINADE)
    key = (e + _EXPONENT_SHIFT) * SLICES_PER_BINADE + slice_
    return (
        F.when(value == 0, F.lit(_ZERO_BUCKET))
        .when(a == float("inf"), F.when(value > 0, F.lit(2 * _ZERO_BUCKET)).otherwise(F.lit(0)))
        .when(value > 0, _ZERO_BUCKET + 1 + key)
        .otherwise(_ZERO_BUCKET - 1 - key)
        .cast("bigint")
    )


def value_positions(
    counts: DataFrame, keys: Sequence[str], value: str, count: str = "n"
) -> DataFrame:
    """Add ``below`` (rows of the group with a smaller value) and ``group_rows``.

    ``counts`` holds one row per distinct (keys, value) with its row count in
    ``count``; null and NaN values must already be removed.
    """
    keys = list(keys)
    bucketed = counts.withColumn("_bucket", order_bucket(F.col(value).cast("double")))
    totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum(count).alias("_bucket_rows"))
    by_group = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "_bucket",
        F.coalesce(
            F.sum("_bucket_rows").over(
                by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_bucket_rows").over(by_group).alias("group_rows"),
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        bucketed.join(offsets, keys + ["_bucket"])
        .withColumn(
            "below",
            (F.col("_offset") + F.coalesce(F.sum(count).over(within), F.lit(0))).cast("bigint"),
        )
        .drop("_bucket", "_offset")
    )


def midranks(counts: DataFrame, keys: Sequence[str], value: str, count: str = "n") -> DataFrame:
    """Add ``midrank``: the mean 1-based rank of the tied rows holding each value."""
    pos = value_positions(counts, keys, value, count)
    return pos.withColumn("midrank", F.col("below") + (F.col(count) + 1) / 2.0)


def centred_midranks(counts: DataFrame, keys: Sequence[str], value: str, subsets: Sequence[str]) -> DataFrame:
    """Replace each count in ``subsets`` by a struct of ``n``, the count, and ``d``, the mid-rank less the mean rank.

    Each names a part of the group's rows in which the values are ranked by themselves.
    """
    bucketed = counts.withColumn("_bucket", order_bucket(F.col(value)))
    group, before = Window.partitionBy(*keys), (Window.unboundedPreceding, -1)
    totals = bucketed.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(c) for c in subsets])
    offsets = totals.select(*keys, "_bucket", *[
        (F.coalesce(F.sum(c).over(group.orderBy("_bucket").rowsBetween(*before)), F.lit(0)) - F.sum(c).over(group) / 2).alias(f"_{c}")
        for c in subsets])
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(*before)
    return bucketed.join(offsets, [*keys, "_bucket"]).select(*keys, value, *[
        F.struct(F.col(c).alias("n"), (F.col(f"_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(c) / 2).alias("d")).alias(c)
        for c in subsets])


def exact_quantiles(
    df: DataFrame, value: str, probs: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Linearly interpolated quantiles of non-null ``value`` per group.

    For probability q over n ascending values the result sits at 0-based
    position q * (n - 1), interpolating between its two neighbours (the
    default of NumPy and pandas). Returns ``keys`` plus one column per name
    in ``probs``; groups without values are absent.
    """
    return quantiles_from_counts(value_counts_of(df, value, keys), probs, keys)


def quantiles_of_few(
    df: DataFrame, value: str, probs: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """:func:`exact_quantiles` for a fixed, small number of groups, such as the columns of a table.

    A first pass counts rows per bucket; a second one reads only the values of
    the buckets that hold a wanted position. Those buckets, at most two per
    quantile and group, are broadcast, so the values themselves are never shuffled as a whole.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    rows = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v")).withColumn("_bucket", order_bucket(F.col("_v")))
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy("_bucket"))
    buckets = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, "_bucket", (upto - F.col("_n")).alias("_offset"), upto.alias("_end"), F.sum("_n").over(group).alias("group_rows"))
    ends = [side(F.lit(float(q)) * (F.col("group_rows") - 1)) for q in probs.values() for side in (F.floor, F.ceil)]
    holds = reduce(Column.__or__, [(F.col("_offset") <= at) & (at < F.col("_end")) for at in ends])
    counts = rows.join(F.broadcast(buckets.where(holds).drop("_end")), [*keys, "_bucket"]).groupBy(
        *keys, "_bucket", "_offset", "group_rows", "_v").agg(F.count(F.lit(1)).alias("_n"))
    within = F.sum("_n").over(Window.partitionBy(*keys, "_bucket").orderBy("_v"))
    return _at_positions(counts.withColumn("below", F.col("_offset") + within - F.col("_n")), probs, keys)


def value_counts_of(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct non-null, non-NaN ``value`` (as double ``_v``) and group, in ``_n``."""
    keys = list(keys)
    v = F.col(value).cast("double")
    base = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    return base.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))


def quantiles_from_counts(
    counts: DataFrame, probs: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """:func:`exact_quantiles` over a table from :func:`value_counts_of`."""
    return _at_positions(value_positions(counts, keys, "_v", "_n"), probs, keys)


def _at_positions(pos: DataFrame, probs: Mapping[str, float], keys: Sequence[str]) -> DataFrame:
    """Quantiles from values ``_v`` with their rows ``_n``, the rows ``below`` them and ``group_rows``."""
    aggs = []
    for name, q in probs.items():
        p = F.lit(float(q)) * (F.col("group_rows") - 1)
        for side, at in (("lo", F.floor(p)), ("hi", F.ceil(p))):
            hit = (F.col("below") <= at) & (at < F.col("below") + F.col("_n"))
            aggs.append(F.max(F.when(hit, F.col("_v"))).alias(f"_{name}_{side}"))
        aggs.append(F.max(p - F.floor(p)).alias(f"_{name}_frac"))
    # Only the (at most two per quantile) rows holding a wanted position matter.
    wanted = F.lit(False)
    for q in probs.values():
        p = F.lit(float(q)) * (F.col("group_rows") - 1)
        for at in (F.floor(p), F.ceil(p)):
            wanted = wanted | ((F.col("below") <= at) & (at < F.col("below") + F.col("_n")))
    res = pos.where(wanted).groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append(F.when((lo == hi) | (frac == 0), lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return res.select(*out)
