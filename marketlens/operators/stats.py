"""Correlations and hypothesis tests.

Spark reduces the data to sufficient statistics (counts, sums of squares,
rank sums, contingency cells); only the final step from a statistic to its
p-value runs as a small Python function over the few aggregated rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.types import DoubleType
from pyspark.sql import functions as F

from marketlens.functions import distributions as dist
from marketlens.functions.numeric import sample_hash
from marketlens.operators.basic import below_hash_cut, sample_groups, sample_rows
from marketlens.operators.ranks import centred_midranks, midranks, quantiles_from_counts
from marketlens.plans.catalog import written

KEY_MEASURES = (
    "price", "freight_value", "total_payment_value", "avg_review_score", "delivery_time_days",
    "product_weight_g", "order_item_count",
)
SCREEN_MEASURES = (
    "price", "freight_value", "total_payment_value", "avg_review_score", "delivery_time_days",
)


@F.udf(DoubleType())
def _t_p(t, df):
    if t is None or df is None or df <= 0:
        return None
    return float(dist.t_two_sided(float(t), float(df)))


@F.udf(DoubleType())
def _f_p(f, d1, d2):
    if f is None or d1 is None or d2 is None or d1 <= 0 or d2 <= 0:
        return None
    return float(dist.f_upper(float(f), float(d1), float(d2)))


@F.udf(DoubleType())
def _chi2_p(x, k):
    if x is None or k is None or k <= 0:
        return None
    return float(dist.chi2_upper(float(x), float(k)))


@F.udf(DoubleType())
def _norm_two_sided(z):
    if z is None:
        return None
    return float(min(1.0, 2.0 * dist.norm_upper(float(z))))


def _corr(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Correlation from co-moment sums; null (never an error) when a side is constant."""
    den = F.sqrt(sxx * syy)
    return F.when(den > 0, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / den)))


def _pairs(columns: Sequence[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]


def _mirror(upper: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Upper-triangle (i <= j) rows to all ordered pairs, in column order."""
    lower = upper.where(F.col("_i") != F.col("_j")).select(
        F.col("_j").alias("_i"), F.col("_i").alias("_j"), "n", "r"
    )
    both = upper.select("_i", "_j", "n", "r").unionByName(lower)
    names = F.array(*[F.lit(c) for c in columns])
    return both.orderBy("_i", "_j").select(
        F.element_at(names, F.col("_i") + 1).alias("col_x"),
        F.element_at(names, F.col("_j") + 1).alias("col_y"),
        F.col("n").cast("bigint").alias("n"),
        "r",
    )


def pearson_matrix(df: DataFrame, columns: Sequence[str] = KEY_MEASURES) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair.

    Rows become (pair, x, y) for the upper-triangle pairs and one grouped
    aggregate of co-moments per pair follows; each pair keeps only its own
    complete rows.
    """
    pairs = _pairs(columns)
    items = F.array(
        *[F.struct(F.lit(k).alias("pair"), F.col(columns[i]).cast("double").alias("x"),
                   F.col(columns[j]).cast("double").alias("y"))
          for k, (i, j) in enumerate(pairs)]
    )
    long = df.select(F.explode(items).alias("_p")).select("_p.*").where(
        ~F.isnan(F.coalesce("x", F.lit(0.0))) & ~F.isnan(F.coalesce("y", F.lit(0.0)))
    )
    stats = long.groupBy("pair").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    index = df.sparkSession.createDataFrame(
        [(k, i, j) for k, (i, j) in enumerate(pairs)], "pair int, _i int, _j int"
    )
    upper = index.join(stats, "pair", "left").select(
        "_i", "_j",
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.when(F.col("n") >= 2, _corr(F.col("sxy"), F.col("sxx"), F.col("syy"))).alias("r"),
    )
    return _mirror(upper, columns)


def _co_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums, products and ranges of every pair of columns over the rows where both have a value."""
    total = None
    for frame in frames:
        x = frame.to_numpy(dtype=float)
        have = ~np.isnan(x)
        there, finite = have.astype(float), np.where(np.isfinite(x), x, 0.0)
        sums = np.stack([there.T @ there, finite.T @ there, (finite * finite).T @ there, finite.T @ finite])
        low = np.stack([np.where(have & have[:, [j]], x, np.inf).min(axis=0, initial=np.inf) for j in range(x.shape[1])], axis=1)
        high = np.stack([np.where(have & have[:, [j]], x, -np.inf).max(axis=0, initial=-np.inf) for j in range(x.shape[1])], axis=1)
        total = (sums, low, high) if total is None else (total[0] + sums, np.minimum(total[1], low), np.maximum(total[2], high))
    if total is not None:
        i, j = np.indices(total[1].shape)
        values = dict(zip(("n", "x", "xx", "xy"), total[0])) | {"low": total[1], "high": total[2]}
        yield pd.DataFrame({"_i": i.ravel(), "_j": j.ravel(), **{k: v.ravel() for k, v in values.items()}})


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair of many columns.

    Like :func:`pearson_matrix`, but each task multiplies whole batches of rows
    as matrices and sends one row per pair, so the work does not multiply
    rows by pairs. Columns are first shifted by their approximate medians, which
    keeps the sums of squares accurate. r is null for fewer than two rows, and where one of the
    columns is constant or infinite.
    """
    value = lambda c: F.col(c).cast("double")
    middle = df.agg(F.struct(*[F.percentile_approx(F.when(~F.isnan(value(c)), value(c)), 0.5, 100).alias(f"c{i}") for i, c in enumerate(columns)])).scalar()
    centre = lambda i: F.when(F.abs(F.col("_m")[f"c{i}"]) < float("inf"), F.col("_m")[f"c{i}"]).otherwise(0.0)
    shifted = df.select(*columns).withColumn("_m", middle).select(*[(value(c) - centre(i)).alias(f"c{i}") for i, c in enumerate(columns)])
    parts = shifted.mapInPandas(_co_sums, "_i int, _j int, n double, x double, xx double, xy double, low double, high double")
    pairs = parts.groupBy("_i", "_j").agg(*[F.sum(c).alias(c) for c in ("n", "x", "xx", "xy")], F.min("low").alias("low"), F.max("high").alias("high"))
    pairs = pairs.withColumn("varies", (F.col("low") < F.col("high")) & (F.col("low") > float("-inf")) & (F.col("high") < float("inf")))
    other = pairs.select(F.col("_i").alias("_j"), F.col("_j").alias("_i"), F.col("x").alias("y"), F.col("xx").alias("yy"), F.col("varies").alias("y_varies"))
    n = F.col("n")
    r = _corr(F.col("xy") - F.col("x") * F.col("y") / n, F.col("xx") - F.col("x") ** 2 / n, F.col("yy") - F.col("y") ** 2 / n)
    grid = df.sparkSession.range(len(columns) ** 2).select(
        (F.col("id") / len(columns)).cast("int").alias("_i"), (F.col("id") % len(columns)).cast("int").alias("_j"))
    names = F.array(*[F.lit(c) for c in columns])
    return grid.join(pairs.join(other, ["_i", "_j"]), ["_i", "_j"], "left").select(
        F.get(names, "_i").alias("col_x"), F.get(names, "_j").alias("col_y"), F.coalesce(n, F.lit(0)).cast("bigint").alias("n"),
        F.when((n >= 2) & F.col("varies") & F.col("y_varies"), F.when(F.col("_i") == F.col("_j"), F.lit(1.0)).otherwise(r)).alias("r"))


def spearman_matrix(df: DataFrame, columns: Sequence[str] = KEY_MEASURES) -> DataFrame:
    """Pairwise-complete Spearman r: ranks are recomputed for each pair's complete rows.

    A value's rank for a pair depends on how many rows with each smaller value
    also have the other column. So one table counts, per column and distinct
    value, the rows in which each other column has a value, and gives the value's
    rank for every pair. Rows look their ranks up column by column; tables of few
    distinct values are broadcast by adaptive execution.
    """
    n = len(columns)
    number = lambda c: F.nullif(F.col(c).cast("double"), F.lit(float("nan")))
    rows = df.select(*[number(c).alias(f"c{i}") for i, c in enumerate(columns)])
    present = [F.col(f"c{j}").isNotNull().cast("bigint").alias(f"n{j}") for j in range(n)]
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), F.col(f"c{i}").alias("v")) for i in range(n)])).alias("_of")
    counts = rows.select(*present, values).where(F.col("_of.v").isNotNull()).groupBy("_of._i", "_of.v").agg(
        *[F.sum(f"n{j}").alias(f"n{j}") for j in range(n)])
    ranks = written(centred_midranks(counts, ["_i"], "v", [f"n{j}" for j in range(n)]), "ranks")

    one = ranks.select("_i", F.posexplode(F.array(*[f"n{j}" for j in range(n)])).alias("_j", "of")).groupBy("_i", "_j").agg(
        F.sum("of.n").alias("n"), F.sum(F.col("of.n") * F.col("of.d") ** 2).alias("spread"))
    for i in range(n):
        of = ranks.where(F.col("_i") == i).select(F.col("v").alias(f"c{i}"), F.struct(*[F.col(f"n{j}.d").alias(f"d{j}") for j in range(n)]).alias(f"r{i}"))
        rows = rows.join(of, f"c{i}", "left")
    products = F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(j).alias("_j"), (F.col(f"r{i}.d{j}") * F.col(f"r{j}.d{i}")).alias("xy"))
        for i, j in _pairs(columns)])).alias("_p")
    both = rows.select(products).select("_p.*").groupBy("_i", "_j").agg(F.sum("xy").alias("sxy"))
    other = one.select(F.col("_i").alias("_j"), F.col("_j").alias("_i"), F.col("spread").alias("other_spread"))
    index = df.sparkSession.createDataFrame(_pairs(columns), "_i int, _j int")
    upper = index.join(one, ["_i", "_j"], "left").join(other, ["_i", "_j"], "left").join(both, ["_i", "_j"], "left")
    r = _corr(F.col("sxy"), F.col("spread"), F.col("other_spread"))
    return _mirror(upper.select("_i", "_j", F.coalesce("n", F.lit(0)).alias("n"), F.when(F.col("n") >= 2, r).alias("r")), columns)


def strong_pairs(matrix: DataFrame, columns: Sequence[str] = KEY_MEASURES, cutoff: float = 0.5) -> DataFrame:
    """Upper-triangle pairs (col_x before col_y) with abs(r) strictly above ``cutoff``."""
    pos = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    return (
        matrix.where(
            (F.element_at(pos, F.col("col_x")) < F.element_at(pos, F.col("col_y")))
            & (F.abs(F.col("r")) > cutoff)
        )
        .select("col_x", "col_y", "r")
    )


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """r of ``x`` and ``y`` with the two-sided t-test p-value on n - 2 degrees of freedom."""
    row = df.agg(
        F.regr_count(F.col(y).cast("double"), F.col(x).cast("double")).alias("n"),
        F.regr_sxy(F.col(y).cast("double"), F.col(x).cast("double")).alias("sxy"),
        F.regr_sxx(F.col(y).cast("double"), F.col(x).cast("double")).alias("sxx"),
        F.regr_syy(F.col(y).cast("double"), F.col(x).cast("double")).alias("syy"),
    )
    n = F.col("n")
    r = F.when(n >= 3, _corr(F.col("sxy"), F.col("sxx"), F.col("syy")))
    row = row.select(F.col("n").cast("bigint").alias("n"), r.alias("r"))
    t = F.when(
        F.abs(F.col("r")) < 1, F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") ** 2))
    ).when(F.col("r").isNotNull(), F.signum("r") * F.lit(float("inf")))
    row = row.withColumn("t_stat", t)
    p = F.when(F.abs(F.col("r")) >= 1, F.lit(0.0)).otherwise(_t_p(F.col("t_stat"), F.col("n") - 2))
    row = row.withColumn("p_value", F.when(F.col("r").isNotNull(), p))
    return row.withColumn("significant", F.col("p_value") < 0.05)


def one_way_anova(df: DataFrame, group: str, value: str) -> DataFrame:
    """One-way ANOVA of ``value`` over the groups present in ``df``.

    One row per non-empty group with n and mean; F, degrees of freedom and
    the upper-tail p-value repeat on each row (null with fewer than two
    groups or no within-group spread).
    """
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        F.col(group).cast("string").alias("group_value"), F.col(value).cast("double").alias("_v")
    )
    g = rows.groupBy("group_value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_v").alias("mean"), F.var_pop("_v").alias("_var")
    )
    every = Window.partitionBy()
    N = F.sum("n").over(every)
    k = F.count(F.lit(1)).over(every)
    grand = F.sum(F.col("n") * F.col("mean")).over(every) / N
    ssb = F.sum(F.col("n") * (F.col("mean") - grand) ** 2).over(every)
    ssw = F.sum(F.col("n") * F.col("_var")).over(every)
    g = g.select("group_value", "n", "mean", N.alias("_N"), k.alias("_k"), ssb.alias("_ssb"), ssw.alias("_ssw"))
    ok = (F.col("_k") >= 2) & (F.col("_ssw") > 0)
    f = F.when(ok, (F.col("_ssb") / (F.col("_k") - 1)) / (F.col("_ssw") / (F.col("_N") - F.col("_k"))))
    out = g.select(
        "group_value", "n", "mean", f.alias("f_stat"),
        F.when(ok, F.col("_k") - 1).cast("bigint").alias("df_between"),
        F.when(ok, F.col("_N") - F.col("_k")).cast("bigint").alias("df_within"),
    )
    out = out.withColumn("p_value", _f_p("f_stat", "df_between", "df_within"))
    return out.withColumn("significant", F.col("p_value") < 0.05).orderBy("group_value")


def top_groups(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` non-null values of ``col`` with the most rows (ties by value), as a small frame."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.col("_rows").desc(), F.col(col).asc()).limit(k).select(col)


def keep_top_groups(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows whose ``col`` is among its ``k`` most frequent values (a broadcast semi-join of k keys)."""
    return df.join(F.broadcast(top_groups(df, col, k)), col, "left_semi")


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts per (row, col) value pair over every pair of values present, zero cells included.

    The data are counted once; empty cells are filled in from the counts.
    """
    counts = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(row, col).agg(F.count(F.lit(1)).alias("_n"))
    lines = counts.groupBy(row).agg(F.map_from_entries(F.collect_list(F.struct(col, "_n"))).alias("_cells"))
    values = F.array_distinct(F.flatten(F.collect_list(F.map_keys("_cells")).over(Window.partitionBy())))
    grid = lines.select(row, "_cells", values.alias("_values")).select(row, "_cells", F.explode("_values").alias(col))
    return grid.select(row, col, F.coalesce(F.try_element_at("_cells", F.col(col)), F.lit(0)).cast("bigint").alias("row_count"))


def crosstab_shares(cells: DataFrame, row: str) -> DataFrame:
    """Each cell as a fraction of its row total."""
    total = F.sum("row_count").over(Window.partitionBy(row))
    return cells.withColumn("share", F.try_divide(F.col("row_count").cast("double"), total))


def chi_square(cells: DataFrame, row: str, col: str) -> DataFrame:
    """Chi-square independence test over contingency cells (Yates-corrected at dof 1)."""
    rt = F.sum("row_count").over(Window.partitionBy(row))
    ct = F.sum("row_count").over(Window.partitionBy(col))
    e = cells.select(
        "row_count", rt.alias("_row_total"), ct.alias("_col_total"),
        F.col(row).alias("_row_value"), F.col(col).alias("_col_value"),
    )
    every = Window.partitionBy()
    e = e.select(
        "*",
        F.sum("row_count").over(every).alias("_grand"),
        F.size(F.collect_set("_row_value").over(every)).alias("_rows"),
        F.size(F.collect_set("_col_value").over(every)).alias("_cols"),
    )
    e = e.withColumn("_e", F.col("_row_total") * F.col("_col_total") / F.col("_grand"))
    e = e.withColumn("_dof", (F.col("_rows") - 1) * (F.col("_cols") - 1))
    diff = F.abs(F.col("row_count") - F.col("_e"))
    diff = F.when(F.col("_dof") == 1, diff - F.least(F.lit(0.5), diff)).otherwise(diff)
    agg = e.agg(
        F.max("_grand").cast("bigint").alias("n"),
        F.max("_dof").cast("bigint").alias("dof"),
        F.sum(F.when(F.col("_e") > 0, diff * diff / F.col("_e"))).alias("_stat"),
    )
    ok = F.col("dof") > 0
    out = agg.select(
        "n", "dof", F.when(ok, F.col("_stat")).alias("statistic")
    )
    out = out.withColumn("p_value", F.when(ok, _chi2_p("statistic", "dof")))
    return out.withColumn("significant", F.col("p_value") < 0.05)


def mann_whitney(
    df: DataFrame, flag: str, value: str, cap: int | None = None, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Two-sided Mann-Whitney U test of group ``flag = 1`` against ``flag = 0`` on all rows.

    With ``cap``, each group is a repeatable sample of at most so many values,
    drawn by a hash of ``keys``.

    Rows are counted per distinct value and group, pooled mid-ranks come
    from the distributed rank helper, and U, the tie correction and the
    normal approximation (continuity-corrected) follow from sums over the
    distinct values, as do the exact medians and the means.
    """
    valued = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")) & F.col(flag).isin(0, 1))
    if cap is not None:
        valued = sample_groups(valued, cap, [flag], [*keys, value])
    rows = valued.select(F.col(flag).cast("int").alias("_g"), F.col(value).cast("double").alias("_v"))
    per_value = rows.groupBy("_v").agg(
        F.count_if(F.col("_g") == 1).alias("_n1"), F.count(F.lit(1)).alias("n")
    )
    ranked = midranks(per_value, [], "_v")
    t = F.col("n").cast("double")
    sums = ranked.agg(
        F.coalesce(F.sum("_n1"), F.lit(0)).cast("double").alias("n1"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.coalesce(F.sum("_n1"), F.lit(0))).cast("double").alias("n2"),
        F.coalesce(F.sum(F.col("_n1") * F.col("midrank")), F.lit(0.0)).alias("_r1"),
        F.coalesce(F.sum(t * t * t - t), F.lit(0.0)).alias("_ties"),
    )
    n1, n2 = F.col("n1"), F.col("n2")
    big_n = n1 + n2
    u = F.col("_r1") - n1 * (n1 + 1) / 2
    sigma2 = n1 * n2 / 12.0 * ((big_n + 1) - F.col("_ties") / (big_n * (big_n - 1)))
    ok = (n1 > 0) & (n2 > 0) & (sigma2 > 0)
    test = sums.select(
        "n1", "n2",
        F.when(ok, u).alias("u_stat"),
        F.when(ok, (F.abs(u - n1 * n2 / 2) - 0.5) / F.sqrt(sigma2)).alias("_z"),
    )
    test = test.withColumn("p_value", _norm_two_sided("_z"))
    counts = per_value.select("_v", F.inline(F.array(
        F.struct(F.lit(1).alias("_g"), F.col("_n1").alias("_n")), F.struct(F.lit(0).alias("_g"), (F.col("n") - F.col("_n1")).alias("_n")),
    ))).where("_n > 0")
    med = quantiles_from_counts(counts, {"median": 0.5}, keys=["_g"])
    means = counts.groupBy("_g").agg((F.sum(F.col("_v") * F.col("_n")) / F.sum("_n")).alias("mean"))
    g = med.join(means, "_g", "full").agg(
        F.struct(
            F.max(F.when(F.col("_g") == 1, F.col("median"))).alias("median_card"),
            F.max(F.when(F.col("_g") == 0, F.col("median"))).alias("median_other"),
            F.max(F.when(F.col("_g") == 1, F.col("mean"))).alias("mean_card"),
            F.max(F.when(F.col("_g") == 0, F.col("mean"))).alias("mean_other"),
        )
    ).scalar()
    return test.withColumn("_g", g).select(
        F.col("n1").cast("bigint").alias("n_card"),
        F.col("n2").cast("bigint").alias("n_other"),
        "u_stat", F.when(F.col("u_stat").isNotNull(), F.col("p_value")).alias("p_value"),
        *[F.col("_g")[c].alias(c) for c in ("median_card", "median_other", "mean_card", "mean_other")],
    )


def trend_line(
    df: DataFrame, x: str, y: str, cap: int | None = None, keys: Sequence[str] = ("order_id", "order_item_id")
) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` over complete rows.

    With ``cap``, over a repeatable sample of at most so many of them, drawn by a hash of ``keys``.
    """
    if cap is not None:
        df = sample_rows(df.where(F.col(x).isNotNull() & F.col(y).isNotNull()), cap, keys)
    xx, yy = F.col(x).cast("double"), F.col(y).cast("double")
    row = df.agg(
        F.regr_count(yy, xx).alias("n"),
        F.regr_sxy(yy, xx).alias("_sxy"),
        F.regr_sxx(yy, xx).alias("_sxx"),
        F.regr_avgx(yy, xx).alias("_mx"),
        F.regr_avgy(yy, xx).alias("_my"),
    )
    ok = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    slope = F.when(ok, F.col("_sxy") / F.col("_sxx"))
    return row.select(
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
    )


def hashed_sample(
    df: DataFrame, columns: Sequence[str], cap: int, keys: Sequence[str] = ("order_id", "order_item_id")
) -> DataFrame:
    """Per column, the ``cap`` non-null values with the smallest seeded key hash.

    Ties on the hash go to the smaller keys, then the smaller value. Rows above
    the hash that ``cap`` values of their column reach are dropped before the shuffle.
    """
    h = sample_hash(*keys)
    items = F.array(
        *[F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"),
                   F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)]
    )
    long = df.select(*keys, h.alias("_h"), F.explode(items).alias("_p")).select(
        *keys, "_h", "_p.*"
    ).where(F.col("value").isNotNull() & ~F.isnan("value"))
    w = Window.partitionBy("column_name").orderBy("_h", *keys, "value")
    return below_hash_cut(long, "_h", cap, by="column_name").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap).select(
        "_pos", "column_name", "value"
    )


def _screen(key: tuple, values: pd.DataFrame) -> pd.DataFrame:
    w, p = dist.shapiro_wilk(values["value"].to_numpy())
    return pd.DataFrame([[*key, len(values), w, p, None if p is None else bool(p > 0.05)]])


def normality_screen(
    df: DataFrame, columns: Sequence[str] = SCREEN_MEASURES, cap: int = 5000, by: Sequence[str] = ()
) -> DataFrame:
    """Shapiro-Wilk W and p-value (Royston 1995) per column on a hashed sample of at most ``cap``.

    With ``by``, per group and column, for any number of groups in one job.
    Fewer than three values are not tested. A task holds one bounded sample at a time.
    """
    if by:
        keys = ["order_id", "order_item_id"]
        values = F.explode(F.array(*[F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                                     for i, c in enumerate(columns)])).alias("_of")
        long = df.select(*by, *keys, values).select(*by, *keys, "_of.*").where(F.col("value").isNotNull() & ~F.isnan("value"))
        sample = sample_groups(long, cap, [*by, "_pos", "column_name"], [*keys, "value"])
    else:
        sample = hashed_sample(df, columns, cap)
    group = [*by, "_pos", "column_name"]
    tested = sample.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 3)
    names = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in by)
    out = sample.join(tested, group, "left_semi").groupBy(*group).applyInPandas(
        _screen, f"{names}{', ' if by else ''}_pos int, column_name string, n bigint, w_stat double, p_value double, normal boolean")
    return out.orderBy(*by, "_pos").drop("_pos")


def _qq(pdf: pd.DataFrame) -> pd.DataFrame:
    x = np.sort(pdf["value"].to_numpy(dtype=float))
    n = x.size
    m = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    m[-1] = 0.5 ** (1.0 / n)
    m[0] = 1.0 - m[-1]
    theo = dist.norm_ppf(m)
    slope = intercept = r = None
    if n >= 2 and x[-1] != x[0]:
        tc, xc = theo - theo.mean(), x - x.mean()
        sxx, sxy, syy = float(tc @ tc), float(tc @ xc), float(xc @ xc)
        slope = sxy / sxx
        intercept = float(x.mean() - slope * theo.mean())
        r = sxy / math.sqrt(sxx * syy)
    return pd.DataFrame(
        {
            "_pos": int(pdf["_pos"].iloc[0]),
            "column_name": pdf["column_name"].iloc[0],
            "i": np.arange(1, n + 1, dtype=np.int32),
            "theoretical": theo,
            "sample_value": x,
            "slope": slope,
            "intercept": intercept,
            "r": r,
        }
    )


def qq_points(df: DataFrame, columns: Sequence[str] = SCREEN_MEASURES, cap: int = 1000) -> DataFrame:
    """Normal Q-Q points (Filliben positions) and fitted line per column on a hashed sample."""
    sample = hashed_sample(df, columns, cap)
    out = sample.groupBy("column_name").applyInPandas(
        _qq,
        "_pos int, column_name string, i int, theoretical double, sample_value double, "
        "slope double, intercept double, r double",
    )
    return out.orderBy("_pos", "i").drop("_pos")


# Reference SQL (DuckDB) of the correlations, trend line and crosstabs.
def _on_master(body: str) -> str:
    from marketlens.operators.masters import ITEM_MASTER_SQL

    return f"WITH item_master AS MATERIALIZED ({ITEM_MASTER_SQL})\n{body}"


def _on_detail(body: str) -> str:
    from marketlens.operators.masters import DETAIL_MASTER_SQL

    return f"WITH detail AS MATERIALIZED ({DETAIL_MASTER_SQL})\n{body}"


def _pearson_pair_sql(x: str, y: str, i: int, j: int) -> str:
    return (
        f"SELECT '{x}' AS col_x, '{y}' AS col_y, {i} AS _i, {j} AS _j, "
        f"regr_count({y}, {x}) AS n, CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
        f"AND regr_syy({y}, {x}) > 0 THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / "
        f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END AS r FROM item_master"
    )


PEARSON_MATRIX_SQL = _on_master(
    "SELECT col_x, col_y, n, r FROM (\n"
    + "\nUNION ALL\n".join(
        _pearson_pair_sql(x, y, i, j)
        for i, x in enumerate(KEY_MEASURES) for j, y in enumerate(KEY_MEASURES)
    )
    + "\n) ORDER BY _i, _j"
)

STRONG_PAIRS_SQL = _on_master(
    "SELECT col_x, col_y, r FROM (\n"
    + "\nUNION ALL\n".join(
        _pearson_pair_sql(x, y, i, j)
        for i, x in enumerate(KEY_MEASURES) for j, y in enumerate(KEY_MEASURES) if i < j
    )
    + "\n) WHERE abs(r) > 0.5"
)


def _spearman_pair_sql(x: str, y: str) -> str:
    def rank(c: str) -> str:
        return f"(rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0)"

    return f"""SELECT '{x}' AS col_x, '{y}' AS col_y, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(ry, rx) / sqrt(regr_sxx(ry, rx) * regr_syy(ry, rx)))) END AS r
FROM (SELECT {rank(f'CAST({x} AS DOUBLE)')} AS rx, {rank(f'CAST({y} AS DOUBLE)')} AS ry
      FROM item_master WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"""


SPEARMAN_MATRIX_SQL = _on_master(
    "\nUNION ALL\n".join(_spearman_pair_sql(x, y) for x in KEY_MEASURES for y in KEY_MEASURES)
)

TREND_LINE_SQL = _on_master("""
SELECT regr_count(avg_review_score, delivery_time_days) AS n,
       CASE WHEN regr_count(avg_review_score, delivery_time_days) >= 2
             AND regr_sxx(avg_review_score, delivery_time_days) > 0
            THEN regr_sxy(avg_review_score, delivery_time_days) / regr_sxx(avg_review_score, delivery_time_days)
       END AS slope,
       CASE WHEN regr_count(avg_review_score, delivery_time_days) >= 2
             AND regr_sxx(avg_review_score, delivery_time_days) > 0
            THEN regr_avgy(avg_review_score, delivery_time_days)
                 - regr_sxy(avg_review_score, delivery_time_days) / regr_sxx(avg_review_score, delivery_time_days)
                 * regr_avgx(avg_review_score, delivery_time_days)
       END AS intercept
FROM item_master WHERE delivery_time_days > 0 AND avg_review_score > 0
""")

_CELLS = """
, rows AS (SELECT payment_type, sentiment FROM detail
           WHERE payment_type IS NOT NULL AND sentiment IS NOT NULL),
p AS (SELECT DISTINCT payment_type FROM rows), s AS (SELECT DISTINCT sentiment FROM rows),
counts AS (SELECT payment_type, sentiment, count(*) AS n FROM rows GROUP BY ALL),
cells AS (
  SELECT p.payment_type, s.sentiment, coalesce(counts.n, 0) AS row_count
  FROM p JOIN s ON TRUE LEFT JOIN counts USING (payment_type, sentiment)
)
"""

PAYMENT_SENTIMENT_CROSSTAB_SQL = _on_detail(_CELLS + "SELECT * FROM cells")
CROSSTAB_SHARES_SQL = _on_detail(
    _CELLS + "SELECT *, row_count / sum(row_count) OVER (PARTITION BY payment_type) AS share FROM cells"
)
