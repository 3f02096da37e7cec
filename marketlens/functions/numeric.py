"""Numeric expressions with exact, partition-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values are summed as whole millionths, so the total does not depend on the
# order in which partitions are combined. What that leaves of a value (tiny
# amounts, values beyond the limit) is summed as a double beside it.
_UNITS, _LIMIT = 1e6, 1e12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(col: Column | str) -> Column:
    """Round to 2 decimals, half to even on ``x * 100`` (as NumPy does)."""
    return F.rint(_col(col) * 100) / 100


def exact_sum(col: Column | str) -> Column:
    """Sum of non-null, non-NaN values, 0 when there are none."""
    value = _col(col).cast("double")
    units = F.when(F.abs(value) < _LIMIT, F.rint(value * _UNITS).cast("bigint"))
    rest = F.when(~F.isnan(value), value - F.coalesce(units / _UNITS, F.lit(0.0)))
    whole = F.sum(units.cast("decimal(28,0)")).cast("double") / _UNITS
    return F.coalesce(whole, F.lit(0.0)) + F.coalesce(F.sum(rest), F.lit(0.0))


def exact_avg(col: Column | str) -> Column:
    """Mean of non-null, non-NaN values, summed as in :func:`exact_sum`; null when there are none."""
    return F.try_divide(exact_sum(col), F.count(F.nullif(_col(col).cast("double"), F.lit(float("nan")))))


def flag(cond: Column) -> Column:
    """0/1 integer flag; a null condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Floored whole days from ``start`` to ``end`` (negative when end is earlier).

    Counts elapsed microseconds, so two hours across midnight is 0 days and
    minus two hours is -1, unlike ``datediff``.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def sample_hash(*parts: Column | str, seed: int = 42) -> Column:
    """Repeatable hash for samples and splits.

    The first eight hex digits of MD5('<seed>:' || part1 || ':' || part2 ...)
    read as an unsigned integer; independent of partitioning and row order.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when the divisor is 0 or null, never an error."""
    return F.try_divide(num.cast("double"), den.cast("double"))
