"""Tolerant parsing of text exported from source systems.

Bad values become null instead of failing the job, whatever the session's
ANSI setting, and results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.text import strip_edges

# Exact layout accepted for timestamp text: yyyy-MM-dd HH:mm:ss.
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A plain decimal number: optional sign, digits with an optional fraction.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(col: Column | str) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` (edge spaces allowed) to ``timestamp_ntz``.

    Anything else, including impossible calendar dates, becomes null. A value
    that already is a timestamp is converted without a time-zone shift.
    """
    c = _col(col)
    text = strip_edges(c.cast("string"))
    return F.when(text.rlike(_TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def parse_decimal(col: Column | str) -> Column:
    """Text holding a plain decimal number to double; anything else is null."""
    c = _col(col)
    text = strip_edges(c.cast("string"))
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def nan_to_null(col: Column | str) -> Column:
    """Double column with NaN replaced by null."""
    c = _col(col).cast("double")
    return F.when(~F.isnan(c), c)


def coerce_double(col: Column | str) -> Column:
    """Any numeric or text column to double; unparsable text and NaN become null."""
    c = _col(col)
    return nan_to_null(c.try_cast("double"))
