"""Text normalization expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: Unicode spaces, tabs, line breaks and the
# ASCII file/group/record/unit separators that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def strip_edges(col: Column | str) -> Column:
    """Remove leading and trailing white space; ``F.trim`` only removes ASCII spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c.cast("string"), _EDGE_SPACE, "")


def normalize_text(col: Column | str) -> Column:
    """Strip edge white space and lower-case; null stays null."""
    return F.lower(strip_edges(col))


def state_city_key(state: Column | str, city: Column | str) -> Column:
    """``state_city`` key: state, ``_``, city, each null taken as empty text."""
    s = F.col(state) if isinstance(state, str) else state
    c = F.col(city) if isinstance(city, str) else city
    return F.concat(F.coalesce(s, F.lit("")), F.lit("_"), F.coalesce(c, F.lit("")))
