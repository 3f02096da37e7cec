"""Loading the raw extracts as lazily scanned, typed DataFrames."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.sources.schemas import RAW_TABLES


class MissingColumnsError(KeyError):
    """A table lacks columns that its cleaner needs."""


def normalize_header(name: str) -> str:
    """Header text to a column name: drop a byte-order mark, strip, lower-case, spaces to ``_``."""
    return name.replace("\ufeff", "").strip().lower().replace(" ", "_")


def normalize_headers(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Rename every column with :func:`normalize_header`, or to ``names`` by position."""
    if names is not None:
        return df.toDF(*names)
    return df.toDF(*[normalize_header(c) for c in df.columns])


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise :class:`MissingColumnsError` naming the table and every missing column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"table {table!r} lacks required columns: {', '.join(missing)}")


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast declared columns to their declared types; extra columns pass through.

    Declared columns absent from the input are left out here; the required
    ones are checked by :func:`require_columns`.
    """
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for name in df.columns:
        if name in declared and df.schema[name].dataType != declared[name]:
            cols.append(F.col(name).try_cast(declared[name]).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def table_path(data_dir: str, stem: str) -> str:
    return os.path.join(data_dir, f"{stem}.parquet")


def read_raw_table(spark: SparkSession, data_dir: str, table: str, validate: bool = True) -> DataFrame:
    """Read one raw extract by logical name (``orders``, ``items``, ...) from Parquet."""
    stem, schema, required = RAW_TABLES[table]
    df = normalize_headers(spark.read.parquet(table_path(data_dir, stem)))
    if validate:
        require_columns(df, required, table)
    return apply_schema(df, schema)


def read_raw_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read several raw extracts; every table is checked before any is used."""
    names = list(tables) if tables is not None else list(RAW_TABLES)
    return {name: read_raw_table(spark, data_dir, name) for name in names}
