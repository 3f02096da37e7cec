"""Removal of passages that repeat line by line across a corpus."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import in_order, numbered, written

_WORDS = r"[^\x20\x09-\x0D]+"


def line_windows(documents: DataFrame, lines: int = 3, long_line: int = 50) -> DataFrame:
    """Hashed windows ``(row, doc_id, at, end, h1, h2)`` of every text; ``documents`` has ``row``, ``doc_id`` and ``text``.

    A window is ``lines`` consecutive lines, white space at their ends and
    blank lines between them aside; ``at`` and ``end`` are the positions of its
    first and last line in the text. Fewer lines make a window too if they
    hold ``long_line`` or more words together. Two hashes together (96 bits)
    stand for the text, so that windows that differ do not meet even in a very
    large corpus.
    """
    own = F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(F.btrim(x, F.lit(" \t\r\x0b\x0c")).alias("line"), i.alias("at")))
    rows = documents.select("row", "doc_id", F.filter(own, lambda x: x["line"] != "").alias("own"))
    shifted = [F.slice("own", k + 1, F.greatest(F.size("own") - k, F.lit(0))).alias(f"l{k}") for k in range(lines)]
    spread = rows.select("row", "doc_id", F.explode(F.arrays_zip(*shifted)).alias("w"))
    texts = [F.col(f"w.l{k}.line") for k in range(lines)]

    def wordy(parts: list[Column]) -> Column:
        chars, words = (reduce(add, map(f, parts)) for f in (F.length, lambda x: F.regexp_count(x, F.lit(_WORDS))))
        return (chars >= 2 * long_line - len(parts)) & (words >= long_line)

    def window(n: int) -> Column:
        parts = texts[:n]
        return F.struct(F.col(f"w.l{n - 1}.at").alias("end"), F.xxhash64(*parts).alias("h1"), F.hash(F.lit(n), *parts).alias("h2"))

    fewer = [F.when(wordy(texts[:n]), window(n)) for n in range(1, lines)]
    made = F.array_compact(F.array(F.when(texts[-1].isNotNull(), window(lines)), *fewer))
    return spread.select("row", "doc_id", F.col("w.l0.at").alias("at"), F.explode(made).alias("m")).select("row", "doc_id", "at", "m.*")


def repeated_lines(documents: DataFrame, lines: int = 3, long_line: int = 50) -> DataFrame:
    """``(row, covered)``: positions of the lines that later occurrences of repeated windows cover.

    ``documents`` has ``row``, a different number in each row, ``doc_id`` and
    ``text``. The first occurrence, by ``doc_id``, ``row`` and position, stays;
    rows without an id come last. A later one that overlaps the first in the
    same text covers only the lines after it. Blank lines inside a covered
    passage are covered too.
    The first occurrences come from an aggregate that is combined before the
    shuffle; the join back is skewed only on the side that adaptive execution
    can split.
    """
    windows = written(line_windows(documents, lines, long_line), "line-windows")
    key = ["h1", "h2"]
    first = windows.groupBy(*key).agg(F.min(in_order("at", "end")).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    same = F.col("first.row") == F.col("row")
    later = windows.join(first, key).filter(~same | (F.col("first.at") != F.col("at")))
    start = F.when(same, F.greatest("at", F.col("first.end") + 1)).otherwise(F.col("at"))
    spans = later.select("row", start.alias("a"), F.col("end").alias("b")).filter("a <= b")
    return spans.select("row", F.explode(F.sequence("a", "b")).alias("line")).groupBy("row").agg(
        F.collect_set("line").alias("covered"))


def without_repeated_lines(documents: DataFrame, lines: int = 3, long_line: int = 50) -> DataFrame:
    """``(doc, text, n_lines, n_removed)``: each whole input row and its text without repeated passages.

    Every different line of the corpus stays somewhere: its first occurrence
    is never covered. Null and empty texts and texts too short for a window
    come back as they are. Each row is a text of its own, also where ids
    repeat or are null.
    """
    rows = numbered(documents)
    covered = repeated_lines(rows.select("row", "doc.doc_id", "doc.text"), lines, long_line)
    joined = rows.join(covered, "row", "left").select("doc", "covered")
    own = F.split("doc.text", "\n", -1)
    places = joined.select(
        "doc", F.size(own).alias("n_lines"), F.coalesce(F.size("covered"), F.lit(0)).alias("n_removed"),
        F.when(F.col("covered").isNotNull(), own).alias("own"),
        F.when(F.col("covered").isNotNull(), F.array_except(F.sequence(F.lit(0), F.size(own) - 1), "covered")).alias("left"))
    kept = F.array_join(F.transform("left", lambda i: F.get(F.col("own"), i)), "\n")
    return places.select(
        "doc", F.when(F.col("own").isNull(), F.col("doc.text")).otherwise(kept).alias("text"),
        F.when(F.col("doc.text").isNull(), 0).otherwise(F.col("n_lines")).alias("n_lines"),
        F.greatest("n_removed", F.lit(0)).alias("n_removed"))


def drop_repeated_lines(documents: DataFrame, lines: int = 3, long_line: int = 50) -> DataFrame:
    """``documents`` with their remaining text; those of which only blank lines remain go."""
    found = without_repeated_lines(documents, lines, long_line).filter((F.col("n_removed") == 0) | F.col("text").rlike(_WORDS))
    return found.select(*[(F.col("text") if c == "text" else F.col("doc")[c]).alias(c) for c in documents.columns])
