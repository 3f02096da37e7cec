"""Periodic runs: stretches of a text that repeat the same words over and over."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and at least so many times its period.
LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Words of the shortest blocks that the scan for lags compares.
_BLOCK = LEAST_WORDS // LEAST_REPEATS
#: How often a segment is split again; a limit only on effort, as what is left is scanned in full.
_LEVELS = 64
_FOUND = "starts array<long>, lengths array<long>, periods array<long>, text string"


def segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of ``words`` that may hold runs.

    In a run every word occurs at least ``LEAST_REPEATS`` times. A word that
    is rarer in its segment is in no run, so the segment is split there, which
    makes further words rare in the parts.
    """
    todo = [(0, len(words), _LEVELS)]
    while todo:
        start, end, levels = todo.pop()
        _, at, times = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = start + np.flatnonzero(times[at] < LEAST_REPEATS)
        if not levels or not len(rare):
            yield start, end
            continue
        starts, ends = np.append(start, rare + 1), np.append(rare, end)
        long = ends - starts >= LEAST_WORDS
        todo.extend((a, b, levels - 1) for a, b in zip(starts[long].tolist(), ends[long].tolist()))


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """In how many first items two arrays agree; takes time in proportion to that number."""
    n, at, step = min(len(left), len(right)), 0, 64
    while at < n:
        end = min(n, at + step)
        other = np.flatnonzero(left[at:end] != right[at:end])
        if len(other):
            return at + int(other[0])
        at, step = end, 2 * step
    return n


def _stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``lag`` apart are equal."""
    return at - _agreement(words[:at][::-1], words[lag:at + lag][::-1]), at + lag + _agreement(words[at:], words[at + lag:])


def _lag_scan(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of each run in a segment.

    Lags are scanned in bands, each reaching to twice its block length. A run whose
    period lies in the band holds a block that starts at a multiple of the
    block length and recurs one period later. So only hashes of those blocks are
    compared, and each lag at which a block recurs is then followed word by word.
    """
    reach, period = np.zeros(len(words), dtype=np.int64), np.ones(len(words), dtype=np.int64)
    block, hashes = 1, (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    while LEAST_REPEATS * block <= len(words):
        if block >= _BLOCK:
            lags = np.arange(block if block > _BLOCK else 1, 2 * block)
            anchors = np.arange(0, len(hashes), block)
            later = anchors[:, None] + lags
            recurs = (hashes[np.minimum(later, len(hashes) - 1)] == hashes[anchors][:, None]) & (later < len(hashes))
            recurs[1:] &= ~recurs[:-1]
            for i, k in np.argwhere(recurs.T).tolist():
                lag, at = int(lags[i]), int(anchors[k])
                if reach[at] >= at + lag + block and lag % period[at] == 0:
                    continue  # a multiple of the period of a run already found
                start, end = _stretch(words, at, lag)
                if end - start >= max(LEAST_WORDS, LEAST_REPEATS * lag):
                    yield start, end - start, lag
                    shorter = start + np.flatnonzero(reach[start:end] < end)
                    reach[shorter], period[shorter] = end, lag
        mixed = hashes ^ (hashes >> np.uint64(29))
        hashes = mixed[:-block] * np.uint64(0xBF58476D1CE4E5B9) + hashes[block:]
        block *= 2


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of a text's numbered words, by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    return sorted(((a + start, length, period) for a, b in segments(words) for start, length, period in _lag_scan(words[a:b])),
                  key=lambda run: (run[0], run[2]))


def _collapse(text: str | None) -> tuple[list[int], list[int], list[int], str]:
    words = text.encode().split() if text else []
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words)))
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    starts, lengths, periods = map(list, zip(*runs)) if runs else ([], [], [])
    return starts, lengths, periods, b" ".join(compress(words, kept.tolist()) if runs else words).decode()


def collapse_runs(text: Column) -> Column:
    """``(starts, lengths, periods, text)`` of a text column: its periodic runs, and the text with one period of each.

    Words are split at ASCII white space and numbered from 0. A run is a
    stretch of words that repeats its first ``period`` words, the smallest such number, at
    least three times over at least 24 words, and that no neighbouring word
    extends; runs are listed by start, then period. Kept words are joined by one space. Null and empty texts have no
    runs and give an empty text. Each text is worked on by itself, so
    repeated rows and ids do no harm.
    """

    @F.pandas_udf(_FOUND)
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(map(_collapse, batch), columns=["starts", "lengths", "periods", "text"])

    return of(text)


def run_digests(documents: DataFrame) -> DataFrame:
    """What is periodic in every document, and digests of all runs and of the text without their repeats.

    ``(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256)``: the four in the middle describe the run that repeats
    its period most often, the first such run, and are null if there is none.
    """
    found = documents.select("doc_id", collapse_runs(F.col("text")).alias("found"))
    runs = found.select("doc_id", "found.text", F.arrays_zip(
        F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"), F.col("found.periods").alias("period")).alias("runs"))
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    best = F.reduce("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return runs.select("doc_id", "text", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(lines, 256).alias("runs_sha256")).select(
        "doc_id", "n_runs", "best.*", F.expr("best.length * 1000 DIV best.period").alias("exponent_milli"),
        "runs_sha256", F.sha2("text", 256).alias("collapsed_sha256"))
