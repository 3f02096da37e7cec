"""Periodic runs against a plain scan of every lag, over words made up for the test."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("marketlens.llm")

from marketlens.llm.periodic import collapse_runs, find_runs, run_digests


def plain_runs(words):
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - lag:
            end = at
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end > at and end + lag - at >= max(24, 3 * lag):
                found.setdefault((at, end + lag - at), lag)
            at = end + 1
    return sorted(((start, n, lag) for (start, n), lag in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_a_scan_of_every_lag():
    pick, total = random.Random(5), 0
    for _ in range(800):
        words, letters = [], pick.choice([1, 2, 3, 5, 40])
        while len(words) < 200:
            unit = [pick.randrange(letters) for _ in range(pick.choice([1, 2, 3, 5, 7, 8, 9, 13, 20, 33]))]
            words += (unit * 12)[:pick.randint(1, 130)]
        runs = find_runs(np.array(words))
        assert runs == plain_runs(words)
        total += len(runs)
    assert total > 500


@pytest.mark.parametrize("words, runs", [
    (np.zeros(1_000_000, dtype=int), [(0, 1_000_000, 1)]),
    (np.arange(1_000_000) % 300_000, [(0, 1_000_000, 300_000)]),
    (np.arange(1_000_000) % 400_000, []),
])
def test_very_long_texts(words, runs):
    assert find_runs(words) == runs


def test_digests_of_odd_texts(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = [None, "", " \t\n", "one  two", "a b\t" * 15 + "end", "start " + "x " * 30 + "y " * 40, "x " * 23]
    rows = [(i, text, "own", 5) for i, text in enumerate(texts)] + [(None, "ha " * 24, "own", 5)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(2)
    got = sorted((tuple(r) for r in run_digests(table).collect()), key=lambda r: (r[0] is None, r[0]))
    nothing = (None, None, None, None, sha(""))
    assert got[:4] == [(0, 0, *nothing, sha("")), (1, 0, *nothing, sha("")), (2, 0, *nothing, sha("")), (3, 0, *nothing, sha("one two"))]
    assert got[4] == (4, 1, 0, 30, 2, 15000, sha("0,30,2\n"), sha("a b end"))
    assert got[5] == (5, 2, 31, 40, 1, 40000, sha("1,30,1\n31,40,1\n"), sha("start x y"))
    assert got[6] == (6, 0, *nothing, sha(" ".join("x" * 23)))
    assert got[7] == got[8] == (None, 1, 0, 24, 1, 24000, sha("0,24,1\n"), sha("ha"))
    assert run_digests(table.limit(0)).count() == 0
    assert table.select(collapse_runs(F.col("text")).alias("found")).select("found.text").count() == 9
