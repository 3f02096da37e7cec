"""Benchmark passages in training texts, found with a generalised suffix automaton."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import written

#: Lower-cases A-Z and blanks every ASCII character but letters and digits; works on UTF-8 bytes.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: The same words in the text as written, for their places.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normal_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8").translate(_NORMAL).split() if text else []


class PassageAutomaton:
    """Suffix automaton of the word sequences of many items.

    It accepts every run of words that stands in some item. A window is
    ``window`` consecutive words of an item, or a shorter item as a whole;
    each window's items are kept at the state of the window's words.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words]) for item, words in items if words]
        for _, words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)
        #: By state: windows that end there, as their length and the items that hold them.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item, words in sequences:
            size = min(window, len(words))
            state = 0
            for at, word in enumerate(words):
                state = self.step[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if at + 1 >= size:
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(item)
        #: The nearest state on the way of suffix links, itself included, where a window ends.
        self.nearest = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]
        self.shortest = min((min(window, len(words)) for _, words in sequences), default=window)

    def _add(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of exactly ``before`` followed by ``word``, split off its longer strings if need be."""
        target = self.step[before][word]
        if self.length[target] == self.length[before] + 1:
            return target
        own = self._add(self.length[before] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = own
        while before >= 0 and self.step[before].get(word) == target:
            self.step[before][word] = own
            before = self.link[before]
        return own

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str], int]:
        """Merged word ranges covered by windows, the windows' items, and the longest match that holds one.

        Words are streamed through the automaton; after each, the state stands
        for the longest run of words up to there that some item holds.
        Stretches of known words too short for any window are passed over.
        """
        known = np.fromiter((self.ids.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known >= 0, [False])).astype(np.int8)))
        ranges: list[tuple[int, int]] = []
        items: set[str] = set()
        longest = 0
        for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - begin < self.shortest:
                continue
            state = length = 0
            for at, word in enumerate(known[begin:end].tolist(), begin + 1):
                while state and word not in self.step[state]:
                    state = self.link[state]
                    length = self.length[state]
                state = self.step[state].get(word, 0)
                length = length + 1 if state else 0
                place, most = self.nearest[state], 0
                while place >= 0:
                    for size, owners in self.windows[place].items():
                        if size <= length:
                            items |= owners
                            most = max(most, size)
                    place = self.nearest[self.link[place]]
                if most:
                    longest = max(longest, length)
                    start = at - most
                    while ranges and ranges[-1][1] >= start:
                        start = min(start, ranges.pop()[0])
                    ranges.append((start, at))
        return ranges, items, longest


def _automata(benchmark: DataFrame, window: int, most_words: int) -> Iterator[PassageAutomaton]:
    """Automata over all items with at most ``most_words`` words each, a longer item alone."""
    rows, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = normal_words(text)
        if rows and size + len(words) > most_words:
            yield PassageAutomaton(rows, window)
            rows, size = [], 0
        rows.append((item or "", words))
        size += len(words)
    yield PassageAutomaton(rows, window)


def _scanner(sent: Broadcast):
    """A function of text and earlier finds that adds the finds of one automaton.

    ``cut`` is the text without all that was found so far, null if that is
    nothing. The function is declared nondeterministic so that a later filter
    on its results does not run it twice.
    """

    @F.pandas_udf("n_words int, ranges array<int>, items array<string>, longest int, cut string")
    def scan(texts: pd.Series, ranges: pd.Series, items: pd.Series, longest: pd.Series) -> pd.DataFrame:
        out = []
        for text, own, named, far in zip(texts, ranges, items, longest):
            words = normal_words(text)
            found, owners, match = sent.value.find(words)
            merged: list[list[int]] = []
            for a, b in sorted([*found, *zip(own[::2], own[1::2])]):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            flat = [int(x) for pair in merged for x in pair]
            out.append((len(words), flat, sorted({*owners, *named}), max(match, far), cut_ranges(text, flat) if flat else None))
        return pd.DataFrame(out, columns=["n_words", "ranges", "items", "longest", "cut"])

    return scan.asNondeterministic()


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, most_words: int = 300_000) -> DataFrame:
    """``documents`` as column ``doc`` with ``n_words``, ``ranges``, ``items``, ``longest`` and ``cut``.

    ``ranges`` are the first and last-plus-one word of every covered stretch,
    in turn. The automaton goes to all workers, so it holds ``most_words`` benchmark
    words at most; a larger benchmark takes further passes, each
    adding what it finds. Null texts have no words; items without words
    match nothing, and an item without an id is listed as an empty id.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.struct("*").alias("doc"), F.lit(0).alias("n_words"), F.array().cast("array<int>").alias("ranges"),
        F.array().cast("array<string>").alias("items"), F.lit(0).alias("longest"), F.lit(None).cast("string").alias("cut"))
    for turn, automaton in enumerate(_automata(benchmark, window, most_words)):
        sent = spark.sparkContext.broadcast(automaton)
        rows = written(rows, "passages") if turn else rows
        scan = _scanner(sent)
        rows = rows.select("doc", scan("doc.text", "ranges", "items", "longest").alias("f")).select("doc", "f.*")
    return rows


#: Number of covered words: each end less its start, the sign turning with every entry.
_N_HIT = "aggregate(ranges, 0L, (n, x) -> x - n)"


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` for every document."""
    found = find_passages(documents, benchmark, window)
    return found.select(
        F.col("doc.doc_id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), F.expr(_N_HIT).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("ranges") > 0).alias("contaminated"))


def cut_ranges(text: str, ranges: list[int]) -> str:
    """``text`` without the given word ranges; what stood between the words of a range goes too."""
    words = [m.span() for m in _WORD.finditer(text)]
    kept, last = [], 0
    for a, b in zip(ranges[::2], ranges[1::2]):
        kept.append(text[last:words[a][0]])
        last = words[b - 1][1]
    return "".join([*kept, text[last:]])


def remove_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, most_share: float = 0.5) -> DataFrame:
    """``documents`` without benchmark passages.

    Every covered stretch is cut out of its text. A document of which more than
    ``most_share`` is covered goes as a whole. Clean documents, null and
    empty texts stay as they are.
    """
    found = find_passages(documents, benchmark, window).filter(f"{_N_HIT} <= {most_share} * n_words")
    text = F.coalesce("cut", F.col("doc.text"))
    return found.select(*[(text if c == "text" else F.col("doc")[c]).alias(c) for c in documents.columns])
