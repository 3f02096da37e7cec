"""Credentials in texts: keyword prefilter, anchored patterns, checksum validation."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.spans import Span, digest, notation

#: Spans of these kinds are found by pattern alone; the others also carry a valid checksum.
BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "github", "npm"]

#: Per keyword: the kind, the pattern that must match where the keyword starts, the group that
#: holds the secret, and its least length.
_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
_RULES = {
    **{word: ("assign", _ASSIGN, 2, 8) for word in ("password", "passwd", "secret", "token", "apikey", "api_key")},
    "akia": ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    **{f"gh{c}_": ("github", re.compile(rf"gh{c}_[A-Za-z0-9]{{36}}(?![A-Za-z0-9])"), 0, 40) for c in "pousr"},
    "npm_": ("npm", re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), 0, 40),
}
#: Hexadecimal keys have no keyword; a run of this length is evidence by itself.
_HEX = re.compile(r"[0-9a-f]{32,}")
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def checksum_holds(token: str) -> bool:
    """Whether the last six characters of a prefixed token are the CRC-32 of the rest, in base 62."""
    body, given = token.partition("_")[2][:-6], token[-6:]
    value, digits = zlib.crc32(body.encode("ascii")), ""
    while value:
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return given == digits.rjust(6, "0")


def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, rule in _RULES.items():
        found.add_word(word, (len(word), rule))
    found.make_automaton()
    return found


def find_secrets(text: str | None, automaton=None) -> list[Span]:
    """All spans ``(kind, start, end)`` of one text.

    The automaton finds every keyword in one pass over the lower-cased text;
    a kind's pattern runs only where one of its keywords starts, left to right
    and never inside an earlier match of that kind, which gives the matches of
    a search over the whole text. A match that is too short is dropped but
    still ends where it ends.
    """
    if not text:
        return []
    automaton = automaton or _automaton()
    lowered = text.encode("utf-8").lower().decode("utf-8")
    spans: list[Span] = [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    over: dict[str, int] = {}
    hits = ((end - length + 1, rule) for end, (length, rule) in automaton.iter(lowered))
    for start, (kind, pattern, group, least) in sorted(hits, key=lambda hit: hit[0]):
        if start < over.get(kind, 0) or not (m := pattern.match(text, start)):
            continue
        over[kind] = m.end()
        if len(m[group]) >= least and (kind in BASE_KINDS or checksum_holds(m[0])):
            spans.append((kind, start, m.end()))
    return spans


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)`` for every row of ``documents``.

    Whole texts are scanned; null counts as empty. ``spans`` lists all finds
    (see :func:`marketlens.llm.spans.notation`), ``base_sha256`` is the digest
    of those of the three base kinds.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton()
        for batch in texts:
            rows = []
            for text in batch:
                spans = find_secrets(text, automaton)
                base = [s for s in spans if s[0] in BASE_KINDS]
                rows.append((*(sum(s[0] == k for s in base) for k in BASE_KINDS), digest(notation(base, KINDS)), notation(spans, KINDS)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
