"""Personal data in texts: fixed forms first, then identifiers that stand in the same contexts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import written

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "context"]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What may be an identifier of unknown form: digits, perhaps with capitals and dashes.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9])[A-Z]{0,4}[0-9][0-9A-Z-]{4,}[0-9A-Z](?![A-Za-z0-9])")
_NOT_DIGIT = re.compile(r"[^0-9]")
_SPACE = "\x20\t\n\v\f\r"
#: Where, inside a word, an identifier may start right after its label.
_LABEL_END = re.compile(r"(?<=[^A-Za-z0-9])(?=[A-Za-z0-9+._%-])|(?<=[^0-9])(?=[0-9])|(?!^)(?=\+[0-9])")


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def find_emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their ``@``: the local part reaches back as far as it can.

    That takes time in proportion to the text, also where a very long word
    holds no address.
    """
    spans, over, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > over and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        over = match.end() if match else at + 1
        if match:
            spans.append((start, over))
        at = text.find("@", over)
    return spans


def find_fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind number, end)`` of the kinds with a form of their own."""
    spans = [(a, 0, b) for a, b in find_emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _key(state) -> int:
    return int.from_bytes(state.digest(), "big", signed=True)


def words_before(text: str, starts: list[int]) -> Iterator[int | None]:
    """For each of the ascending ``starts`` a hash of the word before it, or of its own word's beginning.

    Case is ignored; there is none at the text's start. Hashes go on from one
    start to the next, so a very long word with many identifiers takes no more
    time than its length.
    """
    import xxhash

    begin = done = 0
    state = xxhash.xxh64()
    for start in starts:
        end = start
        while end > done and text[end - 1] in _SPACE:
            end -= 1
        space = max(text.rfind(c, done, end) for c in _SPACE)
        if space >= 0:
            begin = done = space + 1
            state = xxhash.xxh64()
        state.update(text[done:end].casefold().encode("utf-8", "surrogatepass"))
        done = end
        yield _key(state) if end > begin else None


def announcing(word: str) -> list[int]:
    """The hashes of all that :func:`words_before` may find in a word: itself, and labels with something attached."""
    import xxhash

    state, done, keys = xxhash.xxh64(), 0, []
    for end in [*(m.start() for m in _LABEL_END.finditer(word)), len(word)]:
        state.update(word[done:end].casefold().encode("utf-8", "surrogatepass"))
        done = end
        keys.append(_key(state))
    return keys


_SPAN = "struct<start:int,kind:int,end:int>"
_INSTANCE = "struct<start:int,end:int,pattern:long,value:string,known:boolean>"


def _instances(documents: DataFrame) -> DataFrame:
    """``(row, doc_id, spans, instances)``: fixed-form spans, and all identifiers with the word before each."""

    @F.pandas_udf(f"spans array<{_SPAN}>, instances array<{_INSTANCE}>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            spans = find_fixed_forms(text)
            taken, k = sorted((a, b) for a, _, b in spans), 0
            found = [(a, b, True) for a, b in taken]
            for m in _CANDIDATE.finditer(text):
                while k < len(taken) and taken[k][1] <= m.start():
                    k += 1
                if k == len(taken) or taken[k][0] >= m.end():
                    found.append((m.start(), m.end(), False))
            found.sort()
            before = words_before(text, [a for a, _, _ in found])
            rows.append(([dict(zip(("start", "kind", "end"), s)) for s in spans],
                         [{"start": a, "end": b, "pattern": word, "value": text[a:b], "known": known}
                          for (a, b, known), word in zip(found, before) if word is not None]))
        return pd.DataFrame(rows, columns=["spans", "instances"])

    found = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", scan("text").alias("f"))
    return written(found.select("row", "doc_id", "f.*"), "personal-data")


def confident_patterns(instances: DataFrame, documents: DataFrame, rounds: int = 3, least_support: int = 3,
                       least_confidence: float = 0.5) -> DataFrame:
    """``(pattern, confidence)`` of the words that mostly stand before personal data.

    ``instances`` has a row for each identifier: ``pattern`` (the hash of the word before it), ``value`` and
    whether it is ``known``. Known values have score 1. A pattern's confidence is
    the summed score of what follows it over all places where the word
    stands in the corpus, alone or as a label with something attached; an unknown value's score is the chance that at least one
    of its patterns is right. Scores and confidences feed each other for
    ``rounds`` rounds. Patterns need ``least_support`` different good values.
    """
    edges = written(
        instances.groupBy("pattern", "value").agg(F.count("*").alias("n"), F.max("known").alias("known")), "graph")
    often = written(edges.groupBy("pattern").agg(F.count("*").alias("values")).filter(F.col("values") >= least_support).select("pattern"), "frequent")


    @F.pandas_udf("array<long>")
    def patterns_in(words: pd.Series) -> pd.Series:
        return words.map(announcing)

    words = documents.select(F.explode(F.split("text", f"[{_SPACE}]+")).alias("word")).where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))
    places = words.select("n", F.explode(patterns_in("word")).alias("pattern")).join(often, "pattern", "left_semi")
    places = written(places.groupBy("pattern").agg(F.sum("n").alias("places")), "places")
    edges = edges.join(places, "pattern")
    scored = edges.withColumn("score", F.col("known").cast("double"))
    patterns = None
    for turn in range(rounds):
        support = F.sum((F.col("score") >= least_confidence).cast("int"))
        patterns = written(scored.groupBy("pattern").agg(
            F.least(F.lit(1.0), F.sum(F.col("score") * F.col("n")) / F.max("places")).alias("confidence"), support.alias("support"),
        ).filter(F.col("support") >= least_support).select("pattern", "confidence"), "patterns")
        if turn < rounds - 1:
            trusted = edges.join(patterns, "pattern", "left")
            doubt = F.sum(F.log1p(-F.least(F.coalesce("confidence", F.lit(0.0)), F.lit(0.999999))))
            values = trusted.groupBy("value").agg(F.when(F.max("known"), 1.0).otherwise(1 - F.exp(doubt)).alias("score"))
            scored = edges.join(values, "value")
    return written(patterns.filter(F.col("confidence") >= least_confidence), "patterns")


def _notation(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def scan_personal_data(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)`` for every row of ``documents``.

    E-mail and IP addresses, card and phone numbers are found by form in whole
    texts (null counts as empty). They seed a search for words that announce
    personal data; other identifiers after such words are added to ``spans`` as
    kind ``context``. Joins run on a row number of the written scan, so
    repeated and null ids do no harm.
    """
    found = _instances(documents)
    instances = found.select("row", F.explode("instances").alias("i")).select("row", "i.*").withColumn("pattern", F.lower("pattern"))
    patterns = confident_patterns(instances.select("pattern", "value", "known"), documents)
    new = instances.filter(~F.col("known")).join(patterns, "pattern", "left_semi").groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit(len(BASE_KINDS)).alias("kind"), "end")).alias("more"))
    rows = found.select("row", "doc_id", "spans").join(new, "row", "left")
    kinds = F.col("spans.kind")
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(BASE_KINDS)]
    more = F.coalesce("more", F.array().cast(f"array<{_SPAN}>"))
    return rows.select("doc_id", *counts, F.sha2(_notation(F.col("spans")), 256).alias("base_sha256"),
                       _notation(F.concat("spans", more)).alias("spans"))
