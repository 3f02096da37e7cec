"""Text spans that a scan finds: order, notation and digest."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

Span = tuple[str, int, int]


def notation(spans: Iterable[Span], kinds: list[str]) -> str:
    """``kind:start:end`` by start, then kind as listed, comma-joined; code points, end exclusive."""
    order = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], order.get(s[0], len(order)), s[2])))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()
