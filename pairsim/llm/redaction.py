"""Redaction of text spans."""

from collections.abc import Iterable

PLACEHOLDER = "[REDACTED]"


def redact(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """Replace each (start, end) span with `PLACEHOLDER`, merging overlapping spans."""
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
