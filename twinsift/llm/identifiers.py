"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from typing import NamedTuple

import regex

_LOCAL_PART = r"[A-Za-z0-9._%+-]"

# A match that fails at the start of a run of letters or digits also fails inside it. The
# lookbehinds skip those attempts, keeping the search linear without changing the results.
_PATTERNS = {
    "email": regex.compile(
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
    ),
    "ip": regex.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9]++(?:[\x20-][0-9]++)*"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

KINDS = tuple(_PATTERNS)

# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code point offsets."""

    kind: str
    start: int
    end: int


def _digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _is_valid(kind: str, match: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") or "0" for octet in match.split("."))
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    if kind == "card":
        return 12 <= len(digits := _digits(match)) <= 19 and _passes_luhn(digits)
    return kind != "phone" or 9 <= len(_digits(match)) <= 15


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by start, then kind."""
    spans = [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _is_valid(kind, match.group())
    ]
    return sorted(spans, key=lambda span: span.start)


def normalise_entity(span: Span, text: str) -> str:
    """Return the canonical entity key for a span, ignoring case and number formatting."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_digits(value) if span.kind in ('card', 'phone') else value.lower()}"
