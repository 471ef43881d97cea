"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) in linear time."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pricesieve.llm.spans import LabelledSpan

# The email and IP suffix groups are optional so that a long run without a suffix is scanned once, not from every offset.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?")
_IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def find_identifiers(text: str) -> Iterator[LabelledSpan]:
    """Yield the leftmost, non-overlapping matches of each kind that pass validation, ordered by kind and then start."""
    if "@" in text:
        yield from (
            ("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    if _DIGIT.search(text):
        yield from (
            ("ip", *match.span())
            for match in _IP.finditer(text)
            if match[1] and _is_ip(match[0])
        )
        yield from (
            ("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card(match[0])
        )
        yield from (
            ("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        )


def canonicalize_identifier(kind: str, raw_value: str) -> str:
    """Return the canonical ``kind:value`` form: digits only for card and phone numbers, lowercase otherwise."""
    return f"{kind}:{_extract_digits(raw_value) if kind in ('card', 'phone') else raw_value.lower()}"


def _extract_digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )
