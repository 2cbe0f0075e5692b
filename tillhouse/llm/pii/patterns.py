"""Regex-based detection of fixed-format PII."""

import re
from typing import NamedTuple

# Spans are reported by kind in this order. "secret" has no regex and is only detected by the tagger.
PII_KINDS = ("email", "ip", "card", "phone", "secret")


class Span(NamedTuple):
    """A PII span covering the code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def _parse_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    """Return whether a card number ends in a valid Luhn check digit."""
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_ipv4_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


# The email and IP patterns deliberately consume partial matches, which their validators then reject.
# Otherwise, scanning a long run of letters or digits would take quadratic time.
_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda match: "@" in match,
    ),
    "ip": (r"[0-9]+(?:(?:\.[0-9]+){3})?", _is_ipv4_address),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        lambda match: 13 <= len(_parse_digits(match)) <= 19
        and passes_luhn(_parse_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_parse_digits(match)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII kind, excluding those that fail validation."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
