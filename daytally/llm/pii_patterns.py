"""Detect PII using regex patterns and checksum validation."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


# In both patterns, the second alternative consumes a run that starts no match. Otherwise the regex
# engine would retry from every character of the run, taking quadratic time.
_EMAIL = r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
_IP_ADDRESS = r"([0-9]+(?:\.[0-9]+){3})|[0-9]+"
# For each kind: prefilter characters (every match contains at least one), regex and validator.
_PATTERNS = {
    "email": ("@", _EMAIL, bool),
    "ip": ("0123456789", _IP_ADDRESS, _is_ip_address),
    "card": ("0123456789", r"([0-9](?:[ -]?[0-9])+)", _is_card),
    "phone": ("+", r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the valid leftmost non-overlapping matches of each kind, ordered by kind and start."""
    for kind, (prefilter_chars, pattern, is_valid) in _PATTERNS.items():
        if any(char in text for char in prefilter_chars):
            matches = re.finditer(pattern, text)
            yield from (
                Span(kind, *m.span()) for m in matches if m[1] and is_valid(m[1])
            )
