"""Regex patterns and validators for PII that can be identified by format alone."""

from collections.abc import Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


# The regex and validator for each entity type. A match that fails after (*SKIP) would also fail
# from any later start position before that point, so skipping those keeps the search linear.
_PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
BASE_KINDS = tuple(_PATTERNS)


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield each pattern's leftmost matches that pass validation.

    Spans of the same kind never overlap.
    """
    for kind, (pattern, is_valid) in _PATTERNS.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span())
