"""Detects PII in standard formats using regex patterns and validators. All run in linear time."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled span covering ``text[start:end]``, with offsets in code points."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def luhn_sum(digits: list[int]) -> int:
    return sum(digits[::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )


def _is_ip(text: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    return (
        16 <= len(digits := _extract_digits(text)) <= 19 and luhn_sum(digits) % 10 == 0
    )


# The email pattern also consumes a word without a domain, and the ip pattern starts only at a number's first digit.
# Neither changes the results, but both avoid retrying the match at every position in a long run of letters or digits.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind, excluding those that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
