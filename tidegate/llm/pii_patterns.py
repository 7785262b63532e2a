"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A leftmost match never starts mid-number. Skipping those positions keeps matching linear on long digit runs.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning backwards from each @, since a forward search is quadratic on long words."""
    lower_bound = 0
    for domain in _DOMAIN.finditer(text):
        lower_bound = max(lower_bound, text.rfind("@", lower_bound, domain.start()))
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_LOCAL_PART)
        )
        if start < domain.start():
            lower_bound = domain.end()
            yield Span("email", start, lower_bound)


def _is_ip(candidate: str) -> bool:
    return all(
        len(part) <= 3 and int(part or 0) <= 255
        for part in (part.lstrip("0") for part in candidate.split("."))
    )


def _is_card(candidate: str) -> bool:
    digits = [int(digit) for digit in reversed(candidate) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 10 <= sum(map(str.isdigit, candidate)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return, for each PII kind, the leftmost non-overlapping matches that pass its validation."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans
