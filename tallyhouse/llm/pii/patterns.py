"""Pattern matching for PII with a fixed, verifiable format. Every search runs in linear time on any input."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *PATTERN_KINDS,
    "person",
    "address",
    "birth_date",
    "national_id",
    "bank_account",
    "secret",
)

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC = re.compile(r"[0-9][0-9 .-]{6,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A half-open range of code points and the kind of PII it contains."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether a string of digits ends in a valid Luhn check digit."""
    return (
        sum(map(int, digits[::-2]))
        + sum(LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching the domain and extending left. Matching the local part first could be quadratic."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _is_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Find email addresses, IPv4 addresses, card numbers, and phone numbers in international format.

    Matches of the same kind are leftmost and non-overlapping, but different kinds may overlap. A match that fails
    validation is dropped without trying a shorter one.
    """
    yield from _find_emails(text)
    for numeric_run in _NUMERIC.finditer(text):
        for match in _IP.finditer(text, *numeric_run.span()):
            if all(map(_is_octet, match[0].split("."))):
                yield Span("ip", *match.span())
        for match in _CARD.finditer(text, *numeric_run.span()):
            digits = _NOT_DIGITS.sub("", match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
            yield Span("phone", *match.span())
