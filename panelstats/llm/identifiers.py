"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers.

Each identifier type is matched independently, leftmost first and without overlap. A match that
fails validation is discarded without retrying its substrings. All searches run in linear time.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_TYPES = ("email", "ip", "card", "phone")
# Text that does not match this pattern cannot contain an identifier of any type.
PREFILTER_PATTERN = r"@|\+[0-9]|[0-9](?:\.[0-9]+\.[0-9]+\.[0-9]|(?:[ -]?[0-9]){15})"

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NON_DIGIT_PATTERN = re.compile("[^0-9]")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return all identifier spans, ordered by type as in ``IDENTIFIER_TYPES``, then by start."""
    numeric_matchers = (
        ("ip", IP_PATTERN, _is_ip),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    )
    return list(_find_emails(text)) + [
        Span(identifier_type, *match.span())
        for identifier_type, pattern, is_valid in numeric_matchers
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def normalize_identifier(text: str, span: Span) -> str:
    """Return the canonical form shared by all mentions of the same entity."""
    mention = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(mention) if span.kind in ('card', 'phone') else mention.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    # Match the domain first: starting from the local part would be quadratic on long runs of letters.
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else start + 1


def _extract_digits(match: str) -> str:
    return NON_DIGIT_PATTERN.sub("", match)


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15
