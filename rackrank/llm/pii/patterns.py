"""Rule-based PII detection using regular expressions and validation checks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "national_id", "secret", "person", "address")

MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII entity of type `kind` covering the half-open range [`start`, `end`)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind. Invalid matches are dropped, not retried."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", IP, _is_ip),
        ("card", CARD, _is_card),
        ("phone", PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain. A forward search would rescan long words from every character."""
    search_start = 0
    for domain in DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
        else:
            search_start = domain.start()


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    reversed_digits = _extract_digits(text)[::-1]
    terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed_digits)
    )
    return 13 <= len(reversed_digits) <= 19 and sum(terms) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15
