"""Pattern-based PII detection that runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Every IP address, card number and phone number lies within a single match of this pattern.
NUMBER_RUN = re.compile(r"[+0-9][ ().0-9-]*")

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span in code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, number_runs: list[re.Match]) -> list[Span]:
    """Return the valid leftmost, non-overlapping matches of each kind, ordered by kind and start.

    A match that fails validation is discarded entirely; its substrings are not retried.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _has_valid_octets),
        ("card", _CARD, is_card_number),
        ("phone", _PHONE, lambda number: 9 <= len(_extract_digits(number)) <= 15),
    ):
        matches = (
            match
            for run in number_runs
            for match in pattern.finditer(text, *run.span())
        )
        spans += [Span(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans


def is_card_number(number: str) -> bool:
    """Return whether a number has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(number)[::-1]
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each ``@``; a regex would rescan long words at every letter."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        at_index = domain.start()
        start = min_start + len(text[min_start:at_index].rstrip(_MAILBOX_CHARS))
        if domain[1] and start < at_index:
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = at_index + 1


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]
