"""Regex detection and validation of PII with a fixed format."""

import re
from collections.abc import Iterator

from boxspark.llm.span_tagger import Span

KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns consume the leading run even if the rest does not match. No match could
# start later in that run, so skipping it keeps the search linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NOT_DIGIT = re.compile(r"[^0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost matches of each kind, sorted by start, then in ``KINDS`` order."""
    return sorted(_iter_matches(text), key=lambda span: span.start)


def passes_luhn(digits: str) -> bool:
    undoubled, doubled = digits[::-2], digits[-2::-2]
    return (
        sum(map(int, undoubled)) + sum(sum(divmod(2 * int(d), 10)) for d in doubled)
    ) % 10 == 0


def _iter_matches(text: str) -> Iterator[Span]:
    if "@" in text:
        yield from (
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    if not any(digit in text for digit in "0123456789"):
        return
    for match in _IP.finditer(text):
        if match[1] and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
        ):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 19 and passes_luhn(
            digits
        ):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            yield Span("phone", *match.span())
