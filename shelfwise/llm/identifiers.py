"""Detect PII and identifier-like candidate spans in a single text."""

import re
from collections.abc import Callable
from typing import NamedTuple

from shelfwise.shipping import register_pickle_by_value

MIN_CANDIDATE_CHARS = 6

register_pickle_by_value(__name__)


class Mention(NamedTuple):
    """A span of code points, ``[start, end)``. ``kind`` is set only for validated mentions."""

    kind: str | None
    start: int
    end: int


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


# A regex and a validator per PII kind. To avoid quadratic time, the first two never retry inside a
# run of characters that failed to match: "email" consumes the run, and "ip" uses a lookbehind.
_RECOGNIZERS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: "@" in match,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
PII_KINDS = tuple(_RECOGNIZERS)

_IDENTIFIER_HINT_PATTERN = re.compile(r"[0-9@_]")
_CANDIDATE_PATTERN = re.compile(
    r"(?:\+|\((?=[0-9]+\)))?[0-9]++(?:[ ().-]{1,2}[0-9]++(?![\w@]))++|@?\w++(?:[.%+@:/-]\w++)*+"
)


def find_mentions(text: str) -> list[Mention]:
    """Return the validated PII mentions in ``text``, plus candidates that do not overlap them.

    Matches of each kind are leftmost and non-overlapping. If a match fails validation, its
    substrings are not retried. A candidate is a sequence of digit groups, or a token containing a
    digit, an ``@`` or an underscore.
    """
    if not _IDENTIFIER_HINT_PATTERN.search(text):
        return []
    validated = [
        Mention(kind, *match.span())
        for kind, (pattern, is_valid) in _RECOGNIZERS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    mention_mask = bytearray(len(text))
    for _, start, end in validated:
        mention_mask[start:end] = b"\1" * (end - start)
    return validated + [
        Mention(None, *match.span())
        for match in _CANDIDATE_PATTERN.finditer(text)
        if len(match[0]) >= MIN_CANDIDATE_CHARS
        and _IDENTIFIER_HINT_PATTERN.search(match[0])
        and mention_mask.find(1, *match.span()) < 0
    ]


def find_plain_tokens(text: str) -> list[Mention]:
    """Return the ordinary words and short numbers that overlap no ``find_mentions`` span."""
    mention_mask = bytearray(len(text))
    for _, start, end in find_mentions(text):
        mention_mask[start:end] = b"\1" * (end - start)
    spans = map(re.Match.span, _CANDIDATE_PATTERN.finditer(text))
    return [Mention(None, *span) for span in spans if mention_mask.find(1, *span) < 0]


def token_values(text: str) -> set[str]:
    """Return all distinct lowercased tokens, whether or not they look like identifiers."""
    return set(map(str.lower, _CANDIDATE_PATTERN.findall(text)))
