"""Detect personal identifiers in a single text: format-validated matches, and candidates with their contexts.

Every regex in this module runs in linear time on any input.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import accumulate

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Kind assigned to matches that have the format of an IP address or card number but fail validation.
DECOY = "decoy"
# Prefilter: a text with no match for this pattern contains no identifier detectable by format.
TRIGGER_PATTERN = r"[0-9@_]|[\[(]at[\])]"
MIN_CANDIDATE_CHARS = 7
_CONTEXT_CHARS = 48
_VALUE_SLOTS = 1 << 20

_EMAIL_LOCAL_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(
    r"""(?<![\w@.+-]) (?:
          \(?[0-9]+\)? (?:[ ./-]\(?[0-9]+\)?)+ (?<!\)) (?![\w@])  # groups of digits
        | [\w.+-]+ [ ]?[\[(]at[\])][ ]? [\w.-]*\w                 # a spelled-out address
        | (?=[\w.+-]*?[0-9@_]) [\w@][\w@.+-]*\w                   # a word with a digit, an at sign or an underscore
    )""",
    re.VERBOSE,
)
_WORD = re.compile(r"[^\W\d_]+")
_TOKEN = re.compile(r"\w+|\S")
_INSIDE_WORD = re.compile(r"(?<=\w)\w")
_DIGITS = re.compile(r"\d+")
_SPACES = re.compile(r"\s+")

Span = tuple[str | None, int, int]


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each `@`, since trying every start position is quadratic in word length."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def find_validated_spans(text: str) -> Iterator[Span]:
    """Yield (kind, start, end) for the leftmost valid matches of each of `IDENTIFIER_KINDS`, and for `DECOY` matches."""
    yield from _find_emails(text)
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        yield (
            "ip"
            if all(len(octet) < 4 and int(octet or 0) <= 255 for octet in octets)
            else DECOY
        ), *match.span()
    for match in _CARD.finditer(text):
        digits = "".join(_DIGITS.findall(match[0]))
        if 16 <= len(digits) <= 19:
            yield "card" if _passes_luhn(digits) else DECOY, *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= sum(map(len, _DIGITS.findall(match[0]))) <= 15:
            yield "phone", *match.span()


def find_candidate_spans(
    text: str, excluded_spans: list[Span], min_chars: int = MIN_CANDIDATE_CHARS
) -> Iterator[Span]:
    """Yield unclassified spans that look like identifiers and do not overlap `excluded_spans`."""
    excluded_spans = sorted((start, end) for _, start, end in excluded_spans)
    running_max_end = [0, *accumulate((end for _, end in excluded_spans), max)]
    for match in _CANDIDATE.finditer(text):
        if (
            len(match[0]) >= min_chars
            and running_max_end[bisect_left(excluded_spans, (match.end(),))]
            <= match.start()
        ):
            yield None, *match.span()


def value_slot(value: str) -> int | None:
    """Return the hash bucket of a value's leading word or symbol, or None if it starts with neither."""
    first_token = _TOKEN.match(value)
    return first_token and zlib.crc32(first_token[0].encode()) % _VALUE_SLOTS


@dataclass(frozen=True)
class KnownValueFilter:
    """Bounded-size approximate filter over known values. Stores a bitmask of lengths modulo 64 per `value_slot`."""

    lengths: Mapping[int, int] = field(default_factory=dict)
    shortest: int = MIN_CANDIDATE_CHARS
    longest: int = 0

    def spans(self, text: str) -> Iterator[Span]:
        """Yield every occurrence of a known value that does not split a word, along with some false positives."""
        for token in _TOKEN.finditer(text) if self.lengths else ():
            length_mask, start = (
                self.lengths.get(value_slot(token[0]), 0) % 2**64,
                token.start(),
            )
            while length_mask:
                min_length = length_mask.bit_length() - 1
                ends = range(
                    start + min_length, min(start + self.longest, len(text)) + 1, 64
                )
                yield from (
                    (None, start, end)
                    for end in ends
                    if end > start and not _INSIDE_WORD.match(text, end)
                )
                length_mask -= 1 << min_length


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return context patterns for a span, such as `me at _`.

    Patterns cover one or two words before the span, one or two after it, and one on each side, within the same line.
    """
    before = text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
    left_contexts = [before[word.start() :] for word in _WORD.finditer(before)][::-1][
        :2
    ]
    right_contexts = [after[: word.end()] for word in _WORD.finditer(after)][:2]
    patterns = [f"{left}_" for left in left_contexts] + [
        f"_{right}" for right in right_contexts
    ]
    patterns += [
        f"{left}_{right}" for left, right in zip(left_contexts[:1], right_contexts)
    ]
    return [_SPACES.sub(" ", _DIGITS.sub("0", pattern.lower())) for pattern in patterns]
