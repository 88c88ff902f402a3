"""Extract PII seeds and candidate identifiers from a single text, along with their context tokens.

Every regex runs in linear time, even on very long sequences of letters or digits.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import regex

PII_KINDS = ("email", "ip", "card", "phone")

MENTIONS_TYPE = """array<struct<
    kind: string, start: int, end: int, value: string, shape: string, far_left: string, left: string, right: string
>>"""
OCCURRENCES_TYPE = "array<struct<start: int, end: int, value: string>>"

_EMAIL = regex.compile(
    r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = regex.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Matches groups of digits, or a token containing a digit or an at sign.
_CANDIDATE = regex.compile(
    r"""(?<![\w@.%+/-])
    (?: \(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,7}){1,5}(?![\w@])
      | (?=[\w.%+/-]*?[0-9@])[\w@.%+/-]*\w )""",
    regex.VERBOSE,
)
_MIN_CANDIDATE_LENGTH = 6

_RUN = regex.compile(r"\w+")
_TOKEN = regex.compile(r"\w+|[^\w\s]+")
_PIECE = regex.compile(r"\w+|\W")
_INSIDE_WORD = regex.compile(r"(?<=\w)\w")
_CONTEXT_CHARS = 48
_DIGITS = "0123456789"
_DIGITS_TO_ZERO = str.maketrans(_DIGITS, "0" * len(_DIGITS))


def mentions_in(text: str) -> list[tuple]:
    """Return ``MENTIONS_TYPE`` rows: seeds with their kind, then candidates that overlap no seed, with a null kind."""
    if not any(char in text for char in f"@{_DIGITS}"):
        return []
    spans = list(_find_seed_matches(text))
    seed_mask = bytearray(len(text))
    for _, start, end in spans:
        seed_mask[start:end] = b"\1" * (end - start)
    for start, end in (match.span() for match in _CANDIDATE.finditer(text)):
        if end - start >= _MIN_CANDIDATE_LENGTH and 1 not in seed_mask[start:end]:
            spans.append((None, start, end))
    return [
        (
            kind,
            start,
            end,
            text[start:end],
            _get_value_shape(text[start:end]),
            *_context(text, start, end),
        )
        for kind, start, end in spans
    ]


def build_value_finder(values: Iterable[str]) -> Callable[[str], list[tuple]]:
    """Build a function that finds exact matches of arbitrary values and returns ``OCCURRENCES_TYPE`` rows.

    Partial-word matches and matches fully covered by seeds are excluded.
    """
    search_values = set(values) - {""}
    lengths_by_prefix = defaultdict(set)
    for value in search_values:
        lengths_by_prefix[_PIECE.match(value)[0]].add(len(value))

    def find(text: str) -> list[tuple]:
        occurrences = [
            (token.start(), end, value)
            for token in _PIECE.finditer(text)
            for length in lengths_by_prefix.get(token[0], ())
            if (end := token.start() + length) <= len(text)
            and (value := text[token.start() : end]) in search_values
            and not _INSIDE_WORD.match(text, end)
        ]
        if not occurrences:
            return []
        seed_mask = bytearray(len(text))
        for _, start, end in _find_seed_matches(text):
            seed_mask[start:end] = b"\1" * (end - start)
        return [
            (start, end, value)
            for start, end, value in occurrences
            if 0 in seed_mask[start:end]
        ]

    return find


def _find_seed_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind. Matches that fail validation are not retried."""
    for kind, pattern, is_valid in zip(
        PII_KINDS, (_EMAIL, _IP, _CARD, _PHONE), (bool, _is_ip, _is_card, _is_phone)
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(value: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in value.split("."))
    )


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = [int(char) for char in reversed(value) if char in _DIGITS]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= sum(char in _DIGITS for char in value) <= 15


def _get_value_shape(value: str) -> str:
    """Collapse each numeric, alphabetic or mixed run to one symbol, keep punctuation and append a length bucket."""
    shape = _RUN.sub(
        lambda match: "0" if match[0].isdigit() else "a" if match[0].isalpha() else "x",
        value,
    )
    return f"{shape} {len(value) // 4}"


def _context(text: str, start: int, end: int) -> list[str]:
    """Return the two tokens before a span and the one after it, lowercased and with digits normalized to 0."""
    before = _TOKEN.findall(
        text[max(start - _CONTEXT_CHARS, 0) : start].lower().translate(_DIGITS_TO_ZERO)
    )
    after = _TOKEN.findall(
        text[end : end + _CONTEXT_CHARS].lower().translate(_DIGITS_TO_ZERO)
    )
    return ["", "", *before][-2:] + [*after, ""][:1]
