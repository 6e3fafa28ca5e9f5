"""PII parsers that expand an anchor match into a span and validate it.

Each parser takes the text, the anchor's start and end offsets, and the offset it has already consumed up to.
It returns the updated offset and the valid spans, which avoids parsing the same range repeatedly.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

Span = tuple[str, int, int]
ParseResult = tuple[int, list[Span]]

_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_letters)
_CAPITALS_AND_DIGITS = frozenset(string.ascii_uppercase) | _DIGITS
_DOMAIN_LABEL_CHARS = _LETTERS | _DIGITS | {"-"}
_MAILBOX_CHARS = _DOMAIN_LABEL_CHARS | set("._%+")
_USER_INFO_CHARS = _MAILBOX_CHARS | set(":~!$&*=")
_PHONE_CHARS = _DIGITS | set(" ().-")
_DASHED_NUMBER_CHARS = _DIGITS | {"-"}

# Optional suffix and separators between a keyword and its value, as in "account no.: 123".
_KEYWORD_SUFFIX = re.compile(r"(?: ?(?:number|no\b))?[ .:#=]{0,4}", re.IGNORECASE)
_PRINTED_CARD = re.compile(
    r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
)
_SOCIAL_SECURITY = re.compile(
    r"(?!000|666|9)[0-9]{3}-?(?!00)[0-9]{2}-?(?!0000)[0-9]{4}"
)


def parse_email(text: str, at_sign: int, after: int, read_to: int) -> ParseResult:
    """Parse an email address: a local part, an at-sign and at least two domain labels."""
    start = _scan_backward(text, at_sign, _MAILBOX_CHARS, read_to)
    end, n_labels = _scan_dotted_parts(text, after, _DOMAIN_LABEL_CHARS)
    return (
        (end, [("email", start, end)])
        if start < at_sign and n_labels > 1
        else (read_to, [])
    )


def parse_ip(text: str, dot: int, _after: int, read_to: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    start = _scan_backward(text, dot, _DIGITS, read_to)
    end, n_octets = _scan_dotted_parts(text, start, _DIGITS, at_most=4)
    if n_octets < 4:
        return read_to, []
    octets = (octet.lstrip("0") for octet in text[start:end].split("."))
    return end, (
        [("ip", start, end)]
        if all(len(octet) < 4 and int(octet or 0) < 256 for octet in octets)
        else []
    )


def parse_card(text: str, start: int, _after: int, _read_to: int) -> ParseResult:
    """Parse a card number, alone or adjacent to other numbers, allowing single spaces or dashes as separators."""
    end = _scan_forward(text, start, _DIGITS)
    while text[end : end + 1] in (" ", "-") and text[end + 1 : end + 2] in _DIGITS:
        end = _scan_forward(text, end + 1, _DIGITS)
    if _is_card(text[start:end]):
        return end, [("card", start, end)]
    candidates = _PRINTED_CARD.finditer(text, start, end)
    return end, [
        ("adjoined_card", *match.span()) for match in candidates if _is_card(match[0])
    ]


def parse_phone(text: str, plus: int, _after: int, _read_to: int) -> ParseResult:
    """Parse an international phone number of 10 to 15 digits, ending at a space if other numbers follow."""
    end = _find_phone_end(text, plus + 1)
    if 10 <= len(_extract_digits(text[plus:end])) <= 15:
        return end, [("phone", plus, end)]
    cutoff, n_digits = plus - 1, 0
    for group in text[plus:end].split(" "):
        cutoff = cutoff + 1 + len(group)
        n_digits = n_digits + len(_extract_digits(group))
        if n_digits >= 10:
            break
    return end, (
        [
            (
                "adjoined_phone",
                plus,
                _scan_backward(text, cutoff, _PHONE_CHARS - _DIGITS, plus),
            )
        ]
        if 10 <= n_digits <= 15
        else []
    )


def parse_url_user(text: str, _scheme: int, after: int, _read_to: int) -> ParseResult:
    """Parse URL userinfo: the username and optional password between the scheme and an at-sign."""
    end = _scan_forward(text, after, _USER_INFO_CHARS)
    return after, (
        [("url_user", after, end)] if after < end and text.startswith("@", end) else []
    )


def parse_national_phone(text: str, cue: int, after: int, _read_to: int) -> ParseResult:
    """Parse a phone number of 7 to 15 digits following a phone keyword."""
    start = _KEYWORD_SUFFIX.match(text, after).end()
    end = _find_phone_end(text, start)
    valid = _starts_word(text, cue) and 7 <= len(_extract_digits(text[start:end])) <= 15
    return end, [("national_phone", start, end)] if valid else []


def parse_account(text: str, cue: int, after: int, _read_to: int) -> ParseResult:
    """Parse an account number of 6 to 20 digits following an account keyword."""
    start = _KEYWORD_SUFFIX.match(text, after).end()
    end = _scan_backward(
        text, _scan_forward(text, start, _DASHED_NUMBER_CHARS), frozenset("-"), start
    )
    valid = _starts_word(text, cue) and 6 <= len(_extract_digits(text[start:end])) <= 20
    return end, [("account", start, end)] if valid else []


def parse_social_security(
    text: str, cue: int, after: int, _read_to: int
) -> ParseResult:
    """Parse a nine-digit SSN following its keyword, rejecting ranges that are never issued."""
    start = _KEYWORD_SUFFIX.match(text, after).end()
    end = _scan_forward(text, start, _DASHED_NUMBER_CHARS)
    valid = _starts_word(text, cue) and _SOCIAL_SECURITY.fullmatch(text, start, end)
    return end, [("ssn", start, end)] if valid else []


def parse_iban(text: str, cue: int, after: int, _read_to: int) -> ParseResult:
    """Parse an IBAN following its keyword, consuming uppercase alphanumeric groups until the checksum passes."""
    start = pos = _KEYWORD_SUFFIX.match(text, after).end()
    iban = ""
    while (
        _starts_word(text, cue)
        and (end := _scan_forward(text, pos, _CAPITALS_AND_DIGITS)) > pos
    ):
        iban += text[pos:end]
        if (
            15 <= len(iban) <= 34
            and iban[:2].isalpha()
            and iban[2:4].isdigit()
            and _passes_mod_97(iban)
        ):
            return end, [("iban", start, end)]
        if len(iban) >= 34 or not text.startswith(" ", end):
            break
        pos = end + 1
    return after, []


def parse_street(text: str, space: int, after: int, read_to: int) -> ParseResult:
    """Parse a street address: a house number, one to three capitalised words and a suffix such as "Street"."""
    pos = space
    for _ in range(0 if text[after : after + 1].isalnum() else 3):
        word_start = _scan_backward(text, pos, _LETTERS, read_to)
        if (
            word_start <= read_to
            or not text[word_start].isupper()
            or text[word_start - 1] != " "
        ):
            break
        pos = word_start - 1
        number_start = _scan_backward(text, pos, _DIGITS, read_to)
        if 0 < pos - number_start <= 5 and _starts_word(text, number_start):
            return after, [("street", number_start, after)]
    return read_to, []


class Parser(NamedTuple):
    """A parse function and the anchor strings that trigger it."""

    parse: Callable[[str, int, int, int], ParseResult]
    anchors: Iterable[str]


def _case_variants(*keywords: str) -> set[str]:
    return {
        convert(keyword)
        for keyword in keywords
        for convert in (str.lower, str.upper, str.title, str.capitalize)
    }


PARSERS = (
    Parser(parse_email, ["@"]),
    Parser(parse_ip, [f".{digit}" for digit in string.digits]),
    Parser(parse_card, string.digits),
    Parser(parse_phone, [f"+{digit}" for digit in string.digits]),
    Parser(parse_url_user, _case_variants("http://", "https://", "ftp://", "ssh://")),
    Parser(
        parse_national_phone,
        _case_variants("tel:", "tel.", "phone", "telephone", "mobile", "fax"),
    ),
    Parser(parse_account, _case_variants("account", "acct")),
    Parser(parse_social_security, _case_variants("ssn", "social security")),
    Parser(parse_iban, _case_variants("iban")),
    Parser(
        parse_street, [" Street", " Avenue", " Road", " Boulevard", " Lane", " Drive"]
    ),
)


def _scan_forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while text[pos : pos + 1] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: frozenset[str], limit: int) -> int:
    while pos > limit and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_dotted_parts(
    text: str, start: int, allowed: frozenset[str], at_most: int | None = None
) -> tuple[int, int]:
    """Scan parts separated by single dots and return the end offset and the part count."""
    end = _scan_forward(text, start, allowed)
    n_parts = int(end > start)
    while (
        n_parts not in (0, at_most)
        and text.startswith(".", end)
        and text[end + 1 : end + 2] in allowed
    ):
        end = _scan_forward(text, end + 1, allowed)
        n_parts = n_parts + 1
    return end, n_parts


def _find_phone_end(text: str, start: int) -> int:
    return _scan_backward(
        text, _scan_forward(text, start, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, start
    )


def _starts_word(text: str, pos: int) -> bool:
    return pos == 0 or not text[pos - 1].isalnum()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _is_card(text: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) % 10
        == 0
    )


def _passes_mod_97(iban: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
