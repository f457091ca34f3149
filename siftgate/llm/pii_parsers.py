"""Parsers that expand an anchor, such as an at sign or the word "password", into the surrounding PII match.

Each parser takes the text, the anchor's start and end offsets, and `min_start`, the end of its previous match, which a
new match must not start before. It returns either None or the match's start, end and validation result. A match that
fails validation is not retried with a shorter span, so each parser reads a character only a few times.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

Match = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], Match]

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_INTERNATIONAL_DOMAIN = re.compile(r"[\w-]++(?:\.[\w-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++", re.IGNORECASE
)
_IPV6_REST = re.compile(r"[0-9A-Fa-f:]*+(?:\.[0-9]++)*+")
_URL_REST = re.compile(r"""[^\s<>"']*[^\s<>"'.,;:!?)\]]""")
_PERSONAL_URL = re.compile(
    r"[^/?#@]++@|[^/?#]*+/(?:[~@]|(?:u|users?|in|people|profiles?)/)\w", re.IGNORECASE
)
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?\b")
_STREET_PREFIX = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w'.-]*){1,3}\Z")
_MAX_STREET_PREFIX_CHARS = 80
_LABEL_SUFFIX = r"(?i:[ ](?:number|no\.?|nr\.?|id))?(?: is)?[ \t]*+[:=#]?[ \t]*+"


@dataclass(frozen=True)
class PiiType:
    """A type of PII, defined by its lowercase anchor strings and the parser to run at each occurrence."""

    name: str
    anchors: Sequence[str]
    parse: Parser


def _make_anchored_parser(pattern: str, is_valid: Callable[[str], bool]) -> Parser:
    """Create a parser for values that start at their anchor. A value is only valid if any optional group matched."""
    regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, min_start: int) -> Match:
        match = regex.match(text, start)
        return match and (
            *match.span(),
            None not in match.groups() and is_valid(match[0]),
        )

    return parse


def _make_keyword_parser(pattern: str, is_valid: Callable[[str], bool]) -> Parser:
    """Create a parser for values that follow a keyword. The pattern's last matched group captures the value."""
    regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, min_start: int) -> Match:
        is_mid_word = text[start - 1 : start].islower() and text[start].islower()
        match = None if is_mid_word else regex.match(text, end)
        return match and (
            *match.span(match.lastindex),
            is_valid(match[match.lastindex]),
        )

    return parse


def _scan_left(
    text: str, position: int, min_start: int, predicate: Callable[[str], bool]
) -> int:
    while position > min_start and predicate(text[position - 1]):
        position -= 1
    return position


def _is_international_local_part_char(character: str) -> bool:
    return character.isalnum() or character in _LOCAL_PART_CHARS


def _parse_email(text: str, start: int, end: int, min_start: int) -> Match:
    local_start = _scan_left(text, start, min_start, _LOCAL_PART_CHARS.__contains__)
    domain = _DOMAIN.match(text, end)
    return (local_start, domain.end(), True) if domain and local_start < start else None


def _parse_international_email(
    text: str, start: int, end: int, min_start: int
) -> Match:
    local_start = _scan_left(text, start, min_start, _is_international_local_part_char)
    domain = _INTERNATIONAL_DOMAIN.match(text, end)
    return (
        (local_start, domain.end(), not text[local_start : domain.end()].isascii())
        if domain and local_start < start
        else None
    )


def _parse_obfuscated_email(text: str, start: int, end: int, min_start: int) -> Match:
    local_end = start - (text[start - 1 : start] == " ")
    local_start = _scan_left(
        text, local_end, min_start, _is_international_local_part_char
    )
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        (local_start, domain.end(), True)
        if domain and local_start < local_end
        else None
    )


def _parse_ipv6(text: str, start: int, end: int, min_start: int) -> Match:
    match_start = _scan_left(text, start, min_start, _IPV6_CHARS.__contains__)
    match_end = _IPV6_REST.match(text, end).end()
    if text[match_start - 1 : match_start].isalnum():
        match_start = end
    if text.endswith(":", match_start, match_end) and not text.endswith(
        "::", match_start, match_end
    ):
        match_end -= 1
    address = text[match_start:match_end]
    is_candidate = (
        not text[match_end : match_end + 1].isalnum()
        and len(address) > 6
        and bool(_extract_digits(address))
    )
    return match_start, match_end, is_candidate and _is_ipv6(address)


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True


def _parse_personal_url(text: str, start: int, end: int, min_start: int) -> Match:
    match = _URL_REST.match(text, end)
    return match and (start, match.end(), bool(_PERSONAL_URL.match(match[0])))


def _parse_iban(text: str, start: int, end: int, min_start: int) -> Match:
    match = _IBAN.match(text, start - 2) if start - 2 >= min_start else None
    if not match:
        return None
    # A short uppercase word after the IBAN can match as an extra group, so also try without the last group.
    for candidate in (match[0], match[0].rpartition(" ")[0]):
        iban = candidate.replace(" ", "")
        if (
            len(iban) >= 15
            and int(
                "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
            )
            % 97
            == 1
        ):
            return match.start(), match.start() + len(candidate), True
    return *match.span(), False


def _parse_street_address(text: str, start: int, end: int, min_start: int) -> Match:
    prefix = (
        None
        if text[end : end + 1].isalpha()
        else _STREET_PREFIX.search(
            text, max(min_start, start - _MAX_STREET_PREFIX_CHARS), start
        )
    )
    return prefix and (prefix.start(), end, True)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(
        int, re.fullmatch(r"(\d{3})\D?(\d{2})\D?(\d{4})", value).groups()
    )
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_secret(value: str) -> bool:
    """Return whether the value looks like a credential rather than a word, a placeholder or a code snippet."""
    return bool(_extract_digits(value)) and not re.search(r"[(){}<>\[\]]", value)


# PII types that nearly every corpus is screened for, using their standard, basic definitions.
BASE_PII_TYPES = (
    PiiType("email", ["@"], _parse_email),
    PiiType(
        "ip",
        string.digits,
        _make_anchored_parser(r"[0-9]++((?:\.[0-9]++){3})?", _is_ipv4),
    ),
    PiiType(
        "card",
        string.digits,
        _make_anchored_parser(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    ),
    PiiType(
        "phone",
        ["+"],
        _make_anchored_parser(
            r"\+[0-9][ ().0-9-]+[0-9]", _make_digit_count_validator(9, 15)
        ),
    ),
)

PII_TYPES = (
    *BASE_PII_TYPES,
    PiiType("international_email", ["@"], _parse_international_email),
    PiiType("spelled_email", ["[at]", "(at)"], _parse_obfuscated_email),
    PiiType("ipv6", [":"], _parse_ipv6),
    PiiType(
        "url",
        [
            "http://",
            "https://",
            "ftp://",
            "ssh://",
            "mysql://",
            "postgres://",
            "postgresql://",
        ],
        _parse_personal_url,
    ),
    PiiType(
        "street",
        [" street", " avenue", " road", " lane", " drive", " boulevard"],
        _parse_street_address,
    ),
    PiiType("iban", string.digits, _parse_iban),
    PiiType(
        "account",
        ["account", "acct", "konto", "compte", "cuenta"],
        _make_keyword_parser(
            rf"{_LABEL_SUFFIX}([0-9](?:[ -]?[0-9])++)",
            _make_digit_count_validator(6, 20),
        ),
    ),
    PiiType(
        "national_id",
        ["ssn", "social security"],
        _make_keyword_parser(
            rf"{_LABEL_SUFFIX}([0-9]{{3}}[ -]?[0-9]{{2}}[ -]?[0-9]{{4}})\b",
            _is_social_security_number,
        ),
    ),
    PiiType(
        "local_phone",
        ["tel", "tel.", "telephone", "phone", "mobile", "fax"],
        _make_keyword_parser(
            rf"{_LABEL_SUFFIX}(\(?[0-9][ ()./0-9-]+[0-9])",
            _make_digit_count_validator(7, 15),
        ),
    ),
    PiiType(
        "secret",
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
            "secret_key",
        ],
        _make_keyword_parser(
            r"""["']?[ \t]*+[:=][ \t]*+["']?([^\s"',;&]{8,}+)""", _is_secret
        ),
    ),
)
