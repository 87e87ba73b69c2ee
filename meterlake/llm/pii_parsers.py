"""Parsers that expand an anchor, such as an at-sign or the keyword "IBAN", into a PII span.

Each parser receives the text, the anchor's offsets and the end of the span it last consumed. It returns None, or the
consumed span with a validity flag. No parser backtracks beyond its own span, so a scan takes linear time.
"""

import ipaddress
import re
import string
from typing import NamedTuple


class Anchor(NamedTuple):
    """An anchor's offsets. ``floor`` is the lowest offset its parser may scan back to."""

    start: int
    end: int
    floor: int


class ParsedSpan(NamedTuple):
    """The character range a parser consumed, and whether it is a valid match."""

    start: int
    end: int
    valid: bool


_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HEX_OR_COLON = frozenset(string.hexdigits + ":")

_DIGITS = re.compile("[0-9]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_SPELLED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)+"
)
_GROUPED_DIGITS = re.compile("[0-9](?:[ -]?[0-9])*+")
_PHONE_NUMBER = re.compile("[0-9][ ().0-9-]+[0-9]")
_IPV6_REST = re.compile(r"[0-9A-Fa-f:]*(?:\.[0-9]+)*")
_LOGIN = re.compile(r"[^\s/?#@]++(?=@[\w\[])")
_KEYWORD_SUFFIX = re.compile(r"(?i: (?:number|no\.?|id))? ?[:#]? ?")
_IBAN = re.compile("[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_ASSIGNMENT = re.compile(r"""["']? ?[:=] ?["']?""")
_SECRET = re.compile(r"""[^\s"',;]*""")
_ACCESS_KEY_REST = re.compile(r"[A-Z0-9]{16}\b")


def email(text: str, at_sign: Anchor) -> ParsedSpan | None:
    """Parse an email address: a local part before the at-sign and two or more domain labels after it."""
    start = _scan_backward(text, at_sign.start, at_sign.floor, _EMAIL_LOCAL_PART_CHARS)
    end = _scan_forward(text, at_sign.end, _DOMAIN)
    return (
        ParsedSpan(start, end, True)
        if start < at_sign.start and end > at_sign.end
        else None
    )


def spelled_email(text: str, at_word: Anchor) -> ParsedSpan | None:
    """Parse an obfuscated email address such as ``name [at] host [dot] org``."""
    local_part_end = at_word.start - text.endswith(" ", at_word.floor, at_word.start)
    start = _scan_backward(text, local_part_end, at_word.floor, _EMAIL_LOCAL_PART_CHARS)
    end = _scan_forward(text, at_word.end, _SPELLED_DOMAIN)
    return (
        ParsedSpan(start, end, True)
        if start < local_part_end and end > at_word.end
        else None
    )


def ipv4(text: str, digit: Anchor) -> ParsedSpan:
    """Parse four dot-separated octets of at most 255. If there are fewer than four, consume only the first."""
    end = first_octet_end = _scan_forward(text, digit.start, _DIGITS)
    for _ in range(3):
        if (
            not text.startswith(".", end)
            or (next_end := _scan_forward(text, end + 1, _DIGITS)) == end + 1
        ):
            return ParsedSpan(digit.start, first_octet_end, False)
        end = next_end
    octets = (octet.lstrip("0") for octet in text[digit.start : end].split("."))
    return ParsedSpan(
        digit.start, end, all((len(octet), octet) <= (3, "255") for octet in octets)
    )


def ipv6(text: str, colon: Anchor) -> ParsedSpan:
    """Parse an IPv6 address around a colon. It must contain a decimal digit and lie on word boundaries."""
    start = _scan_backward(text, colon.start, colon.floor, _HEX_OR_COLON)
    end = _scan_forward(text, colon.end, _IPV6_REST)
    candidate = text[start:end]
    is_plausible = (
        candidate.count(":") > 1
        and ":" in candidate.strip(":")
        and bool(_extract_digits(candidate))
    )
    return ParsedSpan(
        start,
        end,
        is_plausible and _has_word_boundaries(text, start, end) and _is_ipv6(candidate),
    )


def card(text: str, digit: Anchor) -> ParsedSpan:
    """Parse digits optionally separated by single spaces or hyphens, and validate the whole run as a card number."""
    end = _scan_forward(text, digit.start, _GROUPED_DIGITS)
    return ParsedSpan(
        digit.start, end, _is_card_number(_extract_digits(text[digit.start : end]))
    )


def unbroken_card(text: str, digit: Anchor) -> ParsedSpan:
    """Parse a card number without separators, ignoring any neighbouring numbers."""
    end = _scan_forward(text, digit.start, _DIGITS)
    return ParsedSpan(
        digit.start,
        end,
        _is_card_number(text[digit.start : end])
        and _has_word_boundaries(text, digit.start, end),
    )


def phone(text: str, plus: Anchor) -> ParsedSpan | None:
    """Parse a plus sign and all following digits and separators as a phone number of 9 to 15 digits."""
    end = _scan_forward(text, plus.end, _PHONE_NUMBER)
    return (
        ParsedSpan(
            plus.start, end, 9 <= len(_extract_digits(text[plus.end : end])) <= 15
        )
        if end > plus.end
        else None
    )


def leading_phone(text: str, plus: Anchor) -> ParsedSpan | None:
    """Parse a phone number followed by another number, taking the longest prefix of groups with 9 to 15 digits."""
    pos, n_digits, longest_span = plus.end, 0, None
    for group in text[pos : _scan_forward(text, pos, _PHONE_NUMBER)].split(" "):
        n_digits += len(_extract_digits(group))
        if 9 <= n_digits <= 15 and (trimmed := group.rstrip("().-")):
            longest_span = ParsedSpan(plus.start, pos + len(trimmed), True)
        pos += len(group) + 1
    return longest_span


def phone_link(text: str, scheme: Anchor) -> ParsedSpan:
    """Parse the local phone number after a URI scheme such as ``tel:``."""
    start = _scan_forward(text, scheme.end, _KEYWORD_SUFFIX)
    end = _scan_forward(text, start, _PHONE_NUMBER)
    return ParsedSpan(
        start,
        end,
        _has_word_boundaries(text, scheme.start, end)
        and 7 <= len(_extract_digits(text[start:end])) <= 15,
    )


def url_login(text: str, scheme: Anchor) -> ParsedSpan:
    """Parse the username and password between a URL's scheme and its host."""
    end = _scan_forward(text, scheme.end, _LOGIN)
    return ParsedSpan(scheme.end, end, end > scheme.end)


def iban(text: str, cue: Anchor) -> ParsedSpan | None:
    """Parse an IBAN after its keyword, taking the longest prefix of groups that passes the mod-97 checksum."""
    start = _scan_forward(text, cue.end, _KEYWORD_SUFFIX)
    candidate = text[start : _scan_forward(text, start, _IBAN)]
    while len(number := candidate.replace(" ", "")) >= 15:
        if (
            int(
                "".join(
                    str(int(character, 36)) for character in number[4:] + number[:4]
                )
            )
            % 97
            == 1
        ):
            return ParsedSpan(start, start + len(candidate), True)
        candidate = candidate.rpartition(" ")[0]
    return None


def account(text: str, cue: Anchor) -> ParsedSpan:
    """Parse an account or ID number of 6 to 20 digits after a keyword such as ``account no.``."""
    start = _scan_forward(text, cue.end, _KEYWORD_SUFFIX)
    end = _scan_forward(text, start, _GROUPED_DIGITS)
    return ParsedSpan(
        start,
        end,
        _has_word_boundaries(text, cue.start, end)
        and 6 <= len(_extract_digits(text[start:end])) <= 20,
    )


def assigned_secret(text: str, cue: Anchor) -> ParsedSpan | None:
    """Parse the value in ``password=...``. To exclude prose, require at least eight characters including a digit."""
    if (start := _scan_forward(text, cue.end, _ASSIGNMENT)) == cue.end:
        return None
    end = _scan_forward(text, start, _SECRET)
    return ParsedSpan(
        start, end, end - start >= 8 and bool(_extract_digits(text[start:end]))
    )


def access_key(text: str, prefix: Anchor) -> ParsedSpan:
    """Parse an AWS access key ID: a fixed prefix followed by 16 uppercase letters or digits."""
    end = _scan_forward(text, prefix.end, _ACCESS_KEY_REST)
    return ParsedSpan(
        prefix.start,
        end,
        end > prefix.end and _has_word_boundaries(text, prefix.start, end),
    )


def _scan_forward(text: str, start: int, pattern: re.Pattern) -> int:
    """Return the end offset of the match at ``start``, or ``start`` if the pattern does not match."""
    return match.end() if (match := pattern.match(text, start)) else start


def _scan_backward(
    text: str, start: int, min_start: int, allowed_chars: frozenset[str]
) -> int:
    while start > min_start and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )


def _extract_digits(candidate: str) -> str:
    return "".join(filter(str.isdigit, candidate))


def _is_card_number(digits: str) -> bool:
    """Return whether the string has 13 to 19 digits and passes the Luhn checksum."""
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << (i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ipv6(candidate: str) -> bool:
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return True
