"""Detection patterns, validation rules and pseudonymisation functions for each kind of PII.

Each kind's ``replace`` takes a regex match and a keyed permutation. It returns a valid value in the
same format, or None if the match fails validation. Values are normalised before being permuted, so
differently punctuated occurrences of a value map to the same pseudonym.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from string import digits
from typing import NamedTuple

from chartmill.llm.feistel import Permutation

# Dates are permuted within this inclusive range.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

# Month names by language.
_ENGLISH_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
).split()
_FRENCH_MONTHS = (
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
).split()
_SPANISH_MONTHS = (
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()

_MONTH = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _ENGLISH_MONTHS)
_YEAR_SEQUENCE_PATTERN = re.compile("(?:(?:19|20)[0-9]{2}[ -]){3}(?:19|20)[0-9]{2}")
_HEX_DIGITS = digits + "abcdef"

# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(0, 10), 2: range(10, 100), 3: range(100, 256)}


class PiiKind(NamedTuple):
    """A rule for one kind of PII. Replaces the ``value`` group if present, else the whole match."""

    name: str
    pattern: str
    replace: Callable[[re.Match, Permutation], str | None]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _substitute_characters(text: str, characters: str, pattern: str = "[0-9]") -> str:
    replacements = iter(characters)
    return re.sub(pattern, lambda _: next(replacements), text)


def _luhn_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _pseudonymize_card(match: re.Match, permutation: Permutation) -> str | None:
    """Permute a card number, keeping the leading industry digit and recomputing the Luhn digit."""
    number = _extract_digits(match[0])
    if _luhn_digit(number[:-1]) != number[-1] or _YEAR_SEQUENCE_PATTERN.fullmatch(
        match[0]
    ):
        return None
    payload = number[0] + permutation.string(number[1:-1])
    return _substitute_characters(match[0], payload + _luhn_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(character, 36)) for character in f"{account}{country}00")
    return f"{98 - int(number) % 97:02d}"


def _pseudonymize_iban(match: re.Match, permutation: Permutation) -> str | None:
    iban = match[0].replace(" ", "")
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if (
        not 15 <= len(iban) <= 34
        or _iban_check_digits(country, account) != check_digits
    ):
        return None
    account = permutation.string(account)
    return _substitute_characters(
        match[0], country + _iban_check_digits(country, account) + account, r"\w"
    )


def _is_ssn(number: str) -> bool:
    area = int(number[:3])
    group = int(number[3:5])
    serial = int(number[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _pseudonymize_ssn(match: re.Match, permutation: Permutation) -> str | None:
    number = _extract_digits(match[0])
    if not _is_ssn(number):
        return None
    return _substitute_characters(match[0], permutation.string(number, valid=_is_ssn))


def _pseudonymize_phone(match: re.Match, permutation: Permutation) -> str | None:
    """Permute a phone number. The country code is outside the ``value`` group and is preserved."""
    number = _extract_digits(match["value"])
    return (
        _substitute_characters(match["value"], permutation.string(number))
        if 7 <= len(number) <= 14
        else None
    )


def _pseudonymize_ipv4(match: re.Match, permutation: Permutation) -> str | None:
    octets = match[0].split(".")
    ranges = [_OCTET_RANGES[len(octet)] for octet in octets]
    value, size = 0, 1
    for octet, octet_range in zip(octets, ranges):
        if int(octet) not in octet_range:
            return None
        value = value * len(octet_range) + octet_range.index(int(octet))
        size = size * len(octet_range)
    value = permutation.number(value, size)
    permuted_octets = []
    for octet_range in reversed(ranges):
        value, index = divmod(value, len(octet_range))
        permuted_octets.insert(0, str(octet_range[index]))
    return ".".join(permuted_octets)


def _pseudonymize_ipv6(match: re.Match, permutation: Permutation) -> str | None:
    """Permute an IPv6 address. Skip matches with no letter, like ``1::2``, which are often code."""
    has_letter = re.compile("[a-f]").search
    address = match[0].lower()
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return None
    if not has_letter(address):
        return None
    pseudonym = permutation.string(
        address, [c if c == ":" else _HEX_DIGITS for c in address], has_letter
    )
    return pseudonym.upper() if match[0].isupper() else pseudonym


def _ordinal_suffix(day: int, months: Sequence[str]) -> str:
    if months == _FRENCH_MONTHS:
        return "er" if day == 1 else ""
    return "th" if 11 <= day <= 13 else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")


def _pseudonymize_date(
    match: re.Match, permutation: Permutation, months: Sequence[str] = _ENGLISH_MONTHS
) -> str | None:
    """Permute a date, preserving its format and the minimum width of numeric days and months."""
    month = match["month"]
    month_prefixes = [name[: len(month)] for name in months]
    month_number = int(month) if month.isdigit() else month_prefixes.index(month) + 1
    try:
        date_value = date(int(match["year"]), month_number, int(match["day"]))
    except ValueError:
        return None
    if not FIRST_DAY <= date_value <= LAST_DAY:
        return None
    day_offset = permutation.number(
        (date_value - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1
    )
    date_value = date.fromordinal(FIRST_DAY.toordinal() + day_offset)
    if month.isdigit():
        width = min(len(month), len(match["day"]))
        month = str(date_value.month).zfill(width)
    else:
        width = 2 if match["day"].startswith("0") else 1
        month = months[date_value.month - 1][: None if month in months else 3]
    fields = {
        "year": str(date_value.year),
        "month": month,
        "day": str(date_value.day).zfill(width),
    }
    if match.groupdict().get("suffix") is not None:
        fields["suffix"] = _ordinal_suffix(date_value.day, months)
    text = match[0]
    for name in sorted(fields, key=match.start, reverse=True):
        start, end = (position - match.start() for position in match.span(name))
        text = text[:start] + fields[name] + text[end:]
    return text


def _pseudonymize_email(match: re.Match, permutation: Permutation) -> str:
    """Permute an email address, preserving punctuation, case and the top-level domain."""
    prefix, dot, tld = match[0].rpartition(".")
    return permutation.string(prefix) + dot + tld


def _pseudonymize_secret(match: re.Match, permutation: Permutation) -> str:
    """Permute a secret. The result is hexadecimal if and only if the input is."""
    value = match["value"]
    is_hex = re.compile("[0-9a-f]+").fullmatch
    if is_hex(value):
        return permutation.string(
            value, [digits if c in digits else "abcdef" for c in value]
        )
    return permutation.string(value, valid=lambda candidate: not is_hex(candidate))


def _with_token_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so it cannot match inside a word or a longer dotted or dashed number."""
    return rf"(?<![0-9A-Za-z])(?<![0-9][.-])(?:{pattern})(?![0-9A-Za-z]|[.-][0-9])"


def _build_month_name_date_kind(
    after_day: str, months: Sequence[str], before_year: str = " "
) -> PiiKind:
    """Build a ``PiiKind`` for day-month-year dates that use the given month names."""
    month_pattern = f"(?P<month>{'|'.join(months)})"
    pattern = _with_token_boundaries(
        f"{_DAY}{after_day}{month_pattern}{before_year}{_YEAR}"
    )
    return PiiKind("date", pattern, partial(_pseudonymize_date, months=months))


_YEAR = "(?P<year>[0-9]{4})"
_SUFFIX = "(?P<suffix>st|nd|rd|th)?"
_DAY = "(?P<day>[0-9]{1,2})"
_MONTH_NUMBER = "(?P<month>[0-9]{1,2})"

# When matches overlap, earlier entries take precedence.
PII_KINDS = (
    PiiKind(
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,256}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiKind(
        "secret", r"\b(?:AKIA|ASIA)(?P<value>[A-Z0-9]{16})\b", _pseudonymize_secret
    ),
    PiiKind(
        "secret",
        r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?"
        r"(?P<value>(?=[A-Za-z_+/-]{0,511}[0-9])[A-Za-z0-9_+/-]{8,512})",
        _pseudonymize_secret,
    ),
    PiiKind(
        "iban",
        _with_token_boundaries("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}"),
        _pseudonymize_iban,
    ),
    PiiKind(
        "iban",
        _with_token_boundaries(
            "[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?"
        ),
        _pseudonymize_iban,
    ),
    PiiKind("card", _with_token_boundaries("[0-9]{13,19}"), _pseudonymize_card),
    PiiKind(
        "card",
        _with_token_boundaries(
            r"[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})"
        ),
        _pseudonymize_card,
    ),
    PiiKind(
        "ssn", _with_token_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"), _pseudonymize_ssn
    ),
    PiiKind(
        "ip_address",
        _with_token_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
        _pseudonymize_ipv4,
    ),
    PiiKind(
        "ip_address",
        r"(?<![\w:])[0-9A-Fa-f]{3,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!:?\w)",
        _pseudonymize_ipv6,
    ),
    PiiKind(
        "date",
        rf"(?<![0-9A-Za-z]){_YEAR}([-/]){_MONTH_NUMBER}\2{_DAY}(?![0-9])",
        _pseudonymize_date,
    ),
    PiiKind(
        "date",
        _with_token_boundaries(f"{_MONTH_NUMBER}/{_DAY}/{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiKind(
        "date",
        _with_token_boundaries(rf"{_DAY}([-./]){_MONTH_NUMBER}\2{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiKind(
        "date",
        _with_token_boundaries(f"{_MONTH_NUMBER}-{_DAY}-{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiKind(
        "date",
        _with_token_boundaries(rf"(?P<month>{_MONTH})\.? {_DAY}{_SUFFIX},? {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiKind(
        "date",
        _with_token_boundaries(
            rf"{_DAY}{_SUFFIX} (?:of )?(?P<month>{_MONTH})\.?,? {_YEAR}"
        ),
        _pseudonymize_date,
    ),
    _build_month_name_date_kind(r"\. ", _GERMAN_MONTHS),
    _build_month_name_date_kind("(?P<suffix>er|) ", _FRENCH_MONTHS),
    _build_month_name_date_kind(" de ", _SPANISH_MONTHS, " del? "),
    PiiKind(
        "phone",
        _with_token_boundaries(
            r"(?:\+?1[ .-]?)?(?P<value>(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})"
        ),
        _pseudonymize_phone,
    ),
    PiiKind(
        "phone",
        _with_token_boundaries(r"\+[0-9]{1,3}(?P<value>[0-9]{10})"),
        _pseudonymize_phone,
    ),
    PiiKind(
        "phone",
        _with_token_boundaries(r"\+[0-9]{2}(?P<value>[0-9]{8}|[0-9]{12,13})"),
        _pseudonymize_phone,
    ),
    PiiKind(
        "phone",
        _with_token_boundaries(
            r"\+[0-9]{1,3}[ .-](?P<value>\(?[0-9]{1,4}\)?(?:[ .-][0-9]{2,8}){1,4})"
        ),
        _pseudonymize_phone,
    ),
)
