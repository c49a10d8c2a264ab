"""Detect personally identifiable information (PII) and secrets in text."""

import ipaddress
import string
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from jobmart.llm.name_lists import (
    CYRILLIC,
    GIVEN_NAMES,
    GREEK,
    LATIN,
    SURNAME_ENDINGS,
    TITLES,
    UNSTATED,
)

DIGIT = "D"
NONZERO_DIGIT = "N"
HEX_DIGIT = "H"
CHECK_DIGIT = "K"


class Mention(NamedTuple):
    """One occurrence of an entity, at ``text[start:end]``.

    ``value`` is the entity's canonical form. ``shape`` is the format mask a surrogate must match:
    upper-case letters are placeholders for a digit class or a letter in a given script, and all
    other characters are literals. For names, the shape is just the script and gender.
    """

    kind: str
    start: int
    end: int
    value: str
    shape: str


def compute_luhn_check_digit(digits: str) -> str:
    """Return the Luhn check digit to append to a partial card number."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def compute_iban_check_digits(country: str, account: str) -> str:
    """Return the two mod-97 check digits of an IBAN."""
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _detect_script(letter: str) -> str:
    name = unicodedata.name(letter, "")
    return CYRILLIC if "CYRILLIC" in name else GREEK if "GREEK" in name else LATIN


def _get_shape(value: str) -> str:
    return "".join(
        DIGIT if c.isdigit() else _detect_script(c) if c.isalnum() else c for c in value
    )


def _keep_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _parse_email(written: str) -> tuple[str, str]:
    prefix, dot, top_level_domain = written.rpartition(".")
    return written, _get_shape(prefix) + dot + top_level_domain


def _parse_phone(written: str) -> tuple[str, str] | None:
    national_number = _keep_alphanumeric(_COUNTRY_CODE.sub("", written)).lstrip("0")
    shape = NONZERO_DIGIT.ljust(len(national_number), DIGIT)
    return (national_number, shape) if 7 <= len(national_number) <= 13 else None


def _parse_card(written: str) -> tuple[str, str] | None:
    digits = _keep_alphanumeric(written)
    is_valid = compute_luhn_check_digit(digits[:-1]) == digits[-1]
    # Treat 16 digits as PII even if mistyped. Other lengths need a valid checksum and card prefix.
    if len(digits) != 16 and not (is_valid and digits[0] in "3456"):
        return None
    return digits, digits[0].ljust(len(digits) - 1, DIGIT) + (
        CHECK_DIGIT if is_valid else DIGIT
    )


def _parse_iban(written: str) -> tuple[str, str] | None:
    iban = _keep_alphanumeric(written)
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    shape = country + 2 * CHECK_DIGIT + _get_shape(account)
    return (
        (iban, shape)
        if compute_iban_check_digits(country, account) == check_digits
        else None
    )


def _parse_number(written: str) -> tuple[str, str]:
    return written, _get_shape(written)


def _parse_ipv6(written: str) -> tuple[str, str] | None:
    try:
        ipaddress.IPv6Address(written)
    except ValueError:
        return None
    return written, regex.sub("[^:]", HEX_DIGIT, written)


def _parse_secret(written: str) -> tuple[str, str]:
    value = _SECRET_PREFIX_PATTERN.sub("", written)
    return value, (
        _get_shape(value) if value.strip(string.hexdigits) else HEX_DIGIT * len(value)
    )


class _EntityFormat(NamedTuple):
    """An entity detection rule. ``pattern`` runs only where ``cue``, a cheap Arrow filter, hits."""

    kind: str
    cue: str
    pattern: str
    read: Callable[[str], tuple[str, str] | None]

    def find(self, text: str) -> Iterator[Mention]:
        for match in regex.finditer(self.pattern, text, overlapped=True):
            if entity := self.read(match[0].lower()):
                yield Mention(self.kind, *match.span(), *entity)


# Country calling codes: the listed one- and two-digit codes, otherwise three digits.
_COUNTRY_CODE = regex.compile(
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|...)"
)
# Provider-specific access key prefixes.
_SECRET_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk-|[rs]k_live_|xox[abp]-"
_SECRET_PREFIX_PATTERN = regex.compile(f"(?i)^(?:{_SECRET_PREFIXES})(?=.{{16}})")
_SECRET_LABEL = r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)["']? *[=:]"""
_HAS_DIGIT = r"(?=[\w/+-]*?[0-9])"
_ALNUM_CHARS = r"0-9\p{Latin}\p{Greek}\p{Cyrillic}"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def _build_number_pattern(*patterns: str) -> str:
    """Build a regex matching any given ASCII digit pattern, except in a longer word or number."""
    return rf"(?a)(?<![0-9A-Za-z]|\d[.-])(?:{'|'.join(patterns)})(?![0-9A-Za-z]|[.-]\d)"


_ENTITY_FORMATS = (
    _EntityFormat(
        "email",
        "@",
        rf"(?<![{_ALNUM_CHARS}._%+-])[{_ALNUM_CHARS}._%+-]++@(?:[{_ALNUM_CHARS}-]++\.)+[{_ALNUM_CHARS}]{{2,}}+(?<![0-9])",
        _parse_email,
    ),
    _EntityFormat(
        "secret",
        _SECRET_LABEL,
        rf"""{_SECRET_LABEL} *(?:["']\K[^\s"']{{6,}}+(?=["'])"""
        rf"|\K{_HAS_DIGIT}[\w/+-]{{8,}}+(?:\.[\w/+-]++)*+)",
        _parse_secret,
    ),
    _EntityFormat(
        "secret",
        _SECRET_PREFIXES,
        rf"(?<![\w/+-])(?:(?:{_SECRET_PREFIXES}){_HAS_DIGIT}[\w-]{{16,}}|AKIA[A-Z]{{16}}\b)",
        _parse_secret,
    ),
    _EntityFormat(
        "secret",
        "PRIVATE KEY-----",
        r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+\K[\w/+=\s]{40,}+",
        _parse_secret,
    ),
    _EntityFormat(
        "iban",
        r"[A-Z]{2}\d\d ?[0-9A-Z]{4}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b",
        _parse_iban,
    ),
    _EntityFormat(
        "phone",
        r"\+\d|\d{3}[ .-]\d{4}|0\d[\d ./-]{8}",
        _build_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+[1-9](?:[ .()-]{0,2}\d){7,10}\d{0,4}(?:[ .-]\d{1,3}(?![ .-]?\d))?",
            r"0[1-9](?:[ .]\d\d){4}",
            r"0[1-9]\d{1,3}[ /-]\d{3,4} ?\d{3,4}",
        ),
        _parse_phone,
    ),
    _EntityFormat(
        "card",
        r"\d{4}[ -]?\d{4}",
        _build_number_pattern(
            r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{5}"
        ),
        _parse_card,
    ),
    _EntityFormat(
        "ssn", r"\d-\d\d-\d", _build_number_pattern(r"\d{3}-\d\d-\d{4}"), _parse_number
    ),
    _EntityFormat(
        "ipv4",
        r"\d\.\d+\.\d+\.\d",
        _build_number_pattern(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        _parse_number,
    ),
    _EntityFormat(
        "ipv6",
        r"[[:xdigit:]]{4}:[[:xdigit:]]*:",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7}\b",
        _parse_ipv6,
    ),
)

_GIVEN_NAME_SHAPES = {
    name.lower(): "".join(shape)
    for shape, names in GIVEN_NAMES.items()
    for name in names
}
_GIVEN_NAME_PATTERN = "|".join(name.capitalize() for name in _GIVEN_NAME_SHAPES)
_TITLE_PATTERN = "|".join(TITLES)
_NAME_WORD_PATTERN = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)*+"
_PERSON_PREFILTER = rf"(?:{_GIVEN_NAME_PATTERN}|{_TITLE_PATTERN})\.? "
_PERSON_PATTERN = regex.compile(
    rf"\b(?:(?P<title>{_TITLE_PATTERN})\.?(?: (?:{_TITLE_PATTERN})\b\.?)*|(?P<word>{_GIVEN_NAME_PATTERN}))"
    rf"(?: (?:\p{{Lu}}\. ){{0,2}}(?P<word>{_NAME_WORD_PATTERN})){{1,3}}"
)
_CAPITALISED_WORD_PATTERN = regex.compile(
    rf"\b(?:{_NAME_WORD_PATTERN}|\p{{Lu}}{{2,}}+)\b"
)
_SURNAME_STEM_PATTERN = regex.compile(rf"(.{{3,}}?)(?:{'|'.join(SURNAME_ENDINGS)})")


def _find_person_names(text: str) -> Iterator[Mention]:
    """Find names starting with a title or known given name; yield all mentions of their parts."""
    name_parts = {}
    for match in _PERSON_PATTERN.finditer(text):
        *given_names, surname = (word.lower() for word in match.captures("word"))
        gender = (
            TITLES[match["title"]]
            if match["title"]
            else _GIVEN_NAME_SHAPES[given_names[0]][1]
        )
        for name in given_names:
            name_parts.setdefault(
                name,
                (
                    "given_name",
                    _GIVEN_NAME_SHAPES.get(name, _detect_script(name[0]) + gender),
                ),
            )
        name_parts.setdefault(
            _stem_surname(surname), ("surname", _detect_script(surname[0]) + UNSTATED)
        )
    for match in _CAPITALISED_WORD_PATTERN.finditer(text) if name_parts else ():
        word = match[0].lower()
        value = word if word in name_parts else _stem_surname(word)
        if value in name_parts:
            kind, shape = name_parts[value]
            yield Mention(
                kind, match.start(), match.end() - len(word) + len(value), value, shape
            )


def _stem_surname(surname: str) -> str:
    match = _SURNAME_STEM_PATTERN.fullmatch(surname)
    return match[1] if match else surname


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield (row index, text, sorted mentions) for each text with at least one mention.

    Overlaps are resolved by keeping the earliest mention, then the longest.
    """
    finders = [
        *((fmt.cue, fmt.find) for fmt in _ENTITY_FORMATS),
        (_PERSON_PREFILTER, _find_person_names),
    ]
    combined_prefilter = "|".join(f"(?:{prefilter})" for prefilter, _ in finders)
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, combined_prefilter).fill_null(False)
    )
    candidates = texts.take(rows)
    masks = [
        pc.match_substring_regex(candidates, prefilter).to_pylist()
        for prefilter, _ in finders
    ]
    for row, text, *hits in zip(rows.tolist(), candidates.to_pylist(), *masks):
        mentions = (
            m for (_, find), hit in zip(finders, hits) if hit for m in find(text)
        )
        non_overlapping = []
        for mention in sorted(
            mentions, key=lambda mention: (mention.start, -mention.end)
        ):
            if not non_overlapping or mention.start >= non_overlapping[-1].end:
                non_overlapping.append(mention)
        if non_overlapping:
            yield row, text, non_overlapping
