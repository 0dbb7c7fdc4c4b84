"""Format-preserving pseudonymisation of personally identifiable information (PII).

A keyed permutation replaces each value that passes validation with another valid value of the same
format. The mapping is one-to-one and deterministic across documents and runs, so it needs no
lookup table and no shuffle. Anyone with the key can restore the original text: the output is
pseudonymised, not anonymised.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from ipaddress import IPv6Address
from itertools import batched
from string import ascii_lowercase, digits, hexdigits
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgergate.llm.columns import with_struct_fields
from ledgergate.llm.feistel import FeistelPermutation, permute_symbols

RESULT_SCHEMA = (
    "text string, pii_spans array<struct<kind: string, start: long, end: long>>"
)
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
# Valid area, group and serial numbers for US social security numbers.
SSN_FIELDS = (
    [f"{area:03}" for area in range(1, 900) if area != 666],
    [f"{group:02}" for group in range(1, 100)],
    [f"{serial:04}" for serial in range(1, 10_000)],
)
# Octets grouped by digit count, so that an address keeps its length.
OCTET_ALPHABETS = [
    list(map(str, span)) for span in (range(10), range(10, 100), range(100, 256))
]

# Every format contains one of these characters, so lines without them can be skipped.
PII_PREFILTER_PATTERN = re.compile("[0-9@]")
# Word boundaries consider only ASCII letters and digits: many scripts put no space before a number.
NUMBER_START = r"(?<![A-Za-z0-9+])(?<![0-9][.-])"
NUMBER_END = r"(?![A-Za-z0-9]|[.-][0-9])"
SHORT_MONTHS = tuple(name[:3] for name in MONTHS)
MONTH_PATTERN = "|".join(MONTHS + SHORT_MONTHS)
# Longer values are permuted in chunks of this many characters to keep the running time linear.
MAX_SYMBOLS_PER_CHUNK = 256


@dataclass(frozen=True)
class FormatPreservingCipher:
    """A keyed, format-preserving permutation. `step` is 1 to pseudonymise and -1 to restore."""

    key: bytes
    step: int

    def symbols(
        self, purpose: str, symbols: Sequence[str], alphabets: Sequence
    ) -> list[str]:
        return permute_symbols(self.key, purpose, symbols, alphabets, self.step)

    def characters(
        self, purpose: str, text: str, get_alphabet: Callable[[str], str]
    ) -> str:
        """Permute the characters that have an alphabet, preserving separators and ASCII case."""
        chars = [c.lower() if c.isascii() else c for c in text]
        positions = [pos for pos, c in enumerate(chars) if get_alphabet(c)]
        for chunk_idx, chunk in enumerate(batched(positions, MAX_SYMBOLS_PER_CHUNK)):
            old_chars = [chars[pos] for pos in chunk]
            tweak = f"{purpose} {chunk_idx or ''}".strip()
            for pos, new_char in zip(
                chunk,
                self.symbols(tweak, old_chars, list(map(get_alphabet, old_chars))),
            ):
                chars[pos] = new_char.upper() if "A" <= text[pos] <= "Z" else new_char
        return "".join(chars)

    def digits(self, purpose: str, text: str) -> str:
        return self.characters(purpose, text, lambda c: digits if c in digits else "")


def _permute_email(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    """Permute the local part and domain separately, so addresses that share a domain still do."""
    local_part, domain, tld = match.groups()
    if not domain:
        return None
    new_local_part = cipher.characters("mailbox", local_part, _alphabet_for_char)
    return f"{new_local_part}@{cipher.characters('domain', domain, _alphabet_for_char)}.{tld}"


def _alphabet_for_char(character: str) -> str:
    """Return digits, a-z, or the same-category characters in the 256-code-point Unicode page."""
    if character.isascii():
        return (
            digits
            if character in digits
            else ascii_lowercase if character.isalpha() else ""
        )
    page_start = ord(character) & ~0xFF
    page_chars = map(chr, range(max(page_start, 0x80), page_start + 0x100))
    return "".join(c for c in page_chars if category(c) == category(character))


def _permute_card(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    return (
        None
        if _luhn_sum(match[0]) % 10
        else _permute_account_number(match, cipher, "card")
    )


def _permute_account_number(
    match: re.Match, cipher: FormatPreservingCipher, purpose: str = "account"
) -> str:
    """Permute the digits, choosing the last to preserve the Luhn remainder and so card validity."""
    payload = cipher.digits(purpose, match[0][:-1])
    return payload + str((_luhn_sum(match[0]) - _luhn_sum(payload + "0")) % 10)


def _luhn_sum(number: str) -> int:
    reversed_digits = [int(c) for c in reversed(number) if c in digits]
    return sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )


def _permute_iban(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    country, check_digits, account = match.groups()
    if check_digits != _iban_check_digits(country, account):
        return None
    account = cipher.characters(f"iban {country}", account, _alphabet_for_char)
    return country + _iban_check_digits(country, account) + account


def _iban_check_digits(country: str, account: str) -> str:
    rotated = account.replace(" ", "") + country + "00"
    return f"{98 - int(''.join(str(int(c, 36)) for c in rotated)) % 97:02}"


def _permute_ssn(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    if not all(
        field in valid_values for field, valid_values in zip(match.groups(), SSN_FIELDS)
    ):
        return None
    return "-".join(cipher.symbols("ssn", match.groups(), SSN_FIELDS))


def _permute_phone(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    """Permute only the national number, so it maps the same with or without a country code."""
    country_code, national_number = match.groups()
    if not 7 <= sum(c in digits for c in national_number) <= 14:
        return None
    return country_code + cipher.digits("phone", national_number)


def _permute_ipv4(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    octets = match[0].split(".")
    alphabets = [OCTET_ALPHABETS[len(octet) - 1] for octet in octets]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(cipher.symbols("ipv4", octets, alphabets))


def _permute_ipv6(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    def get_alphabet(character: str) -> str:
        return (
            digits
            if character in digits
            else "abcdef" if character in hexdigits else ""
        )

    try:
        IPv6Address(match[0])
    except ValueError:
        return None
    return cipher.characters("ipv6", match[0], get_alphabet)


def _permute_date(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    """Permute the calendar date rather than its digits, so it maps the same in every format.

    Days 1 to 12 of a month map only to days 1 to 12. An unambiguously day-first date therefore
    stays unambiguous, and the MM/DD and DD/MM interpretations never produce the same text.
    """
    month_names = next(
        (names for names in (MONTHS, SHORT_MONTHS) if match["month"] in names), None
    )
    month = (
        month_names.index(match["month"]) + 1 if month_names else int(match["month"])
    )
    try:
        old_date = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    if not FIRST_DAY <= old_date <= LAST_DAY:
        return None
    permutation = FeistelPermutation(
        cipher.key, "date", (LAST_DAY - FIRST_DAY).days + 1
    )
    new_date = old_date
    while new_date == old_date or (new_date.day > len(MONTHS)) != (
        old_date.day > len(MONTHS)
    ):
        new_date = FIRST_DAY + timedelta(
            permutation.successor((new_date - FIRST_DAY).days, cipher.step)
        )
    is_padded = not month_names and len(match["month"]) == len(match["day"]) == 2
    fields = {
        "year": str(new_date.year),
        "month": (
            month_names[new_date.month - 1]
            if month_names
            else str(new_date.month).zfill(2 * is_padded)
        ),
        "day": str(new_date.day).zfill(2 * is_padded),
    }
    formatted = match[0]
    for name in sorted(fields, key=match.start, reverse=True):
        start, end = (pos - match.start() for pos in match.span(name))
        formatted = formatted[:start] + fields[name] + formatted[end:]
    return formatted


def _number(pattern: str) -> re.Pattern:
    return re.compile(NUMBER_START + pattern + NUMBER_END)


YEAR = "(?P<year>[0-9]{4})"
MONTH_NUMBER = "(?P<month>[0-9]{1,2})"
DAY = "(?P<day>[0-9]{1,2})"
# (kind, pattern, replacer); a replacer returns None for invalid values. Earlier entries win overlaps.
PII_FORMATS = (
    # Tokens without a domain also match and are left unchanged, so that each is scanned only once.
    (
        "email",
        re.compile(r"(\w[\w.%+'’-]*+)(?:@([\w.-]+)\.([^\W\d_]{2,}))?"),
        _permute_email,
    ),
    ("iban", _number("([A-Z]{2})([0-9]{2})([A-Z0-9]{11,30})"), _permute_iban),
    (
        "iban",
        _number("([A-Z]{2})([0-9]{2})((?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"),
        _permute_iban,
    ),
    (
        "phone",
        _number(r"(\+[0-9]{1,3}[ .-]?|)(\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4})"),
        _permute_phone,
    ),
    (
        "phone",
        _number(r"(\+[0-9]{1,3}[ .-]|)([0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4})"),
        _permute_phone,
    ),
    ("card", _number("[0-9]{13,19}"), _permute_card),
    ("card", _number("(?:[0-9]{4}[ -]){3}[0-9]{4}"), _permute_card),
    ("card", _number("[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"), _permute_card),
    ("account", _number("[0-9]{16}"), _permute_account_number),
    ("account", _number("(?:[0-9]{4}[ -]){3}[0-9]{4}"), _permute_account_number),
    ("ssn", _number("([0-9]{3})-([0-9]{2})-([0-9]{4})"), _permute_ssn),
    ("ip", _number(r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}"), _permute_ipv4),
    (
        "ip",
        _number("(?<!:)[0-9a-fA-F]{4}(?:::?[0-9a-fA-F]{1,4}){1,7}(?!:)"),
        _permute_ipv6,
    ),
    (
        "date",
        re.compile(f"{NUMBER_START}{YEAR}-{MONTH_NUMBER}-{DAY}(?![0-9])"),
        _permute_date,
    ),
    (
        "date",
        _number(f"{YEAR}(?P<mark>[/.]){MONTH_NUMBER}(?P=mark){DAY}"),
        _permute_date,
    ),
    ("date", _number(rf"{DAY}\.{MONTH_NUMBER}\.{YEAR}"), _permute_date),
    ("date", _number(f"{MONTH_NUMBER}/{DAY}/{YEAR}"), _permute_date),
    ("date", _number(f"{DAY}/{MONTH_NUMBER}/{YEAR}"), _permute_date),
    ("date", _number(rf"(?P<month>{MONTH_PATTERN})\.? {DAY},? {YEAR}"), _permute_date),
    ("date", _number(rf"{DAY} (?P<month>{MONTH_PATTERN})\.? {YEAR}"), _permute_date),
    (
        "phone",
        _number(r"(\+(?:[17]|[0-9]{2,3}?))((?:[ .-]?\(?[0-9]{1,4}\)?){1,5}[0-9])"),
        _permute_phone,
    ),
)
PII_KINDS = frozenset(kind for kind, _, _ in PII_FORMATS)


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    kinds: Collection[str] = PII_KINDS,
    text_column: str = "text",
) -> DataFrame:
    """Replace PII in `text_column` and add `pii_spans`, the pseudonyms' offsets in the new text.

    Supported kinds are email, phone, card (Luhn), iban (mod 97), ssn, ip, date (1900 to 2099), and
    account: exactly 16 digits that fail the Luhn check, such as a mistyped card number. Separators
    and ASCII case are preserved, check digits are recomputed, and no value maps to itself. Values
    that fail validation are left unchanged. Spans are zero-based, end-exclusive code point
    offsets. Dates like `1/2/2020` are parsed month-first, falling back to day-first.

    Null and empty texts are returned unchanged, with no spans. Texts are scanned in full.
    Duplicate rows get identical results, and an empty input produces an empty result. An existing
    `pii_spans` column is replaced; other columns pass through.
    """
    return _rewrite_documents(docs, FormatPreservingCipher(key, 1), kinds, text_column)


def restore(
    docs: DataFrame,
    key: bytes,
    kinds: Collection[str] = PII_KINDS,
    text_column: str = "text",
) -> DataFrame:
    """Reverse `pseudonymise`, given the same key and kinds.

    A date is restored to the same day, but may gain a leading zero or an unabbreviated month name.
    All other values are restored exactly.
    """
    return _rewrite_documents(
        docs, FormatPreservingCipher(key, -1), kinds, text_column
    ).drop("pii_spans")


def rewrite_text(
    text: str, cipher: FormatPreservingCipher, kinds: Collection[str]
) -> tuple[str, list[tuple]]:
    """Return the text with its PII values permuted, and a (kind, start, end) span for each."""
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for start, end, kind, replacement in _iter_replacements(text, cipher, kinds):
        write_pos += start - read_pos
        spans.append((kind, write_pos, write_pos + len(replacement)))
        parts += [text[read_pos:start], replacement]
        read_pos = end
        write_pos = write_pos + len(replacement)
    return "".join([*parts, text[read_pos:]]), spans


def _iter_replacements(
    text: str, cipher: FormatPreservingCipher, kinds: Collection[str]
) -> Iterator[tuple]:
    line_end = 0
    while prefilter_match := PII_PREFILTER_PATTERN.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.start()) + 1 or len(text)
        line, replacements = text[line_start:line_end], []
        replaced_mask = bytearray(len(line))
        for kind, pattern, replacer in PII_FORMATS:
            if kind not in kinds or kind == "email" and "@" not in line:
                continue
            for match in pattern.finditer(line):
                start, end = match.span()
                if not any(replaced_mask[start:end]) and (
                    replacement := replacer(match, cipher)
                ):
                    replaced_mask[start:end] = b"\1" * (end - start)
                    replacements.append(
                        (line_start + start, line_start + end, kind, replacement)
                    )
        yield from sorted(replacements)


def _rewrite_documents(
    docs: DataFrame,
    cipher: FormatPreservingCipher,
    kinds: Collection[str],
    text_column: str,
) -> DataFrame:
    if not cipher.key:
        raise ValueError("the key must not be empty")
    if unknown_kinds := set(kinds) - PII_KINDS:
        raise ValueError(
            f"unknown kinds {sorted(unknown_kinds)}; choose from {sorted(PII_KINDS)}"
        )
    result_type = DataType.fromDDL(RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        results = [
            rewrite_text(t.as_py(), cipher, kinds) if t.is_valid else (None, [])
            for t in texts
        ]
        return pa.array(results, arrow_type)

    output_schema = result_type.simpleString().replace("text:", f"`{text_column}`:", 1)
    return with_struct_fields(
        docs, rewrite_batch(make_valid_utf8(text_column)).cast(output_schema)
    )
