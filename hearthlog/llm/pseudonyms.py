"""Replace PII with keyed, format-preserving pseudonyms. No Python code runs on the executors.

Each value is decomposed into mixed-radix numbers, such as the digits of a card or the day of a date. A Feistel network
permutes these arrays (Bellare et al., "Format-preserving encryption", 2009), and the result is written back in the
original format. Because the mapping is a permutation, equal values get equal pseudonyms across all documents and
distinct values never collide, without a lookup table or shuffle. The mapping is reversible with the secret.

This is not a certified cipher, and an attacker who can pseudonymize chosen values can enumerate a small domain such as
dates. The key appears in query plans, so protect event logs as carefully as the secret itself.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.llm.columns import let, expand_struct

PII_KINDS = ("email", "iban", "card", "ssn", "date", "ip", "phone")

_ROUNDS = 10

# The years 1900 through 2099 span 17 × 4,297 days.
_MIN_DATE = "1900-01-01"
_DAY_RADICES = (17, 4297)

# Country calling codes are prefix-free: the listed codes have one or two digits, and all others have three.
_CALLING_CODE_PATTERN = (
    r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)

# Each character of an email address is replaced within its own alphabet: Latin, accented Latin, Greek or Cyrillic.
_LOWERCASE_ALPHABETS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHABETS = (
    string.digits,
    *_LOWERCASE_ALPHABETS,
    *(letters.upper() for letters in _LOWERCASE_ALPHABETS),
)

# Permutes an array of numbers, given a parallel array of their radices.
Permutation = Callable[[Column, Column], Column]


class _PiiFormat(NamedTuple):
    """A PII regex and the function that pseudonymizes its matches. ``rewrite`` returns null for invalid values."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permutation], Column]


def pseudonymize(
    docs: DataFrame,
    secret: str,
    *,
    text: str = "text",
    kinds: Sequence[str] = PII_KINDS,
    day_first: bool = False,
    reverse: bool = False,
) -> DataFrame:
    """Pseudonymize the PII in each full text, and add ``pii_kinds`` with the kind of each replaced value in order.

    ====== ================================================ ========================================================
    Kind   Validation                                       Preserved in the pseudonym
    ====== ================================================ ========================================================
    card   valid length, prefix and Luhn check digit        the first digit and a valid Luhn check digit
    iban   valid check digits                               the letters and valid check digits
    ssn    issuable area, group and serial numbers          the issuable ranges
    phone  North American format, or + and 8 to 15 digits   the country code
    ip     four octets up to 255                            the number of digits in each octet
    date   a date from 1900 to 2099                         the same date range
    email  a local part, @ and a domain                     the top-level domain and each character's alphabet
    ====== ================================================ ========================================================

    Separators are preserved and do not affect the pseudonym. Invalid values and all other text are left unchanged. A
    null text stays null and, like an empty text, gets an empty ``pii_kinds``. Duplicate rows are rewritten identically.

    Args:
        day_first: Whether to parse 01/02/2020 as February 1. Dot-separated dates are always day-first.
        reverse: Whether to restore the original values from their pseudonyms.
    """
    if not secret:
        raise ValueError("The secret must not be empty.")
    if not kinds or set(kinds) - set(PII_KINDS):
        raise ValueError(f"kinds must be some of {', '.join(PII_KINDS)}.")
    key = hashlib.sha256(secret.encode()).hexdigest()
    formats = [fmt for fmt in _build_pii_formats(day_first) if fmt.kind in kinds]
    pattern = f"(?<![0-9A-Za-z])(?:{'|'.join(fmt.pattern for fmt in formats)})"

    def rewrite_match(value: Column) -> Column:
        case_expr = F
        for kind, format_pattern, rewrite in formats:
            pseudonym = rewrite(
                value, partial(feistel, key=f"{key}:{kind}", reverse=reverse)
            )
            match = F.struct(
                F.lit(kind).alias("kind"),
                pseudonym.alias("pseudonym"),
                value.alias("value"),
            )
            case_expr = case_expr.when(value.rlike(f"^(?:{format_pattern})$"), match)
        return case_expr

    def build_result(new_text: Column, matched_kinds: Column) -> Column:
        return F.struct(new_text.alias(text), matched_kinds.alias("pii_kinds"))

    def apply_replacements(matches: Column) -> Column:
        segments = F.zip_with(
            F.split(content, pattern),
            matches,
            lambda prefix, match: F.concat_ws(
                "", prefix, F.coalesce(match["pseudonym"], match["value"])
            ),
        )
        return build_result(
            F.concat_ws("", segments),
            F.filter(matches, lambda match: match["pseudonym"].isNotNull())["kind"],
        )

    content = F.col(text).cast("string")
    rewritten = let(
        F.transform(
            F.regexp_extract_all(content, F.lit(pattern), 0),
            lambda match: rewrite_match(match),
        ),
        apply_replacements,
    )
    unchanged = build_result(content, F.array().cast("array<string>"))
    return expand_struct(
        docs, F.when(content.rlike("[0-9@]"), rewritten).otherwise(unchanged)
    )


def feistel(
    numbers: Column, radices: Column, *, key: str, reverse: bool = False
) -> Column:
    """Apply a Feistel permutation keyed by ``key`` to an array of numbers, each less than its radix.

    The even and odd indices form the two halves. Each round hashes the key with one half and adds the result to the other.
    """

    def apply_round(state: Column, round_number: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: i % 2 != round_number % 2)
        digest = F.sha2(
            F.concat_ws(
                ":", F.lit(key), round_number, F.to_json(radices), F.to_json(fixed_half)
            ),
            256,
        )

        def shift_element(seed: Column, value: Column, i: Column) -> Column:
            offset = F.pmod(F.xxhash64(seed, i), radices[i]) * (-1 if reverse else 1)
            return F.when(
                i % 2 == round_number % 2, F.pmod(value + offset, radices[i])
            ).otherwise(value)

        return let(
            digest,
            lambda seed: F.transform(
                state, lambda value, i: shift_element(seed, value, i)
            ),
        )

    rounds = (
        F.sequence(F.lit(_ROUNDS), F.lit(1))
        if reverse
        else F.sequence(F.lit(1), F.lit(_ROUNDS))
    )
    return F.aggregate(rounds, numbers.cast("array<bigint>"), apply_round)


def _build_pii_formats(day_first: bool) -> list[_PiiFormat]:
    """Return all supported PII formats. If several match at the same position, the first takes precedence."""
    end_boundary = "(?![0-9A-Za-z])"
    month = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

    def build_digit_pattern(separator: str, *lengths: int | str) -> str:
        groups = f"[{separator}]".join(rf"\d{{{length}}}" for length in lengths)
        return rf"(?<!\d[{separator}]){groups}(?![{separator}]?\d)"

    def build_date_format(pattern: str, layout: str) -> _PiiFormat:
        return _PiiFormat("date", pattern, partial(_pseudonymize_date, layout=layout))

    local_part_char = r"[\p{L}\p{N}._%+\-]"
    card_patterns = (
        rf"[2-6]\d{{3}}(?:(?:{sep}\d{{4}}){{3}}|{sep}\d{{6}}{sep}\d{{4,5}})"
        for sep in " -"
    )
    return [
        _PiiFormat(
            "email",
            rf"{local_part_char}{{1,64}}+@(?:[\p{{L}}\p{{N}}\-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}+",
            _pseudonymize_email,
        ),
        _PiiFormat(
            "iban",
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{0,2}\d)?)"
            + end_boundary,
            _pseudonymize_iban,
        ),
        _PiiFormat(
            "card",
            rf"(?<!\d\.)(?:\d{{16}}|[2-6]\d{{12,18}}|{'|'.join(card_patterns)}){end_boundary}",
            _pseudonymize_card,
        ),
        _PiiFormat(
            "ssn", build_digit_pattern("-", 3, 2, 4) + end_boundary, _pseudonymize_ssn
        ),
        build_date_format(build_digit_pattern("-", 4, 2, 2), "yyyy-MM-dd"),
        build_date_format(build_digit_pattern("/", 4, 2, 2), "yyyy/MM/dd"),
        build_date_format(build_digit_pattern(".", 2, 2, 4), "dd.MM.yyyy"),
        build_date_format(
            build_digit_pattern("/", 2, 2, 4),
            "dd/MM/yyyy" if day_first else "MM/dd/yyyy",
        ),
        build_date_format(rf"{month} [1-9]\d?, \d{{4}}{end_boundary}", "MMMM d, yyyy"),
        build_date_format(rf"[1-9]\d? {month} \d{{4}}{end_boundary}", "d MMMM yyyy"),
        _PiiFormat(
            "ip",
            build_digit_pattern(".", *["1,3"] * 4) + end_boundary,
            _pseudonymize_ip,
        ),
        _PiiFormat(
            "phone",
            r"(?:\+?1[ .\-]?)?(?:\(\d{3}\) ?|\d{3}[ .\-])\d{3}[ .\-]\d{4}"
            + end_boundary,
            _pseudonymize_phone,
        ),
        _PiiFormat(
            "phone",
            r"\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .\-]?\d){6,12}" + end_boundary,
            _pseudonymize_phone,
        ),
    ]


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<bigint>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    return F.concat_ws(
        "",
        F.zip_with(
            F.split(value, r"\d"),
            digits,
            lambda sep, digit: F.concat_ws("", sep, digit),
        ),
    )


def _permute_tail(
    digits: Column, prefix_length: Column | int, permute: Permutation
) -> Column:
    tail = F.slice(digits, prefix_length + 1, F.size(digits))
    return F.concat(
        F.slice(digits, 1, prefix_length),
        permute(tail, F.array_repeat(F.lit(10), F.size(tail))),
    )


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    def append_luhn_digit(payload: Column) -> Column:
        weighted = F.transform(F.reverse(payload), lambda digit, i: digit * (2 - i % 2))
        total = F.aggregate(
            weighted,
            F.lit(0).cast("bigint"),
            lambda acc, n: acc + n + (n > 9).cast("int"),
        )
        return F.array_append(payload, F.pmod(-total, F.lit(10)))

    def rewrite(digits: Column) -> Column:
        payload = F.slice(digits, 1, F.size(digits) - 1)
        pseudonym = _replace_digits(
            value, let(_permute_tail(payload, 1, permute), append_luhn_digit)
        )
        return F.when(append_luhn_digit(payload) == digits, pseudonym)

    return let(_extract_digits(value), rewrite)


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    def recompute_check_digits(iban: Column) -> Column:
        country = F.left(iban, F.lit(2))
        account = F.substr(iban, F.lit(5))
        chars = F.split(
            F.concat(F.replace(account, F.lit(" ")), country, F.lit("00")), ""
        )
        digits = _extract_digits(
            F.concat_ws("", F.transform(chars, lambda char: F.conv(char, 36, 10)))
        )
        remainder = F.aggregate(
            digits, F.lit(0).cast("bigint"), lambda acc, digit: (acc * 10 + digit) % 97
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    permuted = _replace_digits(
        value,
        let(_extract_digits(value), lambda digits: _permute_tail(digits, 2, permute)),
    )
    return F.when(
        recompute_check_digits(value) == value, let(permuted, recompute_check_digits)
    )


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    def format_ssn(permuted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(is_valid, let(permute(ranks, F.lit([898, 99, 9999])), format_ssn))


def _pseudonymize_phone(value: Column, permute: Permutation) -> Column:
    def rewrite(digits: Column) -> Column:
        calling_code = F.regexp_extract(
            F.concat_ws("", digits.cast("array<string>")), _CALLING_CODE_PATTERN, 0
        )
        prefix_length = F.when(value.startswith("+"), F.length(calling_code)).otherwise(
            F.size(digits) - 10
        )
        permuted = let(prefix_length, lambda n: _permute_tail(digits, n, permute))
        return F.when(F.size(digits).between(8, 15), _replace_digits(value, permuted))

    return let(_extract_digits(value), rewrite)


def _pseudonymize_ip(value: Column, permute: Permutation) -> Column:
    def rewrite(octets: Column) -> Column:
        lower_bounds = F.transform(
            octets, lambda octet: F.element_at(F.lit([0, 10, 100]), F.length(octet))
        )
        radices = F.transform(
            octets, lambda octet: F.element_at(F.lit([10, 90, 156]), F.length(octet))
        )
        ranks = F.zip_with(
            octets, lower_bounds, lambda octet, low: octet.cast("int") - low
        )
        is_valid = F.forall(
            octets, lambda octet: (octet.cast("int") <= 255) & ~octet.rlike(r"^0\d")
        )
        permuted = F.zip_with(
            permute(ranks, radices),
            lower_bounds,
            lambda rank, low: (rank + low).cast("string"),
        )
        return F.when(is_valid, F.concat_ws(".", permuted))

    return let(F.split(value, r"\."), rewrite)


def _pseudonymize_date(value: Column, permute: Permutation, layout: str) -> Column:
    min_date, (low_radix, high_radix) = F.lit(_MIN_DATE).cast("date"), _DAY_RADICES

    def rewrite(day_offset: Column) -> Column:
        halves = permute(
            F.array(day_offset % low_radix, F.floor(day_offset / low_radix)),
            F.lit([low_radix, high_radix]),
        )
        permuted = let(
            halves,
            lambda digits: F.date_add(
                min_date, (digits[0] + low_radix * digits[1]).cast("int")
            ),
        )
        return F.when(
            day_offset.between(0, low_radix * high_radix - 1),
            F.date_format(permuted, layout),
        )

    return let(F.datediff(F.try_to_date(value, layout), min_date), rewrite)


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    tld = F.substring_index(value, ".", -1)
    chars = F.regexp_extract_all(
        F.left(value, F.length(value) - F.length(tld)), F.lit("."), 0
    )

    def find_alphabet(char: Column) -> Column:
        return F.coalesce(
            F.get(
                F.filter(
                    F.lit(list(_ALPHABETS)), lambda alphabet: alphabet.contains(char)
                ),
                0,
            ),
            char,
        )

    def rewrite(alphabets: Column) -> Column:
        indices = F.zip_with(
            alphabets, chars, lambda alphabet, char: F.instr(alphabet, char) - 1
        )
        permuted = let(
            F.transform(alphabets, lambda alphabet: F.length(alphabet)),
            lambda radices: permute(indices, radices),
        )
        new_chars = F.zip_with(
            alphabets,
            permuted,
            lambda alphabet, i: F.substring(alphabet, i.cast("int") + 1, 1),
        )
        return F.concat_ws("", new_chars, tld)

    return let(F.transform(chars, find_alphabet), rewrite)
