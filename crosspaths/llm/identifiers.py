"""PII identifier formats, with validation and format-preserving pseudonymization for each."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    call_function,
    concat,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    get,
    isnotnull,
    left,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    translate,
    try_to_date,
    when,
)

from crosspaths.llm.alphabets import HEXADECIMAL, all_scripts
from crosspaths.llm.columns import let
from crosspaths.llm.feistel import Cipher
from crosspaths.llm.spans import replace_matches


@dataclass(frozen=True)
class IdentifierFormat:
    """An identifier type's ``pseudonym`` function and any validation beyond pattern matching."""

    kind: str
    pseudonym: Callable[[Column, Cipher], Column]
    is_valid: Callable[[Column], Column] = isnotnull


_MONTH_NAMES = "January February March April May June July August September October November December"
_MONTH_PATTERN = f"(?:{'|'.join(_MONTH_NAMES.split())})"
_SHORT_MONTH_PATTERN = f"(?:{'|'.join(month[:3] for month in _MONTH_NAMES.split())})"

# Supported Spark date formats and their regexes. The first format that parses a value is used.
DATE_LAYOUTS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd-MM-yyyy": r"\d\d-\d\d-\d{4}",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d/M/yyyy": r"\d\d?/\d\d?/\d{4}",
    "MMMM d, yyyy": rf"{_MONTH_PATTERN} \d\d?, \d{{4}}",
    "MMM d, yyyy": rf"{_SHORT_MONTH_PATTERN} \d\d?, \d{{4}}",
    "d MMMM yyyy": rf"\d\d? {_MONTH_PATTERN} \d{{4}}",
    "d MMM yyyy": rf"\d\d? {_SHORT_MONTH_PATTERN} \d{{4}}",
}

# Matches the label that precedes an access key in source code and config files.
KEY_LABEL_PATTERN = (
    r"""(?i:token|secret|password|api[_-]?key)["']?[ \t]*+[=:][ \t]*+["']?"""
)

# Matches a 1-3 digit calling code outside North America and an optional "(0)" trunk prefix.
COUNTRY_PREFIX_PATTERN = r"\+(?>7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)(?: ?\(0\))?+"

# The years 1900 to 2099 have 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_FACTORS = (17, 4297)

# The probability that cycle walking never reaches days 1-12 in this many steps is about 1e-21.
_MAX_CYCLE_WALK_STEPS = 100


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Permute the local part and domain separately so equal domains still match. Keep the TLD."""
    local_part, domain, tld = (
        regexp_extract(value, r"(.*)(@.*)(\.[^.]*)", group) for group in (1, 2, 3)
    )
    return concat(
        cipher.permute_characters(local_part, all_scripts()),
        cipher.tweaked("domain").permute_characters(domain, all_scripts()),
        tld,
    )


def _iban_remainder(characters: Column) -> Column:
    def step(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    return aggregate(split(replace(characters, lit(" ")), ""), lit(0), step)


def _is_valid_iban(value: Column) -> Column:
    return _iban_remainder(concat(substr(value, lit(5)), left(value, lit(4)))) == 1


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IBAN, keeping the country code and recomputing the mod-97 check digits."""
    country = left(value, lit(2))

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(concat(account, country, lit("00")))
        return format_string("%s%02d%s", country, check_digits, account)

    return let(cipher.permute_characters(substr(value, lit(5))), build_iban)


def _luhn_check_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), weight_digit)
    return pmod(-aggregate(terms, lit(0), lambda total, term: total + term), lit(10))


def _is_valid_card(value: Column) -> Column:
    return _luhn_check_digit(_extract_digits(value)) == 0


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a card number, keeping the first digit and recomputing the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload, _luhn_check_digit(concat(payload, lit("0"))).cast("string")
        )

    middle_digits = regexp_extract(_extract_digits(value), ".(.*).", 1)
    payload = concat(left(value, lit(1)), cipher.permute_characters(middle_digits))
    return _restore_formatting(value, let(payload, append_check_digit))


def _is_valid_ssn(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    return area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    rank = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1

    def format_ssn(new_rank: Column) -> Column:
        area_rank = floor(new_rank / (99 * 9999)) + 1
        new_area = area_rank + (area_rank >= 666).cast("int")
        return format_string(
            "%03d-%02d-%04d",
            new_area,
            floor(new_rank / 9999) % 99 + 1,
            new_rank % 9999 + 1,
        )

    return let(cipher.permute_number(rank, 898 * 99, 9999), format_ssn)


def _is_valid_north_american_phone(value: Column) -> Column:
    """Accept numbers prefixed with ``+1``, or whose area code and exchange are at least 200."""
    return value.startswith("+") | _extract_digits(value).rlike(r"[2-9]\d\d[2-9]\d{6}$")


def _pseudonymize_north_american_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a North American phone number, keeping any leading 1.

    The area code and exchange each stay in their original range, either 000-199 or 200-999.
    """
    prefix, area, exchange, line = (
        regexp_extract(_extract_digits(value), r"^(1?)(...)(...)(....)$", group)
        for group in (1, 2, 3, 4)
    )
    codes = area, exchange = area.cast("long"), exchange.cast("long")
    min_area, min_exchange = (when(code < 200, 0).otherwise(200) for code in codes)
    n_areas, n_exchanges = (when(code < 200, 200).otherwise(800) for code in codes)
    code_rank = (area - min_area) * n_exchanges + exchange - min_exchange

    def format_phone(new_rank: Column) -> Column:
        new_code_rank = floor(new_rank / 10_000)
        new_area = floor(new_code_rank / n_exchanges) + min_area
        new_exchange = new_code_rank % n_exchanges + min_exchange
        digits = format_string(
            "%s%03d%03d%04d", prefix, new_area, new_exchange, new_rank % 10_000
        )
        return _restore_formatting(value, digits)

    rank = code_rank * 10_000 + line.cast("long")
    return let(
        array(100 * n_areas, 100 * n_exchanges),
        lambda sizes: let(
            cipher.permute_number(rank, sizes[0], sizes[1]), format_phone
        ),
    )


def _pseudonymize_international_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an international phone number, keeping the country calling code."""
    country, number = _split_prefix(value, COUNTRY_PREFIX_PATTERN)
    return concat(country, cipher.permute_characters(number))


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    def format_ip_address(new_address: Column) -> Column:
        octets = (shiftright(new_address, bits) % 256 for bits in (24, 16, 8, 0))
        return format_string("%d.%d.%d.%d", *octets)

    zero = lit(0).cast("long")
    address = aggregate(
        _extract_numbers(value), zero, lambda total, octet: total * 256 + octet
    )
    return let(cipher.permute_number(address, 1 << 16, 1 << 16), format_ip_address)


def _parse_date(value: Column) -> Column:
    """Parse a string into a ``(day, layout)`` struct, or null if it is not a valid date."""
    candidates = (
        struct(
            when(value.rlike(f"^{pattern}$"), try_to_date(value, layout)).alias("day"),
            lit(layout).alias("layout"),
        )
        for layout, pattern in DATE_LAYOUTS.items()
    )
    return get(
        F.filter(array(*candidates), lambda parsed: parsed["day"].isNotNull()), 0
    )


def _is_valid_date(value: Column) -> Column:
    return let(
        _parse_date(value), lambda parsed: parsed["day"].between(_FIRST_DAY, _LAST_DAY)
    )


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a date, mapping it to the same replacement date regardless of format.

    Cycle walking repeats the permutation until the day of month is in the same range as the input,
    1-12 or 13-31. An unambiguously day-first date therefore stays unambiguously day-first.
    """

    def permute_and_format(parsed: Column) -> Column:
        def cycle_walk_step(day: Column, n_steps: Column) -> Column:
            is_done = (n_steps > 0) & ((F.day(day) > 12) == (F.day(parsed["day"]) > 12))
            day_offset = cipher.permute_number(
                datediff(day, lit(_FIRST_DAY)), *_DAY_FACTORS
            )
            next_day = date_add(lit(_FIRST_DAY), day_offset.cast("int"))
            return when(is_done, day).otherwise(next_day)

        new_day = aggregate(
            sequence(lit(0), lit(_MAX_CYCLE_WALK_STEPS)), parsed["day"], cycle_walk_step
        )
        return call_function("date_format", new_day, parsed["layout"])

    return let(_parse_date(value), permute_and_format)


def _pseudonymize_access_key(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an access key, keeping its label. Hexadecimal keys stay hexadecimal."""
    label, key = _split_prefix(value, KEY_LABEL_PATTERN)
    new_key = when(key.rlike("[G-Zg-z]"), cipher.permute_characters(key))
    return concat(label, new_key.otherwise(cipher.permute_characters(key, HEXADECIMAL)))


def _split_prefix(value: Column, prefix_pattern: str) -> tuple[Column, ...]:
    return tuple(
        regexp_extract(value, f"^({prefix_pattern})(.*)", group) for group in (1, 2)
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _extract_numbers(value: Column) -> Column:
    return split(value, r"\D").cast("array<long>")


def _restore_formatting(value: Column, digits: Column) -> Column:
    """Format ``digits`` with the original spacing and punctuation of ``value``."""
    return replace_matches(value, r"\d", split(digits, ""))


ACCESS_KEY = IdentifierFormat(
    "access_key", _pseudonymize_access_key, lambda value: value.rlike(r"\d")
)
CARD = IdentifierFormat("card", _pseudonymize_card, _is_valid_card)
DATE = IdentifierFormat("date", _pseudonymize_date, _is_valid_date)
EMAIL = IdentifierFormat("email", _pseudonymize_email)
IBAN = IdentifierFormat("iban", _pseudonymize_iban, _is_valid_iban)
INTERNATIONAL_PHONE = IdentifierFormat("phone", _pseudonymize_international_phone)
IP_ADDRESS = IdentifierFormat(
    "ip_address",
    _pseudonymize_ip_address,
    lambda value: array_max(_extract_numbers(value)) <= 255,
)
NORTH_AMERICAN_PHONE = IdentifierFormat(
    "phone", _pseudonymize_north_american_phone, _is_valid_north_american_phone
)
SOCIAL_SECURITY_NUMBER = IdentifierFormat(
    "social_security_number", _pseudonymize_ssn, _is_valid_ssn
)
