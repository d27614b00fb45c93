"""Regex patterns for detecting PII, and their precedence when matches overlap."""

from __future__ import annotations

from crosspaths.llm import identifiers as known

# A match must not be part of a longer word or number, except that a time may follow a date.
BEFORE = r"(?<![0-9A-Za-z])"
AFTER = r"(?:(?![0-9A-Za-z])|(?=T\d\d:))"

# Country codes by IBAN length, from the public IBAN registry.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    31: "MT",
}

# Calling codes of countries with fixed-length phone numbers, by digit count after the code.
_CALLING_CODES_BY_LENGTH = {
    8: "45 47 65 852",
    9: "27 31 33 34 40 41 48 56 61 351 380 420 421",
    10: "7 30 44 52 57 90 91",
}

_IBAN_PATTERN = r"(?=[A-Z]{2}\d)(?:%s)" % "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

_PHONE_DIGIT_PATTERN = r"(?:\)?[ .-]?\(?\d)"
_FIXED_LENGTH_PHONE_PATTERN = r"(?=\+)(?:%s)" % "|".join(
    rf"(?=\+(?:{'|'.join(codes.split())})){known.COUNTRY_PREFIX_PATTERN}{_PHONE_DIGIT_PATTERN}{{{length}}}"
    for length, codes in _CALLING_CODES_BY_LENGTH.items()
)
# Other numbers match through the group containing the ninth digit, falling back to shorter lengths.
_VARIABLE_LENGTH_PHONE_PATTERNS = [
    known.COUNTRY_PREFIX_PATTERN + _PHONE_DIGIT_PATTERN + length
    for length in (r"{9}\d{0,4}", "{8}", "{7}", "{6}")
]
_EXCHANGE_AND_LINE_PATTERN = r"\d{3}[ .-]\d{4}"
_EXPLICIT_NORTH_AMERICAN_PHONE_PATTERN = rf"\+1\d{{10}}|(?:(?:\+?1[ .-]?)?\(\d{{3}}\) ?|\+1[ .-]?\d{{3}}[ .-]){_EXCHANGE_AND_LINE_PATTERN}"

_CARD_PATTERN = r"(?<!\d\.)[1-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
# Starts with a major card network's prefix and is not the continuation of another number.
_LIKELY_CARD_PATTERN = rf"(?=[3-6]|2[2-7])(?<!\+)(?<!\d[/-]){_CARD_PATTERN}"

# Thai, Lao, Japanese, Chinese and Korean text does not delimit email addresses with spaces, so the
# local part must be either entirely in those scripts or entirely in others.
_UNSPACED_SCRIPT_RANGES = r"฀-໿぀-힯"
_SPACED_SCRIPT_CHAR = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_EMAIL_PATTERN = (
    rf"(?:(?<!{_SPACED_SCRIPT_CHAR}){_SPACED_SCRIPT_CHAR}[{_SPACED_SCRIPT_CHAR}._%+-]{{0,63}}+|[{_UNSPACED_SCRIPT_RANGES}]{{1,64}}+)"
    r"@(?:[\p{L}\p{M}\p{N}-]{1,63}+\.){1,126}(?:[A-Za-z]{2,63}|[\p{L}&&[^A-Za-z]]{2,63})"
)

# In precedence order: patterns least likely to produce a false positive come first.
PII_PATTERNS: tuple[tuple[known.IdentifierFormat, str], ...] = (
    (
        known.ACCESS_KEY,
        known.KEY_LABEL_PATTERN + r"[0-9A-Za-z_+/-]{16,}+(?:\.[0-9A-Za-z_-]{16,}+)*+",
    ),
    (known.EMAIL, _EMAIL_PATTERN),
    (known.IBAN, _IBAN_PATTERN),
    (known.INTERNATIONAL_PHONE, _FIXED_LENGTH_PHONE_PATTERN),
    (known.NORTH_AMERICAN_PHONE, _EXPLICIT_NORTH_AMERICAN_PHONE_PATTERN),
    (known.CARD, _LIKELY_CARD_PATTERN),
    (known.SOCIAL_SECURITY_NUMBER, r"\d{3}-\d\d-\d{4}"),
    (known.IP_ADDRESS, r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)"),
    (
        known.DATE,
        r"(?=[\dA-Z])(?:%s)" % "|".join(dict.fromkeys(known.DATE_LAYOUTS.values())),
    ),
    *(
        (known.INTERNATIONAL_PHONE, pattern)
        for pattern in _VARIABLE_LENGTH_PHONE_PATTERNS
    ),
    (
        known.NORTH_AMERICAN_PHONE,
        r"(?:1[ .-]?)?\d{3}[ .-]" + _EXCHANGE_AND_LINE_PATTERN,
    ),
    (known.CARD, _CARD_PATTERN),
)
