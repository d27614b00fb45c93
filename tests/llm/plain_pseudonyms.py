"""Pure-Python reference pseudonymizer that tries every PII pattern at every offset."""

from __future__ import annotations

import hashlib
import ipaddress
from contextlib import suppress
from datetime import datetime, timedelta

import regex

from crosspaths.llm.alphabets import HEXADECIMAL, all_scripts
from crosspaths.llm.identifiers import (
    COUNTRY_PREFIX_PATTERN,
    DATE_LAYOUTS,
    KEY_LABEL_PATTERN,
)
from crosspaths.llm.notations import AFTER, BEFORE, PII_PATTERNS

_STRFTIME_DIRECTIVES = {"yyyy": "%Y", "MMMM": "%B", "MMM": "%b", "MM": "%m", "dd": "%d"}


def reference_pseudonymize(text, secret):
    """Return the pseudonymized text and the ``(kind, pseudonym)`` of each replaced value."""
    findings = []
    for pii_type, pattern in PII_PATTERNS:
        key = _sha256_hex(f"{_sha256_hex(secret)}|{pii_type.kind}")
        for match in regex.finditer(
            f"(?V1){BEFORE}(?:{pattern}){AFTER}", text, overlapped=True
        ):
            is_disjoint = all(
                end <= match.start() or match.end() <= start
                for start, end, *_ in findings
            )
            if is_disjoint and (
                pseudonym := _PSEUDONYMIZERS_BY_KIND[pii_type.kind](match[0], key)
            ):
                findings.append((*match.span(), pii_type.kind, pseudonym))
    for start, end, _, pseudonym in sorted(findings, reverse=True):
        text = text[:start] + pseudonym + text[end:]
    return text, [finding[2:] for finding in sorted(findings)]


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def passes_mod_97(value):
    compact = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def permute_characters(text, key, alphabets=None, backwards=False):
    codes = [ord(character) for character in regex.findall(r"[\p{L}\p{Nd}]", text)]
    charsets = [
        next((a for a in alphabets or all_scripts() if c in a), [c]) for c in codes
    ]
    ranks = [charset.index(c) for charset, c in zip(charsets, codes)]
    sign = 1 - 2 * backwards
    for round_no in range(10)[::sign]:
        digest = _sha256_hex(",".join(map(str, ranks[1 - round_no % 2 :: 2])))
        for i in range(round_no % 2, len(ranks), 2):
            ranks[i] = (ranks[i] + sign * _keyed_hash(key, round_no, i, digest)) % len(
                charsets[i]
            )
    replacements = (chr(charset[rank]) for charset, rank in zip(charsets, ranks))
    return regex.sub(r"[\p{L}\p{Nd}]", lambda _: next(replacements), text)


def _permute_number(number, key, upper_modulus, lower_modulus):
    upper, lower = divmod(number, lower_modulus)
    for round_no in range(0, 10, 2):
        upper = (upper + _keyed_hash(key, round_no, lower)) % upper_modulus
        lower = (lower + _keyed_hash(key, round_no + 1, upper)) % lower_modulus
    return upper * lower_modulus + lower


def _sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _keyed_hash(*parts):
    return int(_sha256_hex("|".join(map(str, parts)))[:15], 16)


def _extract_digits(value):
    return regex.sub(r"\D", "", value)


def _pseudonymize_access_key(value, key):
    prefix, body = regex.match(f"({KEY_LABEL_PATTERN})(.*)", value).groups()
    alphabets = None if regex.search("[G-Zg-z]", body) else HEXADECIMAL
    return _extract_digits(body) and prefix + permute_characters(body, key, alphabets)


def _pseudonymize_card(value, key):
    body = value[0] + permute_characters(value[1:-1], key)
    return passes_luhn(value) and next(
        filter(passes_luhn, (f"{body}{n}" for n in range(10)))
    )


def _pseudonymize_date(value, key):
    epoch = datetime(1900, 1, 1)
    for layout, pattern in DATE_LAYOUTS.items():
        date_format = regex.sub(
            r"\w+", lambda m: _STRFTIME_DIRECTIVES[m[0].ljust(2, m[0][0])], layout
        )
        with suppress(ValueError):
            original = permuted = datetime.strptime(value, date_format)
            while regex.fullmatch(pattern, value) and 1900 <= original.year < 2100:
                permuted = epoch + timedelta(
                    _permute_number((permuted - epoch).days, key, 17, 4297)
                )
                if (permuted.day > 12) == (original.day > 12):
                    parts = _STRFTIME_DIRECTIVES | {
                        "M": str(permuted.month),
                        "d": str(permuted.day),
                    }
                    return permuted.strftime(
                        regex.sub(r"\w+", lambda m: parts[m[0]], layout)
                    )


def _pseudonymize_email(value, key):
    local_part, domain, tld = regex.fullmatch(r"(.*)@(.*)\.(.*)", value).groups()
    domain = permute_characters(domain, _sha256_hex(f"{key}|domain"))
    return f"{permute_characters(local_part, key)}@{domain}.{tld}"


def _pseudonymize_iban(value, key):
    account = permute_characters(value[4:], key)
    candidates = (
        f"{value[:2]}{check_digits:02d}{account}" for check_digits in range(2, 99)
    )
    return passes_mod_97(value) and next(filter(passes_mod_97, candidates))


def _pseudonymize_ip_address(value, key):
    with suppress(ValueError):
        number = int.from_bytes(bytes(map(int, value.split("."))), "big")
        return str(
            ipaddress.IPv4Address(_permute_number(number, key, 1 << 16, 1 << 16))
        )


def _pseudonymize_phone(value, key):
    if country_match := regex.match(COUNTRY_PREFIX_PATTERN, value):
        return country_match[0] + permute_characters(value[country_match.end() :], key)
    prefix, *codes, line = regex.fullmatch(
        "(1?)(...)(...)(....)", _extract_digits(value)
    ).groups()
    area, exchange = map(int, codes)
    areas, exchanges = (
        range(200) if code < 200 else range(200, 1000) for code in (area, exchange)
    )
    rank = (
        areas.index(area) * len(exchanges) + exchanges.index(exchange)
    ) * 10_000 + int(line)
    rank, line = divmod(
        _permute_number(rank, key, 100 * len(areas), 100 * len(exchanges)), 10_000
    )
    area_index, exchange_index = divmod(rank, len(exchanges))
    digits = iter(
        f"{prefix}{areas[area_index]:03d}{exchanges[exchange_index]:03d}{line:04d}"
    )
    is_valid = value[0] == "+" or min(area, exchange) >= 200
    return is_valid and regex.sub(r"\d", lambda _: next(digits), value)


def _pseudonymize_ssn(value, key):
    area, group, serial = map(int, value.split("-"))
    areas = [code for code in range(1, 900) if code != 666]
    if area in areas and group and serial:
        rank = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
        rank, serial = divmod(_permute_number(rank, key, len(areas) * 99, 9999), 9999)
        return f"{areas[rank // 99]:03d}-{rank % 99 + 1:02d}-{serial + 1:04d}"


_PSEUDONYMIZERS_BY_KIND = {
    "access_key": _pseudonymize_access_key,
    "card": _pseudonymize_card,
    "date": _pseudonymize_date,
    "email": _pseudonymize_email,
    "iban": _pseudonymize_iban,
    "ip_address": _pseudonymize_ip_address,
    "phone": _pseudonymize_phone,
    "social_security_number": _pseudonymize_ssn,
}
