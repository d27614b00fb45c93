"""Test that pseudonyms preserve format, validity and linkability. All PII here is synthetic."""

from __future__ import annotations

import hashlib
import ipaddress
import random
import re
import unicodedata
from datetime import date, datetime, timedelta
from itertools import product
from string import ascii_uppercase

import pytest
from pyspark.sql.functions import col

from crosspaths.llm.feistel import Cipher
from crosspaths.llm.pseudonyms import pseudonymize
from tests.llm.corpora import (
    make_documents_df,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain_pseudonyms import (
    passes_luhn,
    passes_mod_97,
    permute_characters,
    reference_pseudonymize,
)
from tests.support import bag, make_df

SECRET = "a secret for the tests"


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


# Values with format-preserving pseudonyms, mapped to their PII kind and an additional validator.
VALUES = {
    "4111111111111111": ("card", passes_luhn),
    "5500-0000-0000-0004": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "DE89 3704 0044 0532 0130 00": ("iban", passes_mod_97),
    "GB82WEST12345698765432": ("iban", passes_mod_97),
    "123-45-6789": (
        "social_security_number",
        re.compile(r"(?!000|666|9)...-(?!00)").match,
    ),
    "+1 (212) 555-0142": ("phone", re.compile(r"\+1 \([2-9]..\) [2-9]").match),
    "+1 (017) 555-0142": ("phone", re.compile(r"\+1 \([01]..\) [2-9]").match),
    "212.555.0142": ("phone", re.compile(r"[2-9]...[2-9]").match),
    "+44 20 7946 0958": ("phone", re.compile(r"\+44 ").match),
    "Jo.Doe+81@mail7.example.com": ("email", re.compile(r".*\.com$").match),
    'token = "00112233445566aabbccddeeff': (
        "access_key",
        re.compile('token = "[0-9a-f]+$').match,
    ),
    "API_KEY:made_up-Key0123456789": ("access_key", re.compile("API_KEY:").match),
}


def run_pseudonymize(spark, texts, secret=SECRET, **options):
    docs = make_df(spark, enumerate_texts(texts), "doc_id long, text string")
    return pseudonymize(docs, secret, findings="findings", **options).collect()


def test_replaces_values_with_valid_format_preserving_pseudonyms(spark):
    rows = run_pseudonymize(spark, [f"Über (“{value}”), ok." for value in VALUES])

    for (value, (kind, is_valid)), row in zip(VALUES.items(), rows, strict=True):
        ((detected_kind, pseudonym),) = row["findings"]
        assert row["text"] == f"Über (“{pseudonym}”), ok."
        assert (detected_kind, shape(pseudonym)) == (kind, shape(value))
        assert pseudonym != value and is_valid(pseudonym)


def test_pseudonyms_are_consistent_across_formats_but_differ_by_secret(spark):
    date_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %B %Y",
    ]
    texts = [
        "1984-03-05T10:00 1984/03/05 05.03.1984 5.3.1984 3/5/1984 March 5, 1984; 5 March 1984",
        "4111111111111111 4111 1111 1111 1111",
        "+1 (212) 555-0142 +12125550142 1-212-555-0142",
        "ab.c@example.com AB.C@Example.com",
        "192.0.2.1 192.0.2.1.",
    ]

    rows = run_pseudonymize(spark, texts)

    dates, *other_groups = (
        [finding["pseudonym"] for finding in row["findings"]] for row in rows
    )
    assert (
        len(
            {datetime.strptime(*pair) for pair in zip(dates, date_formats, strict=True)}
        )
        == 1
    )
    assert [len(group) for group in other_groups] == [2, 3, 2, 2]
    assert all(
        len({re.sub(r"\W", "", pseudonym).lower() for pseudonym in group}) == 1
        for group in other_groups
    )
    assert ipaddress.ip_address(other_groups[-1][0]) != ipaddress.ip_address(
        "192.0.2.1"
    )
    other_secret_rows = run_pseudonymize(spark, texts, "other")
    assert not {row["text"] for row in rows} & {
        row["text"] for row in other_secret_rows
    }


def test_invalid_candidates_and_ordinary_numbers_are_unchanged(spark):
    texts = [
        "4111111111111112 0.4111111111111111 x4111111111111111",
        "DE88 3704 0044 0532 0130 00",
        "666-45-6789 123-00-6789 (112) 555-0142",
        "256.1.1.1 1.2.3.4.5 Version 2.0. version 3.",
        "2021-02-30 1899-12-31 13/13/2020 0000-00-00 February 30, 2021",
        "user@localhost @handle +49 12 in 2021, 1,000,000",
        "1 secret: incomprehensibilities; token = 12; commit 00112233445566aabbccddeeff",
    ]

    assert [row[1:] for row in run_pseudonymize(spark, texts)] == [
        (text, []) for text in texts
    ]


def test_pseudonym_is_independent_of_adjacent_text(spark):
    values = [
        *VALUES,
        "+49 30 1234567",
        "05.03.1984",
        "25/12/1984",
        "5 Mar 1984",
        "192.0.2.1",
    ]
    values += ["иван.петров@example.com", "anna@bücher.de"]
    contexts = ["now", "24 hours", "in 300 456", "(7)", *map(str, range(2015, 2027))]
    pairs = [*product(values, values + contexts), *product(contexts, values)]

    rows = run_pseudonymize(spark, [*values, *map(" ".join, pairs)])

    pseudonym_by_value = {value: row["text"] for value, row in zip(values, rows)}
    assert all(pseudonym != value for value, pseudonym in pseudonym_by_value.items())
    for pair, row in zip(pairs, rows[len(values) :], strict=True):
        assert row["text"] == " ".join(
            pseudonym_by_value.get(part, part) for part in pair
        )


def test_phone_match_ends_at_country_length_limit_or_next_value(spark):
    texts = ["+44 20 7946 0958 1234", "+44 (0)20 7946 0958", "+49 30 123456 05.03.1984"]

    with_extra_digits, with_trunk_prefix, with_date = (
        row["findings"] for row in run_pseudonymize(spark, texts)
    )

    assert with_extra_digits[0]["pseudonym"] == with_trunk_prefix[0][
        "pseudonym"
    ].replace("(0)", "")
    assert [shape(pseudonym) for _, pseudonym in with_date] == [
        "+99 99 999999",
        "99.99.9999",
    ]


def test_letters_are_permuted_within_their_unicode_script(spark):
    values = [
        "иван.петров@example.com",
        "ИВАН.Петров@example.com",
        "anna@bücherstraße.de",
    ]
    values += [
        "Γιώργος@παράδειγμα.ελ",
        "żółć@example.pl",
        "张伟@例子.中国",
        "𝐚nna@example.com",
    ]

    *rows, unspaced_row = run_pseudonymize(spark, [*values, f"请联系{values[2]}谢谢"])

    def get_scripts_and_categories(text):
        return [(unicodedata.name(c).split()[0], unicodedata.category(c)) for c in text]

    for value, row in zip(values, rows, strict=True):
        assert get_scripts_and_categories(row["text"]) == get_scripts_and_categories(
            value
        )
        assert not any(part in row["text"] for part in re.split("[.@]", value)[:-1])
    assert rows[0]["text"] == rows[1]["text"].lower()
    assert unspaced_row["text"] == f"请联系{rows[2]['text']}谢谢"


@pytest.mark.parametrize("length", [300, 5_000])
def test_long_access_key_is_fully_replaced_and_decryptable(spark, length):
    characters = random.Random(length).choices(ascii_uppercase + "0123456789", k=length)
    key = "".join(
        characters[:256] + ["-"] + characters[256:-20] + ["."] + characters[-20:]
    )

    (row,) = run_pseudonymize(spark, [f"token = {key}"], kinds=["access_key"])

    ciphertext = row["text"].removeprefix("token = ")
    cipher = Cipher.from_secret(SECRET)
    assert not any(key[i : i + 8] in ciphertext for i in range(len(key) - 7))
    assert (
        permute_characters(ciphertext, cipher.tweaked("access_key").key, backwards=True)
        == key
    )


def test_date_pseudonyms_do_not_collide_across_day_first_and_month_first_formats(spark):
    days = [date(1984, 1, 1) + timedelta(offset) for offset in range(1_500)]
    texts = {day.strftime(fmt) for day in days for fmt in ("%m/%d/%Y", "%d/%m/%Y")}

    rows = run_pseudonymize(spark, texts, kinds=["date"])

    assert len({row["findings"][0]["pseudonym"] for row in rows}) == len(texts)


def test_random_texts_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = [
        *VALUES,
        "+49 30 123456",
        "+351",
        "25/12/1984",
        "3/5/2020",
        "Mar 5, 1984",
        "31.4.2001",
    ]
    parts += [
        "1.2.3.4",
        "юля@почта.рф",
        "5 May",
        "é😀",
        "2021-03-05T10:00",
        "4242 4242",
        "secret:",
    ]

    def generate_fragment():
        number = str(rng.randrange(10 ** rng.choice([1, 2, 3, 4, 4, 4, 16])))
        return rng.choice([number, rng.choice(parts)]) + rng.choice(
            [*"      .-/\n,(", ""]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(25)))
        for _ in range(400)
    ]

    rows = run_pseudonymize(spark, texts)

    assert sum(len(row["findings"]) for row in rows) > 1_000
    for text, row in zip(texts, rows, strict=True):
        assert row[1:] == reference_pseudonymize(text, SECRET)


def test_edge_case_rows_and_extra_columns_are_unchanged(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))

    assert bag(pseudonymize(docs, SECRET)) == bag(docs)
    assert bag(pseudonymize(docs, SECRET, findings="findings").select("findings")) == {
        ((),): 9
    }


def test_long_text_is_fully_scanned_for_selected_kinds(spark):
    text = generate_text(30_000, 1) + " 192.0.2.1" * 2_000 + " 2021-03-05"

    (row,) = run_pseudonymize(spark, [text], kinds=["ip_address"])

    assert len(row["findings"]) == 2_000
    assert row["text"] == text.replace("192.0.2.1", row["findings"][0]["pseudonym"])


def test_number_permutation_is_reversible_with_secret(spark):
    cipher = Cipher.from_secret(SECRET)
    high_radix = 17
    low_radix = 59

    def decrypt(ciphertext):
        def round_function(round_no, half):
            return int(
                hashlib.sha256(f"{cipher.key}|{round_no}|{half}".encode()).hexdigest()[
                    :15
                ],
                16,
            )

        upper, lower = divmod(ciphertext, low_radix)
        for round_no in range(9, 0, -2):
            lower = (lower - round_function(round_no, upper)) % low_radix
            upper = (upper - round_function(round_no - 1, lower)) % high_radix
        return upper * low_radix + lower

    rows = (
        spark.range(high_radix * low_radix)
        .select(cipher.permute_number(col("id"), high_radix, low_radix))
        .collect()
    )

    assert [decrypt(row[0]) for row in rows] == list(range(high_radix * low_radix))
    assert sum(row[0] == i for i, row in enumerate(rows)) < 10


def test_character_permutation_is_bijective_within_a_format(spark):
    values = [
        f"{letter}-{number:02d}" for letter in ascii_uppercase for number in range(100)
    ]

    permuted_df = make_df(spark, zip(values), "value string").select(
        Cipher.from_secret(SECRET).permute_characters(col("value"))
    )

    assert sorted(row[0] for row in permuted_df.collect()) == values


@pytest.mark.parametrize(
    "secret, kinds", [("", ["card"]), (SECRET, ["shoe_size"]), (SECRET, [])]
)
def test_rejects_empty_secret_or_invalid_kinds(spark, secret, kinds):
    with pytest.raises(ValueError):
        pseudonymize(make_documents_df(spark, []), secret, kinds=kinds)
