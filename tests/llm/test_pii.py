"""Test that PII surrogates preserve type, format and entity consistency. All PII is synthetic."""

import hmac
import ipaddress
import re

import pytest
from pyspark.sql.functions import lit

from lull.llm import pii
from lull.llm.names import GIVEN_NAME_POOLS
from lull.llm.pii import replace_personal_data
from lull.llm.surrogates import build_given_name_mapping, hmac_sha256
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, frame
from tests.support import collect_tuples

KEY = b"made up for the test"
PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Version 1.2.3.4.5 of 2024-05-17 costs 1,234.56 at 300.1.1.1 @home, Red Sea",
    "At 12:30:45, std::map took a[2000::2] from ::1 with key 0a:1b:2c:3d:4e:5f:6a:7b",
    "Flight NO10 IS ALL BOOKED, order XX12345678901234567890, 3 shops on Wall Street",
]
PII_TEXTS = {
    "email": "Ann.Lee7@mail.example.com | ann.lee7@mail.example.com | иван@почта.рф",
    "phone": "+1 (202) 555-0143 | 202.555.0143 | +44 20 7946 0958",
    "card": "4111 1111 1111 1111 | 4111111111111111 | 5555555555554440",
    "other": "192.0.2.17 | 900-12-3456 | ann.lee7@mail.example.com",
    "iban": "GB82 WEST 1234 5698 7654 32 | GB82WEST12345698765432 | DE89 3704 0044 0532 0130 00",
    "ipv6": "2001:db8::8a2e:70 | 2001:0DB8:0000:0:0:0:8A2E:0070 | 2001:db8:8a2e::70",
    "mac": "ac:de:48:00:11:22 | AC:DE:48:00:11:22 | 00:00:5e:00:53:af",
    "street": "12 Old Okafor Road | 12 Old Okafor Road | 407B Maria Street",
    "latin": "Maria Okafor | Maria | Okafor | Mr. Peter Okafor | Okaforish",
    "russian": "Иван Петров | Анна Петрова | Ελένη Παππά",
    "long": "😀 $1 \\ " * 50_000 + "write to a@b.org, " * 2_000,
}


@pytest.fixture(scope="module")
def result(spark):
    docs = list(enumerate([*PII_TEXTS.values(), *PII_FREE_TEXTS]))
    return replace_personal_data(frame(spark, [*docs, docs[0], (None, "a@b.org")]), KEY)


@pytest.fixture(scope="module")
def parts(result):
    texts = collect_by_id(result, "text")
    return {
        kind: texts[doc_id][0].split(" | ") for doc_id, kind in enumerate(PII_TEXTS)
    }


def shape(text):
    for char_range, placeholder in (
        ("a-z", "a"),
        ("A-Z", "A"),
        ("а-я", "я"),
        ("0-9", "0"),
    ):
        text = re.sub(f"[{char_range}]", placeholder, text)
    return text


def passes_luhn(number):
    digits = [int(digit) * (1 + n % 2) for n, digit in enumerate(reversed(number))]
    return sum(digit // 10 + digit % 10 for digit in digits) % 10 == 0


def find_name_pool(name):
    return next(pool for pool in GIVEN_NAME_POOLS if name in pool)


@pytest.mark.parametrize("kind", ["email", "phone", "card", "iban", "street"])
def test_preserves_format_and_script_and_maps_variants_consistently(parts, kind):
    originals, (first, second, _) = PII_TEXTS[kind].split(" | "), parts[kind]
    assert list(map(shape, parts[kind])) == list(map(shape, originals))
    assert set(parts[kind]).isdisjoint(originals)
    assert re.sub(r"\W", "", first.lower()).endswith(re.sub(r"\W", "", second.lower()))


def test_surrogates_are_plausible_and_consistent_across_documents(parts):
    assert [number[:3] for number in parts["phone"][::2]] == ["+1 ", "+44"]
    cards = [(number[0], passes_luhn(number)) for number in parts["card"][1:]]
    assert cards == [("4", True), ("5", False)]
    ipv4, ssn, email = parts["other"]
    assert (
        ipv4 != "192.0.2.17"
        and [0 < int(octet) < 255 for octet in ipv4.split(".")] == [True] * 4
    )
    assert ssn != "900-12-3456" and shape(ssn) == "000-00-0000"
    assert email == parts["email"][1]


def test_preserves_iban_country_checksum_validity_and_street_suffix(parts):
    ibans = [iban.replace(" ", "") for iban in parts["iban"]]
    assert [iban[:2] for iban in ibans] == ["GB", "GB", "DE"]
    for iban in ibans:
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert [address.split()[-1] for address in parts["street"]] == [
        "Road",
        "Road",
        "Street",
    ]


def test_equivalent_network_addresses_get_same_surrogate(parts):
    first, second, third = map(ipaddress.IPv6Address, parts["ipv6"])
    assert first == second != third and first in ipaddress.IPv6Network("2000::/3")
    assert {first, third}.isdisjoint(
        map(ipaddress.IPv6Address, PII_TEXTS["ipv6"].split(" | "))
    )
    lower_mac, upper_mac, other_mac = parts["mac"]
    assert (
        lower_mac.upper() == upper_mac
        and lower_mac != other_mac
        and lower_mac not in PII_TEXTS["mac"]
    )
    assert re.fullmatch(r"[0-9a-f]{2}(:[0-9a-f]{2}){5}", lower_mac)


def test_name_surrogates_preserve_gender_script_and_coreference(parts):
    full_name, given_name, surname, relative_name, unrelated_word = parts["latin"]
    title, other_given_name, other_surname = relative_name.split()
    assert (full_name, other_surname) == (f"{given_name} {surname}", surname)
    assert (title, unrelated_word) == ("Mr.", "Okaforish")
    assert (
        given_name != "Maria"
        and surname != "Okafor"
        and re.fullmatch("[A-Z][a-z]+", surname)
    )
    assert (find_name_pool(given_name), find_name_pool(other_given_name)) == (
        find_name_pool("Maria"),
        find_name_pool("Peter"),
    )
    names = [name.split() for name in parts["russian"]]
    assert [find_name_pool(name[0]) for name in names] == [
        find_name_pool(n) for n in ("Иван", "Анна", "Ελένη")
    ]
    assert re.fullmatch("[А-Я][а-я]+ов", names[0][1])
    assert names[1][1] == names[0][1] + "а" != "Петрова"
    assert re.fullmatch("[Α-Ω][α-ω]+ά", names[2][1])


def test_preserves_non_pii_text_and_other_columns(spark, result, parts):
    assert result.columns == [*frame(spark, []).columns, "n_replaced"]
    n_rows = len(PII_TEXTS) + len(PII_FREE_TEXTS) + 1
    assert collect_tuples(result, "text_hash", "names", "row") == [(7, 7, 7)] * n_rows
    actual = collect_by_id(result, "text", "n_replaced")
    assert [actual[n + len(PII_TEXTS)] for n in range(len(PII_FREE_TEXTS))] == [
        (text, 0) for text in PII_FREE_TEXTS
    ]
    (text,) = parts["long"]
    assert (
        "a@b.org" not in text
        and text.replace(text[-9:-2], "a@b.org") == PII_TEXTS["long"]
    )


def test_small_value_space_yields_unique_surrogates_disjoint_from_originals(spark):
    emails = [f"{a}@{b}.org" for a in "bcdfghklmnprstvz" for b in "bcdfghklmn"]
    result = replace_personal_data(frame(spark, list(enumerate(emails))), KEY)
    surrogates = {text for (text,) in collect_tuples(result, "text")}
    assert len(surrogates) == len(emails) and surrogates.isdisjoint(emails)
    assert all(re.fullmatch(r"[a-z]+@[a-z]\.org", text) for text in surrogates)


def test_falls_back_to_tag_when_no_surrogate_is_available(spark, monkeypatch):
    monkeypatch.setattr(pii, "_MAX_ATTEMPTS", 1)
    docs = [(1, f"{n // 10}@{n % 10}.org") for n in range(100)]
    tags = {
        text
        for (text,) in collect_tuples(
            replace_personal_data(frame(spark, docs), KEY), "text"
        )
    }
    assert len(tags) == 100 and all(
        re.fullmatch(r"\[email-[0-9a-f]{32}\]", tag) for tag in tags
    )


def test_surrogates_are_deterministic_per_key(spark, parts):
    docs_df = frame(spark, [(1, PII_TEXTS["other"])])
    assert (
        replace_personal_data(docs_df, KEY).first().text.split(" | ") == parts["other"]
    )
    other_key_surrogates = (
        replace_personal_data(docs_df, b"other").first().text.split(" | ")
    )
    assert set(other_key_surrogates).isdisjoint(parts["other"])
    assert all(
        original != surrogate
        for original, surrogate in build_given_name_mapping(KEY).items()
    )
    for key in (KEY, KEY * 9):
        digest = spark.range(1).select(hmac_sha256(key, lit("é"))).first()[0]
        assert digest == hmac.new(key, "é".encode(), "sha256").hexdigest()


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(frame(spark, []), KEY).isEmpty()
