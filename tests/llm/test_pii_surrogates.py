"""All names, addresses, numbers and keys in this module are synthetic test data."""

from __future__ import annotations

import ipaddress
import re

import pytest

from peerlift.llm import queries
from peerlift.llm.pii_detection import GIVEN_NAMES
from peerlift.llm.pii_surrogates import assign_surrogates, replace_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import data_dir

KEY = "made-up key"
TEXTS_WITHOUT_PII = [
    *EDGE_CASE_TEXTS,
    "Version 2.0, 1.2.3.4.5, 999.1.1.1, 3.14159265358979323, 2026-09-02, Annals of Johnson, a@b",
    "At 10:30:59 face::add gave DE12AB34CD56EF78AB90CD12EF34AB56",
]
# Maps each text, with its PII mentions marked by braces, to the expected entity kinds.
TEXTS_WITH_PII = {
    "😀 {Maria} {Lopez} met Dr. {Okafor}. Later {LOPEZ} wrote to {John}.": (
        "given_name surname surname surname given_name"
    ),
    "{Анна} {Иванова} и {Сергей} {Иванов}; {Ελένη}": "given_name surname given_name surname given_name",
    "{Jo.Doe7@Mail.example.com}, or {jo.doe7@mail.example.com}.": "email email",
    "{+1 (212) 555-0147} {10.0.113.7} {212.555.0147} {+49 30 5550147}": "phone ip phone phone",
    "{4000 1234 5678 9011}%%% {4000123456789011} {078-00-1120}": "card card ssn",
    generate_text(1, 30_000) + " Mrs. {Lopez}": "surname",
    "{GB00 TEST 0000 1111 2222 33} OR {GB00TEST00001111222233}, {DE00 1111 2222 3333 4444 55}": "iban iban iban",
    "{00:00:5e:00:53:af} {00-00-5E-00-53-AF} [{2001:db8::a:17}] {2001:DB8::A:17}.": "mac mac ipv6 ipv6",
}


def unmarked(text):
    return re.sub("[{}]", "", text)


@pytest.fixture(scope="module")
def rows(spark):
    texts = [*map(unmarked, TEXTS_WITH_PII), *TEXTS_WITHOUT_PII]
    docs = add_conflicting_columns(
        corpus(spark, texts * 2, [*range(len(texts)), *[None] * len(texts)]),
        "row",
        "gaps",
        "Entities",
    )
    pseudonymized_df = replace_personal_data(docs, KEY)
    assert pseudonymized_df.columns == [
        "doc_id",
        "text",
        "row",
        "gaps",
        "a.b c",
        "entities",
    ]
    assert not re.search(
        "Python|Pandas|InArrow",
        pseudonymized_df._jdf.queryExecution().executedPlan().toString(),
    )
    return collect_sorted_by_id(pseudonymized_df)


def extract_surrogates(row):
    return [row["text"][span["start"] : span["end"]] for span in row["entities"]]


def shape(text):
    return re.sub(r"\d", "0", re.sub("[a-z]", "a", text.lower()))


def test_replaces_all_pii_and_preserves_other_text(rows):
    for (annotated_text, kinds), row in zip(TEXTS_WITH_PII.items(), rows, strict=False):
        assert [span["kind"] for span in row["entities"]] == kinds.split()
        assert row["text"] == re.sub("{.*?}", "{}", annotated_text).format(
            *extract_surrogates(row)
        )
        assert all(
            old != new
            for old, new in zip(
                re.findall("{(.*?)}", annotated_text),
                extract_surrogates(row),
                strict=True,
            )
        )
    clean_rows = rows[
        len(TEXTS_WITH_PII) : len(TEXTS_WITH_PII) + len(TEXTS_WITHOUT_PII)
    ]
    assert [(row["text"], row["entities"], row["row"]) for row in clean_rows] == [
        (text, [], "row") for text in TEXTS_WITHOUT_PII
    ]


def test_duplicate_rows_with_null_ids_get_same_surrogates(rows):
    texts_with_id, texts_without_id = (
        [str(row["text"]) for row in rows if (row["doc_id"] is None) == is_null]
        for is_null in (0, 1)
    )
    assert sorted(texts_with_id) == sorted(texts_without_id)


def test_name_surrogates_preserve_gender_script_case_and_coreference(rows):
    maria, lopez, okafor, lopez_upper, john = extract_surrogates(rows[0])
    assert (
        maria.lower() in GIVEN_NAMES["latin", "feminine"]
        and john.lower() in GIVEN_NAMES["latin", "masculine"]
    )
    assert (
        maria.istitle()
        and lopez.istitle()
        and lopez_upper == lopez.upper()
        and okafor != lopez
    )
    assert extract_surrogates(rows[5]) == [lopez]
    anna, ivanova, sergei, ivanov, eleni = extract_surrogates(rows[1])
    assert anna.lower() in GIVEN_NAMES["cyrillic", "feminine"]
    assert sergei.lower() in GIVEN_NAMES["cyrillic", "masculine"]
    assert re.fullmatch("[А-Я][а-я]{3}ов", ivanov) and ivanova == ivanov + "а"
    assert eleni.lower() in GIVEN_NAMES["greek", "feminine"]


def test_address_and_number_surrogates_preserve_format_across_variants(rows):
    capitalised_email, email = extract_surrogates(rows[2])
    assert (
        capitalised_email == email.capitalize()
        and shape(email) == "aa.aaa0@aaaa.aaaaaaa.aaa"
        and email.endswith(".com")
    )
    full_phone, ip, dotted_phone, german_phone = extract_surrogates(rows[3])
    assert full_phone == "+1 ({}) {}-{}".format(
        *dotted_phone.split(".")
    ) and re.fullmatch(r"\+49 \d\d \d{7}", german_phone)
    assert shape(str(ipaddress.ip_address(ip))) == "00.0.000.0"
    spaced_card, card, ssn = extract_surrogates(rows[4])
    assert (
        spaced_card.split() == re.findall("....", card)
        and card[0] == "4"
        and shape(ssn) == "000-00-0000"
    )
    assert (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card))
        )
        % 10
        == 0
    )


def test_iban_surrogates_preserve_country_and_have_valid_check_digits(rows):
    spaced_iban, gb_iban, de_iban = extract_surrogates(rows[6])
    assert spaced_iban.split() == re.findall(".{1,4}", gb_iban) and re.fullmatch(
        r"GB\d\d[A-Z]{4}\d{14}", gb_iban
    )
    assert re.fullmatch(r"DE\d\d( \d{4}){4} \d\d", de_iban)
    for iban in (gb_iban, de_iban.replace(" ", "")):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )


def test_mac_and_ipv6_surrogates_are_valid_across_formats(rows):
    mac_with_colons, mac_with_dashes, ipv6_lower, ipv6_upper = extract_surrogates(
        rows[7]
    )
    assert re.fullmatch("[0-9a-f]{2}(:[0-9a-f]{2}){5}", mac_with_colons)
    assert mac_with_dashes == mac_with_colons.upper().replace(":", "-")
    assert (
        ipaddress.ip_address(ipv6_lower) in ipaddress.ip_network("2001::/16")
        and ipv6_upper == ipv6_lower.upper()
    )


def test_surrogates_are_unique_and_exclude_originals_in_small_value_space(spark):
    originals_df = spark.range(3000).selectExpr(
        "'ip' AS kind",
        "concat_ws('.', 1 + id % 9, 1 + id div 9 % 9, 1 + id div 81 % 9, 1 + id div 729) AS entity",
    )

    def collect_mapping(mentions_df, key):
        surrogates_df = assign_surrogates(mentions_df, key, max_draws=2).where(
            "kind = 'ip'"
        )
        return dict(surrogates_df.select("entity", "surrogate").collect())

    mapping = collect_mapping(originals_df, KEY)
    assert (
        len(set(mapping.values())) == len(mapping) == 3000
        and not mapping.keys() & mapping.values()
    )
    assert (
        0 < sum(surrogate.startswith("[ip-") for surrogate in mapping.values()) < 1500
    )
    assert (
        collect_mapping(originals_df.union(originals_df).repartition(5), KEY)
        == mapping
        != collect_mapping(originals_df, "another made-up key")
    )


def test_requires_key_and_handles_empty_input(spark):
    with pytest.raises(ValueError, match="key"):
        replace_personal_data(corpus(spark, []), "")
    assert replace_personal_data(corpus(spark, []), KEY).collect() == []


def test_replaces_all_pii_in_sample_corpus(spark):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    rows = collect_sorted_by_id(queries.surrogate_texts(spark, data_dir("sf0.01")))
    assert sum(row["n_entities"] for row in rows) > 20
    for doc, row in zip(read_sample_rows("documents", "sf0.01"), rows, strict=True):
        pii_values = pii_pattern.findall(doc["text"])
        assert row["n_entities"] == len(pii_values) and not any(
            value in row["text"] for value in pii_values
        )
        assert pii_pattern.sub("", row["text"]) == pii_pattern.sub("", doc["text"])
