"""Tests for pseudonymization. All personal data is synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from playtide.llm.pseudonyms import feistel_permute, pseudonymize
from tests.llm.corpora import documents
from tests.support import collect_tuples

VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "8171999927660000": "card",
    "135410014004955": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "219-09-9999": "ssn",
    "+1 (415) 555-0132": "phone",
    "415.555.0132": "phone",
    "+10155550132": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.255": "ip",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
    "1984/02/29": "date",
    "29/02/1984": "date",
    "31/12/1999": "date",
    "Ann.Lee+7@mail.example.com": "email",
}
INVALID_VALUES = [
    "4111111111111112",
    "DE88370400440532013000",
    "31/04/1999",
    "29/02/1900",
    "13/01/2100",
    "666-12-3456",
    "219-00-9999",
    "192.0.2.256",
    "192.0.02.1",
    "1.2.3.4.5",
    "1983-02-29",
    "1899-12-31",
    "x4111111111111111",
    "(115) 555-0132",
    "version 4.0.",
]


def passes_luhn(number):
    digits = [int(digit) for digit in re.sub(r"\D", "", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def format_mask(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


@pytest.fixture(scope="module")
def results(spark):
    texts = [f"é🙂 {value}, and ({value})." for value in VALUES] + [
        "; ".join(INVALID_VALUES)
    ]
    return sorted(collect_tuples(pseudonymize(documents(spark, texts), "key")))


@pytest.fixture(scope="module")
def pseudonyms(results):
    return {
        value: text[3 : 3 + len(value)] for value, (_, text, _) in zip(VALUES, results)
    }


def test_replaces_pii_in_place_and_preserves_other_text(results, pseudonyms):
    for (value, kind), (_, text, spans) in zip(VALUES.items(), results):
        pseudonym = pseudonyms[value]
        assert (
            pseudonym != value
            and format_mask(pseudonym) == format_mask(value)
            and text == f"é🙂 {pseudonym}, and ({pseudonym})."
        )
        assert spans == [
            {"kind": kind, "start": start, "length": len(value)}
            for start in (4, 11 + len(value))
        ]
    assert results[-1][1:] == ("; ".join(INVALID_VALUES), [])


def test_pseudonyms_are_valid_and_consistent_across_formats(pseudonyms):
    assert all(
        passes_luhn(pseudonyms[value])
        for value, kind in VALUES.items()
        if kind == "card"
    )
    assert pseudonyms["4111111111111111"] == pseudonyms["4111 1111 1111 1111"].replace(
        " ", ""
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (415) 555-0132"]) == "1" + pseudonyms[
        "415.555.0132"
    ].replace(".", "")
    assert ipaddress.ip_address(pseudonyms["192.0.2.255"])
    day = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["02/29/1984"], pseudonyms["29.02.1984"]) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    )


def test_iban_pseudonyms_have_valid_check_digits(pseudonyms):
    ibans = [
        pseudonyms[value].replace(" ", "")
        for value, kind in VALUES.items()
        if kind == "iban"
    ]
    assert all(
        int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97 == 1
        for iban in ibans
    )
    assert ibans[0] == ibans[1] and [iban[:2] for iban in ibans] == ["DE", "DE", "GB"]


def test_unambiguous_day_first_dates_remain_unambiguous_and_distinct(spark):
    days = {date(1900, 1, 13) + timedelta(n) for n in range(0, 73_000, 101)}
    days |= {date(year, 2, 29) for year in range(1904, 2100, 4)}
    date_strings = [f"{day:%d/%m/%Y}" for day in days if day.day > 12]
    [(pseudonymized,)] = collect_tuples(
        pseudonymize(documents(spark, [" ".join(date_strings)]), "key"), "text"
    )
    parsed_dates = {
        datetime.strptime(value, "%d/%m/%Y") for value in pseudonymized.split()
    }
    assert len(parsed_dates) == len(date_strings) and all(
        day.day > 12 for day in parsed_dates
    )


def test_text_with_many_values_round_trips_only_with_correct_key(spark):
    days = [date(1900, 1, 1) + timedelta(n) for n in (*range(0, 73_049, 97), 73_048)]
    ssns = [f"{area:03}-{area % 99 + 1:02}-{area * 11:04}" for area in range(1, 900)]
    text = " | ".join(
        [
            *VALUES,
            *INVALID_VALUES,
            *map(str, days),
            *ssns,
            *(f"{n}.9.10.{255 - n}" for n in range(256)),
        ]
    )
    [(pseudonymized,)] = collect_tuples(
        pseudonymize(documents(spark, [text]), "key"), "text"
    )
    restored = [
        collect_tuples(
            pseudonymize(documents(spark, [pseudonymized]), key, inverse=True), "text"
        )
        for key in ("key", "other")
    ]
    assert pseudonymized != text and len(pseudonymized) == len(text)
    assert restored[0] == [(text,)] and restored[1] != [(text,)]


def test_feistel_network_permutes_entire_mixed_radix_domain(spark):
    digits = F.expr("array(id % 7, id DIV 7 % 10, id DIV 70)")
    rows = collect_tuples(
        spark.range(210).select(
            digits, feistel_permute(digits, F.lit([7, 10, 3]), F.lit("key"))
        )
    )
    before, after = zip(*rows)
    assert sorted(after) == sorted(before) and sum(old == new for old, new in rows) < 10


def test_physical_plan_has_no_python_udfs(spark):
    plan = (
        pseudonymize(documents(spark, ["a"]), "key")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas", plan)
