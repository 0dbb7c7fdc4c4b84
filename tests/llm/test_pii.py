"""All names, addresses, numbers and keys in this module are synthetic test data."""

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgergate.llm import pii, queries
from ledgergate.llm.feistel import FeistelPermutation
from ledgergate.session import using
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    get_physical_plan,
    with_conflicting_columns,
)

KEY = b"made-up test key"
PII_SAMPLES = {
    "Jo.Bloggs-7@mail.example.org": "email",
    "éreé.34@mail7.example.com": "email",
    "+1 (017) 555-7713": "phone",
    "(212) 555-0142": "phone",
    "212.555.0142": "phone",
    "o'brien@example.org": "email",
    "212 555 0142": "phone",
    "4111 1111 1111 1112": "account",
    "1990/03/05": "date",
    "25/03/1990": "date",
    "+44 20 7946 0958": "phone",
    "+4930901820": "phone",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "123-45-6789": "ssn",
    "192.0.2.17": "ip",
    "2001:db8::8a2e:370:7334": "ip",
    "1984-02-29": "date",
    "31.12.1999": "date",
    "12/31/1999": "date",
    "March 5, 1990": "date",
    "5 March 1990": "date",
}


def mask_pii(text: str, key: bytes = KEY, step: int = 1) -> str:
    return pii.rewrite_text(text, pii.FormatPreservingCipher(key, step), pii.PII_KINDS)[
        0
    ]


def shape(text: str) -> str:
    return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", text))


@pytest.mark.parametrize("size", [2, 3, 10, 17, 256, 1000])
def test_feistel_is_bijective_and_successor_has_no_fixed_points(size):
    cipher = FeistelPermutation(KEY, "test", size)
    numbers = list(range(size))
    assert sorted(map(cipher.forward, numbers)) == numbers
    assert [cipher.backward(cipher.forward(number)) for number in numbers] == numbers
    assert all(cipher.successor(number) != number for number in numbers)


@pytest.mark.parametrize(("value", "kind"), PII_SAMPLES.items())
def test_pseudonym_preserves_format_and_round_trips(value, kind):
    text, [(detected_kind, start, end)] = pii.rewrite_text(
        f"See {value}, or not.", pii.FormatPreservingCipher(KEY, 1), pii.PII_KINDS
    )
    pseudonym = text[start:end]
    assert (detected_kind, text) == (kind, f"See {pseudonym}, or not.")
    assert pseudonym not in (value, mask_pii(value, b"another made-up key"))
    assert "March" in value or shape(pseudonym) == shape(value)
    assert mask_pii(pseudonym, step=-1) == value


@pytest.mark.parametrize("text", ["卡号{}。", "电话{}", "card_{}_old", "Тел.{}"])
@pytest.mark.parametrize("value", ["4111111111111111", "212-555-0142", "Jan 5, 1990"])
def test_detects_pii_without_surrounding_whitespace(text, value):
    assert (
        mask_pii(text.format(value))
        == text.format(mask_pii(value))
        != text.format(value)
    )


def test_masks_entire_email_with_long_local_part():
    address = "john.smith.private." * 5000 + "x@example.org"
    assert not re.search("smith.private|example", mask_pii(address))
    assert mask_pii(mask_pii(address), step=-1) == address


def test_dates_match_reference_permutation_across_formats():
    days = [
        pii.FIRST_DAY + timedelta(n)
        for n in range((pii.LAST_DAY - pii.FIRST_DAY).days + 1)
    ]
    cipher = FeistelPermutation(KEY, "date", len(days))
    expected = {}
    permuted_days = [days[n] for n in sorted(range(len(days)), key=cipher.forward)]
    for is_ambiguous in (True, False):
        cycle = [day for day in permuted_days if (day.day <= 12) == is_ambiguous]
        expected |= zip(cycle, cycle[1:] + cycle[:1])
    assert sorted(expected.values()) == days
    for day in days[::47]:
        day_first = ["%d/%m/%Y"] if day.day > 12 else []
        formats = " ; ".join(
            ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%-d %B %Y", *day_first]
        )
        assert mask_pii(day.strftime(formats)) == expected[day].strftime(formats)


def test_day_first_dates_have_unique_pseudonyms():
    dates = [
        (date(1970, 1, 1) + timedelta(n)).strftime("%d/%m/%Y") for n in range(20_000)
    ]
    assert len(set(mask_pii(" ; ".join(dates)).split(" ; "))) == len(dates)


def test_pseudonyms_pass_independent_validation():
    card_digits = [int(digit) for digit in reversed(mask_pii("4111111111111111"))]
    assert (
        sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(card_digits))
        % 10
        == 0
    )
    iban = mask_pii("DE89370400440532013000")
    assert int(iban[4:] + "1314" + iban[2:4]) % 97 == 1
    assert ip_address(mask_pii("192.0.2.17")) and date.fromisoformat(
        mask_pii("1984-02-29")
    )


def test_pseudonym_is_consistent_across_formats():
    assert mask_pii("4111 1111 1111 1111").replace(" ", "") == mask_pii(
        "4111111111111111"
    )
    assert mask_pii("JO@EXAMPLE.org").lower() == mask_pii("jo@example.org")
    phones = {
        re.sub(r"\D", "", mask_pii(p))[-10:]
        for p in ("+1 (212) 555-0142", "212.555.0142")
    }
    date_formats = {
        "1990-03-05": "%Y-%m-%d",
        "5.3.1990": "%d.%m.%Y",
        "March 5, 1990": "%B %d, %Y",
    }
    assert (
        len(phones)
        == len({datetime.strptime(mask_pii(d), f) for d, f in date_formats.items()})
        == 1
    )


@pytest.mark.parametrize(
    "text",
    [
        "378282246310006 fails Luhn, DE88370400440532013000 its check and 666-12-3456 was never issued",
        "300.1.2.3, 1.2.3.4.5, 2023-02-29, 1066-10-14 and 12:30:45 are nothing",
        "Version 2.0 costs 1,250.00 in 2026, +15 more, @handle, a@b",
        "7" * 5000,
    ],
)
def test_invalid_values_and_non_pii_numbers_are_unchanged(text):
    assert mask_pii(text) == text


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.one_of(
            st.dates(date(1900, 1, 1), date(2099, 12, 31)).map(str),
            st.ip_addresses(v=4).map(str),
            st.from_regex(r"\A[a-zA-Zéß0-9]{1,12}@[a-z]{1,8}\.com\Z"),
            st.from_regex(r"\A\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}\Z"),
        ),
        max_size=5,
    )
)
def test_adjacent_values_are_replaced_and_restored(values):
    text, spans = pii.rewrite_text(
        " ".join(values), pii.FormatPreservingCipher(KEY, 1), pii.PII_KINDS
    )
    assert all(
        text[start:end] != value
        for value, (_, start, end) in zip(values, spans, strict=True)
    )
    assert mask_pii(text, step=-1) == " ".join(values)


def test_handles_edge_cases_conflicting_columns_and_pii_shared_across_documents(spark):
    pii_rows = [(10, "mail jo@example.org"), (11, "x " * 50_000 + "\njo@example.org")]
    rows = edge_case_documents() + [(*row, "en", "web") for row in pii_rows]
    docs = with_conflicting_columns(documents(spark, rows), "pii_spans")
    result = pii.pseudonymise(docs, KEY)
    actual = result.collect()
    assert [(row.text, row.pii_spans) for row in actual[:-2]] == [
        (row[1], []) for row in rows[:-2]
    ]
    assert {row.text[row.pii_spans[0].start :] for row in actual[-2:]} == {
        mask_pii("jo@example.org")
    }
    assert [row.text for row in pii.restore(result, KEY).collect()] == [
        row[1] for row in rows
    ]
    assert "Exchange" not in get_physical_plan(result)
    assert pii.pseudonymise(documents(spark, []), KEY).count() == 0


def test_replaces_only_selected_pii_kinds(spark):
    docs = documents(spark, [(1, "jo@example.org 1984-02-29")])
    assert (
        pii.pseudonymise(docs, KEY, ["date"]).first().text.startswith("jo@example.org ")
    )
    with pytest.raises(ValueError, match="unknown kinds"):
        pii.pseudonymise(docs, KEY, ["name"])


def test_pseudonymised_documents_contain_no_original_pii(spark, data_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}\b|\+1 \(\d{3}\) [\d-]{8}|(?:\d+\.){3}\d+"
    )
    original_texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    with using(spark, {queries.PSEUDONYM_KEY_CONFIG: KEY.decode()}):
        masked_rows = queries.pseudonymised_documents(spark, data_dir).collect()
    assert sum(row.n_pii for row in masked_rows) > 20
    for row in masked_rows:
        values = pii_pattern.findall(original_texts[row.doc_id])
        assert not any(value in row.text for value in values)
        assert values or row.text == original_texts[row.doc_id]
