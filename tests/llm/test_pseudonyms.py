"""Tests for format-preserving pseudonymisation. All names, numbers and keys are synthetic test data."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pagelag.llm import feistel, jobs
from pagelag.llm.pseudonyms import pseudonymise, depseudonymise
from tests.llm.corpora import collect_by_doc_id, make_corpus, read_rows
from tests.support import assert_same_rows, get_physical_plans

pytestmark = pytest.mark.usefixtures("without_python")

VALID_PII = {
    "Jörg.Doe-77@mail.example.com": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "+1 (202) 555-0147": "phone",
    "202-555-0147": "phone",
    "+44 20 7946 0958": "phone",
    "123-45-6789": "ssn",
    "192.0.2.1": "ip",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
}
INVALID_PII = [
    *(
        "4111111111111112",
        "DE88370400440532013000",
        "666-45-6789",
        "123-00-6789",
        "256.0.2.1",
        "01.2.3.4",
    ),
    *(
        "1.2.3.4.5",
        "2021-02-29",
        "1492-10-12",
        "2020-02/29",
        "0.4111111111111111",
        "f4111111111111111a",
        "@home",
    ),
]


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def get_format_mask(value):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in value
    )


def test_valid_pii_gets_consistent_format_preserving_pseudonyms(spark):
    texts = [f"See {value}, or ({value})." for value in VALID_PII]
    result = pseudonymise(make_corpus(spark, texts), "key")
    assert "Exchange" not in get_physical_plans([result])
    pseudonyms, rows = {}, collect_by_doc_id(result)
    for i, (value, kind) in enumerate(VALID_PII.items()):
        pseudonyms[value] = rows[i].pseudonyms[0].value
        assert rows[i].pseudonyms == [(kind, pseudonyms[value])] * 2
        assert rows[i].text == f"See {pseudonyms[value]}, or ({pseudonyms[value]})."
        assert pseudonyms[value] != value and (
            kind == "ip" or get_format_mask(pseudonyms[value]) == get_format_mask(value)
        )
        assert kind != "card" or passes_luhn(pseudonyms[value])
    iban = pseudonyms["DE89370400440532013000"]
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0147"]) == "1" + pseudonyms[
        "202-555-0147"
    ].replace("-", "")
    day = date.fromisoformat(pseudonyms["2020-02-29"])
    assert (pseudonyms["29.02.2020"], pseudonyms["02/29/2020"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_date_pseudonym_is_consistent_across_formats(spark):
    def format_date_variants(day):
        d, m, y = day.day, day.month, day.year
        return f"{day}; {d} {day:%B} {y}; {day:%B} {d}, {y}; {d}.{m}.{y}; {d}/{m}/{y}; {day:%d/%m/%Y}"

    text = (
        pseudonymise(
            make_corpus(spark, [format_date_variants(date(1987, 3, 4))]),
            "key",
            day_first=True,
        )
        .first()
        .text
    )
    assert (
        text
        == format_date_variants(date.fromisoformat(text[:10]))
        != format_date_variants(date(1987, 3, 4))
    )


def test_invalid_pii_nulls_and_empty_texts_are_unchanged(spark):
    texts = [*INVALID_PII, None, ""]
    rows = collect_by_doc_id(pseudonymise(make_corpus(spark, texts), "key"))
    assert [(rows[i].text, rows[i].n_replaced) for i in range(len(texts))] == [
        (text, 0) for text in texts
    ]


def test_depseudonymise_requires_original_key(spark):
    text = "; ".join([*VALID_PII, *INVALID_PII, "2020-02-29T10:00:00"])
    pseudonymised_df = make_corpus(
        spark, [pseudonymise(make_corpus(spark, [text]), "key").first().text]
    )
    assert datetime.fromisoformat(pseudonymised_df.first().text[-19:]).date() != date(
        2020, 2, 29
    )
    assert depseudonymise(pseudonymised_df, "key").first().text == text
    assert (
        not set(depseudonymise(pseudonymised_df, "other key").first().text.split("; "))
        & VALID_PII.keys()
    )


def test_corpus_round_trip(spark, corpus_dir):
    restored_df = depseudonymise(
        jobs.pseudonymised_documents(spark, corpus_dir, "key"), "key"
    ).select("doc_id", "text")
    assert_same_rows(
        restored_df.collect(),
        [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir)],
    )


def test_replaces_all_pii_in_sample(spark, sample_dir):
    with pytest.warns(UserWarning, match="anyone can undo"):
        result = collect_by_doc_id(jobs.pseudonymised_documents(spark, sample_dir))
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    n_found = 0
    for row in read_rows(sample_dir):
        values = [
            value
            for value in pii_pattern.findall(row["text"])
            if not value.isdigit() or passes_luhn(value)
        ]
        assert result[row["doc_id"]].n_replaced == len(values)
        assert not any(value in result[row["doc_id"]].text for value in values)
        assert values or result[row["doc_id"]].text == row["text"]
        n_found += len(values)
    assert n_found > 20


def test_feistel_network_is_permutation(spark):
    symbols = F.expr("array(id % 7, id div 7 % 10, id div 70)")
    pairs = (
        spark.range(210)
        .select(symbols, feistel.permute(symbols, F.lit([7, 10, 3]), F.lit("key")))
        .collect()
    )
    assert sorted(permuted for _, permuted in pairs) == sorted(
        original for original, _ in pairs
    )
    assert sum(original == permuted for original, permuted in pairs) < 6
