"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random

import pytest

from reelmill.llm.pii import BASE_PII_KINDS, PiiScanner, detect_pii, redact_pii
from tests.llm import brute_force
from tests.llm.samples import (
    create_documents_df,
    generate_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

CARD_NUMBER = "4111111111111111"
FRAGMENTS = [
    *"@@..--++  ()0159aZ_%é🎬\n٣",
    "a.b",
    "x@y.z",
    "1.2",
    "255.",
    "256",
    "+1 (555) 555-",
    "4111 1111 ",
    CARD_NUMBER,
]


def base_spans(scanner, text):
    return [span for span in scanner.spans(text) if span[0] in BASE_PII_KINDS]


def test_anchor_expansion_matches_brute_force_search():
    rng = random.Random(11)
    scanner = PiiScanner()
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(rng.sample(FRAGMENTS, 6), k=rng.randint(1, 16)))
        expected = brute_force.base_spans(text)
        assert base_spans(scanner, text) == expected, text
        seen_kinds |= {kind for kind, _, _ in expected}
    assert seen_kinds == set(BASE_PII_KINDS)


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "1 ",
        "a@",
        "@",
        "+1",
        "+1 (",
        "a:",
        "ab12 ",
        "token=",
        "a(at)",
        "://a:",
    ],
)
def test_scans_long_anchor_runs_without_truncation(unit):
    text = unit * 30_000 + " .. " + "0" * 5_000 + "1.2.3.4"
    assert base_spans(PiiScanner(), text)[-1] == ("ip", len(text) - 5_007, len(text))


@pytest.mark.parametrize(
    "text, kind, found",
    [
        (
            "pay to DE89 3704 0044 0532 0130 00 now",
            "account",
            "DE89 3704 0044 0532 0130 00",
        ),
        ("pay BE68 5390 0754 7034 when due", "account", "BE68 5390 0754 7034"),
        ("Account no. 12345678.", "account", "12345678"),
        ("my SSN: 078-05-1120", "account", "078-05-1120"),
        (f"{CARD_NUMBER} 12 2031", "account", CARD_NUMBER),
        ("call +1 (555) 555-0100 20312031", "telephone", "+1 (555) 555-0100"),
        ("Tel: (030) 1234-567", "telephone", "(030) 1234-567"),
        (
            "write to kim.lee [at] example [dot] com today",
            "mailbox",
            "kim.lee [at] example [dot] com",
        ),
        ("from 2001:DB8::8a2e:370:7334.", "address", "2001:DB8::8a2e:370:7334"),
        ("ftp://kim:open!sesame@host/", "login", "kim:open!sesame"),
        ('İ API_TOKEN = "madeupvalue"', "secret", "madeupvalue"),
        ("use ghp_madeup1madeup2madeup3 here", "secret", "ghp_madeup1madeup2madeup3"),
    ],
)
def test_detects_extended_pii_kinds(text, kind, found):
    assert [
        (kind, text[start:end]) for kind, start, end in PiiScanner().spans(text)
    ] == [(kind, found)]


@pytest.mark.parametrize(
    "text",
    [
        "At 12:30:45 on 2031-01-06, version 1.2.3 cost 1,299.00 (+15%) @ https://example.com:8080/a",
        "The secret: patience. Take into account 12 cases. Hotel 1234567, face::add, 999.1.1.1",
        f"0.{CARD_NUMBER} 5 and 4111111111111112",
    ],
)
def test_no_false_positives_on_text_without_pii(text):
    assert PiiScanner().spans(text) == []


def test_spans_use_code_point_offsets_on_edge_case_rows(spark):
    rows = [
        (doc_id, text and f"{text} kim@example.com")
        for doc_id, text in generate_edge_case_rows()
    ]
    actual = detect_pii(create_documents_df(spark, rows, "spans")).collect()
    assert_rows_equal([row[:2] for row in actual], rows)
    assert all(
        list(map(tuple, row.spans)) == brute_force.base_spans(row.text)
        for row in actual
    )


def test_redaction_updates_text_and_length_only_for_rows_with_pii(spark):
    rows = [
        (None, 3),
        ("", None),
        ("clean", 99),
        *[(f"é a@10.0.0.1, {CARD_NUMBER}!", None)] * 2,
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "text string, n_chars bigint"), "new"
    )
    redacted = redact_pii(docs, "n_chars")
    assert redacted.dtypes == docs.dtypes
    assert_rows_equal(
        redacted.select("text", "n_chars"),
        [*rows[:3], *[("é [EMAIL], [CARD]!", 18)] * 2],
    )
