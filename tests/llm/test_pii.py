"""Test anchor-based PII detection on the regex baseline and additional PII kinds. All addresses, numbers and keys are fake."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.llm import queries
from meterlake.llm.pii import BASE_KINDS, detect_pii, redact, redact_documents, scan
from tests.llm.brute_force import find_base_pii_spans, sha256
from tests.llm.corpus import make_prose, read_shared_rows, table, with_clashing_columns
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows

PII_FRAGMENTS = [
    *"@@...--++  ()a_é😀\n0179²",
    "255",
    "256",
    "0001",
    "1.2.3",
    "b.org",
    "4111111111111111",
    "555 0100",
    "+44",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_base_spans_match_regex_baseline(text):
    assert [
        span for span in scan(text) if span.kind in BASE_KINDS
    ] == find_base_pii_spans(text)


def test_base_spans_match_regex_baseline_on_shared_corpus(spark):
    expected = []
    for doc_id, text in read_shared_rows("sf0.01", "documents", "doc_id", "text"):
        spans = find_base_pii_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert_same_rows(
        collect_sorted_rows(
            queries.personal_data(spark, get_data_dir("sf0.01")).drop("spans")
        ),
        expected,
    )


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("😀 ann@mail.example.com.", "😀 [EMAIL]."),
        ("ann [at] example [dot] org!", "[SPELLED_EMAIL]!"),
        ("from 2001:db8::8a2e:370:7334, then", "from [IPV6], then"),
        ("ftp://ann:hunter2@files.example.org/x", "ftp://[URL_LOGIN]/x"),
        ("Tel: 030 5550100.", "Tel: [PHONE_LINK]."),
        ("IBAN: GB82 WEST 1234 5698 7654 32 AND MORE", "IBAN: [IBAN] AND MORE"),
        ("Account no. 0012-3456-78 is", "Account no. [ACCOUNT] is"),
        ('DB_PASSWORD = "made-up-123"', 'DB_PASSWORD = "[SECRET]"'),
        ("key AKIA" + "EXAMPLE0" * 2, "key [ACCESS_KEY]"),
        ("+1 (202) 555-0100 4111111111111111", "[LEADING_PHONE] [UNBROKEN_CARD]"),
        ("192.0.2.7 4111111111111111", "[IP] [UNBROKEN_CARD]"),
    ],
)
def test_redacts_exact_span_for_each_pii_kind(text, redacted):
    assert redact(text, scan(text)) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "meet @ 10:30:15, version 4.0, or 256.1.1.1",
        "std::vector and a[::2] and dead::beef",
        "IBAN GB00 WEST 1234 5698 7654 32 and 4111111111111112",
        "a token: gratitude, on account 12, at the Hotel: 1234567",
        "https://example.org/@ann",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert scan(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "1 ", "a", "@", "a@", "+1", ":", "://", "token=", "[at]"]
)
def test_detects_pii_after_long_run_of_anchors(unit):
    text = unit * 50_000 + "\nann@example.org"
    assert ("email", len(text) - 15, len(text)) in scan(text)


def test_edge_cases_have_no_spans_and_are_unchanged(odd_docs, odd_rows):
    assert_same_rows(
        collect_sorted_rows(detect_pii(odd_docs)),
        [(doc_id, []) for doc_id, _ in odd_rows],
    )
    assert collect_sorted_rows(redact_documents(odd_docs)) == collect_sorted_rows(
        odd_docs
    )


def test_redaction_updates_length_and_preserves_other_columns(spark):
    docs_df = table(
        spark, [(1, "write to ann@example.org"), (2, make_prose(2))]
    ).withColumn("n_chars", F.lit(0).cast("long"))
    redacted_df = redact_documents(with_clashing_columns(docs_df))
    assert redacted_df.dtypes == with_clashing_columns(docs_df).dtypes
    expected = [
        (1, "write to [EMAIL]", 16, "own changed"),
        (2, make_prose(2), 0, "own changed"),
    ]
    assert (
        collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars", "changed")
        == expected
    )
