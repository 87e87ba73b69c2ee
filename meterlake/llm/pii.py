"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at-signs, digits, URL schemes and keywords. The parsers in
:mod:`meterlake.llm.pii_parsers` run only at those anchors, so plain prose takes one pass for any number of detectors.
"""

import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import pii_parsers as parsers
from meterlake.llm.execution import map_rows
from meterlake.llm.texts import row_struct, sanitized_text


class Detector(NamedTuple):
    """A kind of PII, the anchor strings that mark candidates, and the parser that validates them."""

    kind: str
    anchors: Iterable[str]
    parse: Callable[[str, parsers.Anchor], parsers.ParsedSpan | None]


class Span(NamedTuple):
    """A PII match in a text. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _case_variants(*words: str) -> set[str]:
    return {variant for word in words for variant in (word, word.upper(), word.title())}


# Base detectors match on format alone, independently of each other.
_BASE_DETECTORS = (
    Detector("email", ["@"], parsers.email),
    Detector("ip", string.digits, parsers.ipv4),
    Detector("card", string.digits, parsers.card),
    Detector("phone", ["+"], parsers.phone),
)
_FURTHER_DETECTORS = (
    Detector("spelled_email", _case_variants("[at]", "(at)"), parsers.spelled_email),
    Detector("ipv6", [":"], parsers.ipv6),
    Detector("unbroken_card", string.digits, parsers.unbroken_card),
    Detector("leading_phone", ["+"], parsers.leading_phone),
    Detector(
        "phone_link",
        _case_variants("tel:", "fax:", "sms:", "callto:"),
        parsers.phone_link,
    ),
    Detector("url_login", ["://"], parsers.url_login),
    Detector("iban", _case_variants("iban"), parsers.iban),
    Detector(
        "account",
        _case_variants(
            "account", "acct", "konto", "compte", "cuenta", "ssn", "passport"
        ),
        parsers.account,
    ),
    Detector(
        "secret",
        _case_variants("password", "passwd", "secret", "token", "api_key", "apikey"),
        parsers.assigned_secret,
    ),
    Detector("access_key", ["AKIA"], parsers.access_key),
)
DETECTORS = _BASE_DETECTORS + _FURTHER_DETECTORS
BASE_KINDS = tuple(detector.kind for detector in _BASE_DETECTORS)


def detect_pii(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``), ordered as in :func:`scan`.

    Null or empty text has no spans. Duplicate rows get the same result, other columns are ignored, and empty input
    returns no rows. Does not shuffle.
    """
    output_schema = "spans array<struct<kind: string, start: int, end: int>>"
    return map_rows(
        docs,
        lambda text: (scan(text),),
        [sanitized_text()],
        output_schema,
        keep=["doc_id"],
    )


def redact_documents(docs: DataFrame) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, preserving all rows and columns of ``docs``.

    Null text and text without PII are unchanged. If an ``n_chars`` column exists, it is updated for redacted rows.
    """

    def redact_or_none(text: str) -> tuple[str | None]:
        return (redact(text, spans) if (spans := scan(text)) else None,)

    row = F.col("row").withField("text", F.coalesce("changed", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.coalesce(F.length("changed"), "row.n_chars"))
    scanned = map_rows(
        docs, redact_or_none, [sanitized_text()], "changed string", keep=[row_struct()]
    )
    return scanned.select(row.alias("row")).select("row.*")


def scan(text: str) -> list[Span]:
    """Return the PII spans in a text, sorted by kind in :data:`DETECTORS` order and then by start offset.

    Each detector takes its leftmost non-overlapping candidates and does not retry invalid ones. Spans of different
    kinds may overlap, but a non-base span is dropped if base spans cover it completely.
    """
    consumed_until, matches = [0] * len(DETECTORS), []
    for last_pos, (length, detector_indices) in _automaton().iter(text):
        start = last_pos + 1 - length
        for index in detector_indices:
            if start < consumed_until[index]:
                continue
            if parsed := DETECTORS[index].parse(
                text, parsers.Anchor(start, last_pos + 1, consumed_until[index])
            ):
                consumed_until[index] = parsed.end
                if parsed.valid:
                    matches.append((index, parsed.start, parsed.end))

    spans = []
    in_base_span = bytearray(len(text) if matches else 0)
    for index, start, end in sorted(matches):
        if index < len(BASE_KINDS):
            in_base_span[start:end] = b"\1" * (end - start)
        elif all(in_base_span[start:end]):
            continue
        spans.append(Span(DETECTORS[index].kind, start, end))
    return spans


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans merge and use the kind of the first (longest on ties)."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@cache
def _automaton() -> ahocorasick.Automaton:
    detectors_by_anchor = defaultdict(list)
    for index, detector in enumerate(DETECTORS):
        for anchor in detector.anchors:
            detectors_by_anchor[anchor].append(index)
    automaton = ahocorasick.Automaton()
    for anchor, detector_indices in detectors_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), detector_indices))
    automaton.make_automaton()
    return automaton
