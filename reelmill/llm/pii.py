"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes and keywords. Parsers run only
at anchors. Each expands its anchor to the boundaries of one candidate and validates it, so ordinary prose costs only
the scan. A parser never backtracks into its own previous candidate, whether or not that candidate was valid.

The supported PII kinds are:

    email      local@domain.tld
    ip         an IPv4 address: four dot-separated numbers of at most 255
    card       a maximal run of 14 to 19 digits, with single spaces or hyphens, that passes the Luhn check
    phone      a maximal run of digits and separators after a plus sign, with 10 to 15 digits
    account    an IBAN, a number after a keyword such as "account" or "SSN", or a card adjacent to other numbers
    telephone  a number after a keyword such as "tel", or a phone number adjacent to other numbers
    mailbox    an email address obfuscated with [at] or (at)
    address    an IPv6 address
    login      the username and password in a URL
    secret     a value assigned to a name such as "token" or "password", or a key with a well-known prefix
"""

from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.blocks import BlockFunction, map_blocks
from reelmill.llm.corpus import repartition_for_text_processing, sanitized_text
from reelmill.llm.pii_parsers import ANCHORS, Span

BASE_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (
    *BASE_PII_KINDS,
    "account",
    "telephone",
    "mailbox",
    "address",
    "login",
    "secret",
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add or replace a ``spans`` column with the ``kind, start, end`` of each PII match in the full ``text``.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then in ``PII_KINDS`` order, and may
    overlap. A null or empty text has no spans. Rows are processed independently, so duplicates are preserved and empty
    input produces empty output.
    """

    def make_detector() -> BlockFunction:
        scanner = PiiScanner()
        return lambda texts: pa.array(
            list(map(scanner.spans, texts.to_pylist())), _SPANS_TYPE
        )

    spans = map_blocks(
        sanitized_text(),
        make_detector,
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )
    return repartition_for_text_processing(docs).withColumn("spans", spans)


def redact_pii(docs: DataFrame, length_column: str | None = None) -> DataFrame:
    """Replace each PII match in ``text`` with its kind, e.g. ``[EMAIL]``. Overlapping matches use the first one's kind.

    All rows and other columns are preserved. Null texts and texts without PII are unchanged, byte for byte. For
    redacted texts, ``length_column`` is updated to the new length in code points.
    """

    def make_redactor() -> BlockFunction:
        scanner = PiiScanner()

        def redact_or_none(text: str) -> str | None:
            spans = scanner.spans(text)
            return redact(text, spans) if spans else None

        return lambda texts: pa.array(
            list(map(redact_or_none, texts.to_pylist())), pa.string()
        )

    scanned = repartition_for_text_processing(docs).select(
        F.struct("*").alias("row"),
        map_blocks(sanitized_text(), make_redactor, "string").alias("new"),
    )
    row = F.col("row").withField("text", F.coalesce("new", "row.text"))
    if length_column:
        row = row.withField(
            length_column, F.coalesce(F.length("new"), F.col("row")[length_column])
        )
    return scanned.select(row.alias("row")).select("row.*")


def redact(text: str, spans: Iterable[Span]) -> str:
    parts, pos = [], 0
    for kind, start, end in spans:
        if start >= pos:
            parts += [text[pos:start], f"[{kind.upper()}]"]
        pos = max(pos, end)
    return "".join([*parts, text[pos:]])


class PiiScanner:
    """An Aho-Corasick scanner that finds anchors and dispatches to the parsers registered for them."""

    def __init__(self):
        self._automaton = ahocorasick.Automaton()
        for parser, anchors in ANCHORS.items():
            for anchor in anchors:
                self._automaton.add_word(
                    anchor, [*self._automaton.get(anchor, []), (parser, len(anchor))]
                )
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        # Lowercasing bytes only affects A-Z, so offsets are preserved.
        lowercased = text.encode().lower().decode()
        matches = set()
        resume_offsets = dict.fromkeys(ANCHORS, 0)
        for last_idx, parsers in self._automaton.iter(lowercased):
            for parser, anchor_length in parsers:
                start = last_idx + 1 - anchor_length
                if start >= resume_offsets[parser] and (
                    candidate := parser(
                        lowercased, resume_offsets[parser], start, last_idx + 1
                    )
                ):
                    resume_offsets[parser], spans = candidate
                    matches.update(spans)
        base_ranges = {
            (start, end) for kind, start, end in matches if kind in BASE_PII_KINDS
        }
        deduplicated = (
            span
            for span in matches
            if span[0] in BASE_PII_KINDS or span[1:] not in base_ranges
        )
        return sorted(
            deduplicated, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2])
        )
