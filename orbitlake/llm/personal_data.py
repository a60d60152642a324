"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Detection runs twice: on the original text, and after a cascade of transducers has normalized
homoglyphs, spelled-out digits and at/dot obfuscation. Matches from the second pass are mapped
back through the cascade, so all spans use character offsets in the original text.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from orbitlake.llm.texts import make_text_udf, sanitize_text
from orbitlake.llm.transducers import DEOBFUSCATION, Rewrite, Transducer

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehinds only allow a match at the start of a run, which keeps these two searches linear.
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET = re.compile(r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})")

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)

Span = tuple[str, int, int, bool]


def find_personal_data(
    documents: DataFrame,
    transducers: Sequence[Transducer] = DEOBFUSCATION,
    output_col: str = "spans",
) -> DataFrame:
    """Add the PII spans found in `text` as `output_col`, replacing any column of that name.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, and is `disguised` if
    it matches only after deobfuscation. Spans are sorted by start, then by kind in `PII_KINDS`
    order, then by end, and may overlap. IP octets must be at most 255, card numbers must have 12
    to 19 digits and pass the Luhn check, and phone numbers need a plus sign and 9 to 15 digits.

    Null or empty text has no spans, and long texts are not truncated. Rows are processed
    independently, so duplicate rows and other columns, including nulls, are preserved. Empty
    input returns no rows.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_find_spans(texts, transducers), pa.list_(_SPAN_TYPE))

    return documents.withColumn(
        output_col, make_text_udf(detect_spans, _SPANS_SCHEMA)(sanitize_text())
    )


def redact_personal_data(
    documents: DataFrame, transducers: Sequence[Transducer] = DEOBFUSCATION
) -> DataFrame:
    """Replace the PII that `find_personal_data` detects in `text` with placeholders like `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null, and
    all rows and other columns are preserved.
    """

    def redact(texts: pa.Array) -> pa.Array:
        indexed_spans = enumerate(_find_spans(texts, transducers))
        replacements = {
            row: _redact_spans(texts[row].as_py(), spans)
            for row, spans in indexed_spans
            if spans
        }
        return _replace_rows(texts, replacements)

    redacted_text = make_text_udf(redact, "string")(sanitize_text())
    return documents.withColumn("text", when(col("text").isNotNull(), redacted_text))


def _find_spans(texts: pa.Array, transducers: Sequence[Transducer]) -> list[list[Span]]:
    spans_by_row: list[dict[tuple[str, int, int], bool]] = [
        {} for _ in range(len(texts))
    ]
    for row, text in _rows_matching(texts, "[0-9@]"):
        spans_by_row[row] = dict.fromkeys(_find_identifiers(text), False)

    rewrites_by_row: dict[int, list[Rewrite]] = {}
    for transducer in transducers:
        replacements = {}
        for row, text in _rows_matching(texts, transducer.trigger):
            if (rewrite := transducer.apply(text)).edits:
                rewrites_by_row.setdefault(row, []).append(rewrite)
                replacements[row] = rewrite.text
        texts = _replace_rows(texts, replacements)

    for row, rewrites in rewrites_by_row.items():
        for kind, start, end in _find_identifiers(rewrites[-1].text):
            for rewrite in reversed(rewrites):
                start, end = rewrite.source_span(start, end)
            spans_by_row[row].setdefault((kind, start, end), True)
    return [
        [(*span, spans[span]) for span in sorted(spans, key=_span_sort_key)]
        for spans in spans_by_row
    ]


def _span_sort_key(span: tuple[str, int, int]) -> tuple[int, int, int]:
    kind, start, end = span
    return start, PII_KINDS.index(kind), end


def _rows_matching(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _replace_rows(texts: pa.Array, replacements: dict[int, str]) -> pa.Array:
    """Replace texts by row index. The keys of `replacements` must be in ascending order."""
    if not replacements:
        return texts
    mask = np.zeros(len(texts), bool)
    mask[list(replacements)] = True
    return pc.replace_with_mask(
        texts, mask, pa.array(replacements.values(), texts.type)
    )


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each PII kind, skipping invalid ones."""
    position = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position):
        yield "email", *match.span()
        position = match.end()
    for match in _IP.finditer(text):
        if all(map(_OCTET.fullmatch, match[0].split("."))):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    undoubled_sum = sum(map(int, digits[::-2]))
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (undoubled_sum + doubled_sum) % 10 == 0


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
