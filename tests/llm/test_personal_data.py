"""Test PII detection and redaction. All addresses and numbers here are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from orbitlake.llm import queries
from orbitlake.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpus import make_documents_df, make_edge_case_documents

OBFUSCATED_PII_CASES = [
    ("email", "ann [at] example [dot] org"),
    ("email", "ann(AT)example(.)org"),
    ("email", "ann dot lee at mail dot example dot org"),
    ("email", "ann AT example.org"),
    ("email", "аnn@exаmple.οrg"),
    ("email", "ａｎｎ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "ﬁ\u200bnn [аt] example dоt org"),
    ("ip", "192 dot 0 dot 2 dot 7"),
    ("ip", "192[.]0[.]2[.]7"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("card", "4111\u200b1111\u00a01111–1111"),
    ("card", "Four " + "one " * 14 + "one"),
    ("card", "٤" + "١" * 15),
    ("phone", "plus one, two zero two, five five five 0142"),
    ("phone", "+1 (202) five 55-0142"),
    ("phone", "+49 drei null fünf fünf fünf null eins vier zwei"),
]
NON_PII_TEXTS = [
    "Meet me at noon. We met at example.org, at one or two, on the dot of five.",
    "One plus two is three. Version 1.2.3 is out, 999.1.1.1 is not. Привет, мир.",
    "4111 1111 1111 1112 fails its check digit, and +1 555 is too short.",
]


def is_luhn_valid(digits):
    return (
        sum(int(c) for n, d in enumerate(digits[::-1]) for c in str(int(d) << n % 2))
        % 10
        == 0
    )


def plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub(r"\D", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card" and 12 <= len(digits) <= 19 and is_luhn_valid(digits)
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def collect_pii_spans(spark, texts):
    return [
        row.spans
        for row in find_personal_data(
            make_documents_df(spark, enumerate(texts))
        ).collect()
    ]


def test_plain_spans_match_reference_regexes(spark):
    rng = random.Random(6)
    fragments = [
        *"@@...-+_ (é\U0001f6f0\n0",
        "a",
        "1",
        "25",
        "256",
        "007",
        "4111",
        " dot ",
        "1.2",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(2_000)]
    texts += ["".join(rng.choices(" +0123456789-", k=40)) for _ in range(1_000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "300.1.2.3.4",
        *(text for _, text in OBFUSCATED_PII_CASES),
    ]
    actual = [
        [span[:3] for span in spans if not span.disguised]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(PII_KINDS)


def test_obfuscated_span_offsets_map_to_original_text(spark):
    texts = [
        f"\U0001f6f0 ﬂy\u200b [dot] here: {text}; bye"
        for _, text in OBFUSCATED_PII_CASES
    ]
    actual = [
        [(span.kind, text[span.start : span.end]) for span in spans if span.disguised]
        for text, spans in zip(texts, collect_pii_spans(spark, texts))
    ]
    assert actual == [[case] for case in OBFUSCATED_PII_CASES]


def test_ordinary_prose_has_no_false_positives(spark):
    assert collect_pii_spans(spark, ["+1 202 555 0142 one day"]) == [
        [("phone", 0, 15, False)]
    ]
    assert collect_pii_spans(spark, NON_PII_TEXTS) == [[]] * len(NON_PII_TEXTS)


@pytest.mark.parametrize("filler", ["a", "1", "1 ", "+1", "a@", "one ", " at "])
def test_detects_pii_after_long_repetitive_prefix(spark, filler):
    text = f"{filler * 200_000}; ann@example.org"
    assert collect_pii_spans(spark, [text])[0][-1] == (
        "email",
        len(text) - 15,
        len(text),
        False,
    )


def test_redaction_replaces_spans_and_preserves_edge_case_rows(spark):
    pii_row = (
        1,
        "Mail ann [at] example.org, call +1 192.168.100.200 or pay 4111-1111-1111-1111.",
    )
    docs_df = make_documents_df(spark, [pii_row, *make_edge_case_documents()])
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (1, "Mail [EMAIL], call [PHONE] or pay [CARD]."),
        *make_edge_case_documents(),
    ]
    assert Counter(redacted_df.select("doc_id", "text").collect()) == Counter(expected)
    assert find_personal_data(redacted_df).filter("size(spans) != 0").isEmpty()
    assert redact_personal_data(docs_df.limit(0)).isEmpty()


def test_query_returns_spans_hashes_and_counts_for_recorded_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for row in docs_df.join(
        queries.personal_data_spans(spark, data_dir), "doc_id", "left"
    ).collect():
        spans = plain_spans(row.text)
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PII_KINDS
        )
