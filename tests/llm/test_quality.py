"""Test the quality ledger against Python and SQL reference implementations and labelled data."""

import random
from collections import Counter

import duckdb
import pytest

from orbitlake.llm import quality, queries, sql
from orbitlake.llm.quality import Policy, Rule
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)

CLEAN_TEXT = generate_text(80, 1)
# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(49, 2),
    "repeated_phrases": f"{generate_text(30, 3)} {generate_text(30, 3)}",
    "symbols": generate_text(80, 4).replace(" ", "# ", 9),
    "shouting": generate_text(80, 5).upper(),
    "few_letters": f"{generate_text(55, 6)} {' '.join(map(str, range(100, 125)))}",
    "odd_word_length": generate_text(240, 7).replace(" ", "", 180),
}


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é#", " ", " ", "\n", "\n", "\t", "\r", "<|"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + make_edge_case_documents()
    ledger_df = quality.build_quality_ledger(make_documents_df(spark, rows))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = Counter(map(tuple, ledger_df.select(*columns).collect()))
    assert actual == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


def test_each_low_quality_text_fails_only_the_expected_rule(spark):
    ledger_df = quality.build_quality_ledger(
        make_documents_df(spark, enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()]))
    )
    verdicts = quality.apply_policy(ledger_df).orderBy("doc_id").collect()
    assert [row.rejected_by for row in verdicts] == ["", *LOW_QUALITY_TEXTS]
    assert [row.failures for row in verdicts] == [0, 1, 2, 4, 8, 16, 32]
    assert [row.kept for row in verdicts] == [True] + [False] * len(LOW_QUALITY_TEXTS)


def test_values_at_threshold_pass(spark):
    half_repeated = (
        f"{generate_text(15, 1)} {generate_text(30, 2)} {generate_text(15, 1)}"
    )
    over_half_repeated = (
        f"{generate_text(15, 1)} {generate_text(29, 2)} {generate_text(15, 1)}"
    )
    rows = enumerate(
        [
            generate_text(50, 3),
            half_repeated,
            generate_text(80, 4).replace(" ", "# ", 8),
            over_half_repeated,
        ]
    )
    passing_rows = quality.filter_by_policy(make_documents_df(spark, rows)).collect()
    assert sorted(row.doc_id for row in passing_rows) == [0, 1, 2]


def test_policies_and_ablations_need_only_the_stored_ledger(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        LOW_QUALITY_TEXTS["symbols"],
        LOW_QUALITY_TEXTS["symbols"].upper(),
        LOW_QUALITY_TEXTS["too_short"],
    ]
    quality.build_quality_ledger(
        make_documents_df(spark, enumerate(texts))
    ).write.parquet(f"{tmp_path}/ledger")
    ledger_df = spark.read.parquet(f"{tmp_path}/ledger")
    assert (
        quality.apply_policy(ledger_df, quality.BASE_POLICY).filter("kept").count() == 3
    )
    report = {
        (row[0], row[1]): row[2:] for row in quality.rule_ablations(ledger_df).collect()
    }
    assert report[1, "too_short"] == (3, 1, 1, 49)
    assert report[2, "symbols"] == (1, 2, 1, 80)
    assert report[2, "shouting"] == (1, 1, 0, 0)


def test_custom_rules_are_applied_and_require_unique_bits(spark):
    max_words_rule = Rule(62, "wordy", "n_words > 60")
    documents_df = make_documents_df(spark, [(1, CLEAN_TEXT)])
    assert (
        quality.build_quality_ledger(documents_df, [max_words_rule]).first().failures
        == 2**62
    )
    assert quality.filter_by_policy(
        documents_df, Policy(9, (max_words_rule,))
    ).isEmpty()
    with pytest.raises(ValueError, match="share a bit"):
        quality.build_quality_ledger(
            documents_df, [max_words_rule, Rule(62, "other", "true")]
        )


def test_filter_handles_edge_cases_preserves_schema_and_evaluates_udf_once(spark):
    documents_df = make_documents_df(spark, make_edge_case_documents())
    filtered_df = quality.filter_by_policy(documents_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    id_counts = Counter(row.doc_id for row in filtered_df.collect())
    assert id_counts == {-(2**63): 1, 905: 1, 906: 2, 907: 2, None: 1}


def test_empty_input_produces_empty_ledger(spark):
    ledger_df = quality.build_quality_ledger(make_documents_df(spark, []))
    assert ledger_df.isEmpty() and quality.rule_ablations(ledger_df).isEmpty()


def test_queries_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    for query, statement in (
        (queries.quality_rules, sql.QUALITY_VERDICTS),
        (queries.quality_rule_ablations, sql.RULE_ABLATIONS),
    ):
        actual = query(spark, str(data_dir))
        expected = connection.sql(statement)
        assert actual.columns == expected.columns
        assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())


def test_verdicts_agree_with_labels(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    verdicts_df = queries.quality_rules(spark, f"{data_root}/sf0.1").join(
        labels_df, "doc_id"
    )
    rows = verdicts_df.filter("n_words >= 50").select("kept", "quality").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) / len(rows) > 0.98
