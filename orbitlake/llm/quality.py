"""Document quality rules, with results stored in a ledger of failure bitmasks.

Scanning the text is the expensive step, so it runs once: `build_quality_ledger` computes each
document's metrics and sets one bit per failed rule. A policy is a versioned set of rules, applied
as a bitmask. Filtering, policy comparisons and ablations then need only bitwise operations on the
stored ledger.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from orbitlake.llm import arrays
from orbitlake.llm.texts import Words, make_text_udf, sanitize_text

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letterless_words",
    "n_shouted_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "dup_line_words",
)


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics. Its bit is persisted in ledgers and must never be reused."""

    bit: int
    name: str
    fails_if: str

    def __post_init__(self) -> None:
        if not 0 <= self.bit < 63:
            raise ValueError(f"the bit of rule {self.name} must be between 0 and 62")

    @property
    def mask(self) -> int:
        """The bitmask with only this rule's bit set."""
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules enforced by the quality filter."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        """The combined bitmask of the enforced rules."""
        return sum({rule.mask for rule in self.rules})

    def accepts(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes all enforced rules."""
        return failures.bitwiseAND(self.mask) == 0


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "shouting", "100 * n_shouted_words > 50 * n_words"),
    Rule(4, "few_letters", "100 * n_letterless_words > 30 * n_words"),
    Rule(5, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(6, "words_in_repeated_lines", "100 * dup_line_words > 30 * n_words"),
    Rule(7, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(8, "short_lines", "n_words < 5 * n_lines"),
)
BASE_POLICY = Policy(1, RULES[:2])
PRODUCTION_POLICY = Policy(2, RULES[:7])
STRICT_POLICY = Policy(3, RULES)
POLICIES = (BASE_POLICY, PRODUCTION_POLICY, STRICT_POLICY)


def build_quality_ledger(
    documents: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return each row's `doc_id`, `METRIC_COLUMNS` and a `failures` bitmask of the failed rules.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Symbols are
    `#*$%&|<>`. `n_shouted_words` counts words with two consecutive uppercase letters and no
    lowercase letters. `n_repeat_words` counts words in a trigram that occurs at least twice in the
    text. Blank lines are ignored, and a line is a duplicate if it equals an earlier one.

    Null text is treated as empty: its metrics are 0 and it fails `too_short`. Long texts are not
    truncated. Rows are evaluated independently, so null and duplicate ids are preserved. Other
    columns are ignored, and empty input returns an empty ledger.
    """
    metrics_df = documents.select("doc_id", _quality_metrics().alias("measured"))
    return metrics_df.select("doc_id", "measured.*").withColumn(
        "failures", _failure_bitmask(rules)
    )


def apply_policy(ledger: DataFrame, policy: Policy = PRODUCTION_POLICY) -> DataFrame:
    """Add the `kept` flag, the `policy_version`, and the failed rule names as `rejected_by`."""
    failures = col("failures")
    failed_rules = (
        when(failures.bitwiseAND(rule.mask) != 0, rule.name) for rule in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": policy.accepts(failures),
            "policy_version": lit(policy.version),
            "rejected_by": concat_ws(",", *failed_rules),
        }
    )


def rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Count, per policy and rule, the documents kept, failing, and recovered by disabling the rule.

    The ledger is pre-aggregated to one row per failure bitmask. An empty ledger returns no rows.
    """
    bitmask_counts_df = ledger.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            lit(rule.mask).cast("long").alias("bit"),
            col("failures").bitwiseAND(policy.mask).alias("broken"),
        )
        for policy in policies
        for rule in policy.rules
    ]

    def sum_if(column: str, condition: str) -> Column:
        return F.sum(when(expr(condition), col(column)).otherwise(0))

    return (
        bitmask_counts_df.select("documents", "words", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("documents", "broken = 0").alias("kept_documents"),
            sum_if("documents", "broken & bit != 0").alias("failing_documents"),
            sum_if("documents", "broken = bit").alias("regained_documents"),
            sum_if("words", "broken = bit").alias("regained_words"),
        )
    )


def filter_by_policy(
    documents: DataFrame, policy: Policy = PRODUCTION_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns. No shuffle is needed."""
    return (
        documents.select(
            struct("*").alias("document"), inline(array(_quality_metrics()))
        )
        .filter(policy.accepts(_failure_bitmask(policy.rules)))
        .select("document.*")
    )


def _failure_bitmask(rules: Sequence[Rule]) -> Column:
    if len({rule.bit for rule in rules}) < len(rules):
        raise ValueError("two rules share a bit")
    bits = (when(expr(rule.fails_if), rule.mask).otherwise(0) for rule in rules)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits, lit(0).cast("long"))


def _quality_metrics() -> Column:
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    return make_text_udf(_measure, schema)(sanitize_text())


def _measure(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    vocabulary = words.vocabulary

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        word_values = vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        return arrays.row_sums(word_values, words.offsets)

    is_all_caps = pc.match_substring_regex(vocabulary, r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$")
    return arrays.to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=sum_per_text(pc.utf8_length(vocabulary)),
        n_symbols=sum_per_text(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        n_letterless_words=sum_per_text(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        n_shouted_words=sum_per_text(is_all_caps),
        n_repeat_words=_count_repeated_words(words),
        **_line_counts(texts),
    )


def _count_repeated_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text, using collision-free n-gram ids."""
    starts, ngram_ids = arrays.window_starts(words.offsets, ngram_size)
    for offset in range(ngram_size):
        ngram_ids = arrays.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
    duplicate_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return arrays.row_sums(
        arrays.window_coverage_mask(duplicate_starts, ngram_size, len(words.codes)),
        words.offsets,
    )


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    words_per_line = np.diff(Words.of(lines.vocabulary).offsets)[lines.codes]
    doc_line_keys = (
        arrays.row_indices(np.diff(lines.offsets)) * len(lines.vocabulary) + lines.codes
    )
    is_duplicate = words_per_line > 0
    is_duplicate[arrays.first_occurrence_indices(arrays.factorize(doc_line_keys))] = (
        False
    )
    return {
        "n_lines": arrays.row_sums(words_per_line > 0, lines.offsets),
        "n_dup_lines": arrays.row_sums(is_duplicate, lines.offsets),
        "dup_line_words": arrays.row_sums(words_per_line * is_duplicate, lines.offsets),
    }
