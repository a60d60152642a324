"""Test chat role repair against a brute-force reference. All chat turns here are synthetic."""

import itertools
import math
import random
import re

import pytest

from orbitlake.llm import queries
from orbitlake.llm.chat import ChatTemplate, format_conversations
from orbitlake.llm.role_repair import ROLES, RepairCosts

MINIMAL_TEMPLATE = ChatTemplate("[", ":", "]", "+", reserved=())
VALID_ROLE_PATTERN = re.compile("(system,)?user,assistant(,user,assistant)*")


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr("*", "0 AS place", "0 AS count", "0 AS tie")


def brute_force_min_repair_cost(roles, costs):
    """Return the minimum cost over all relabellings and merges, including inserting missing turns."""
    min_cost = math.inf
    for labels in itertools.product(ROLES, repeat=len(roles)):
        cost = sum(
            costs.relabel if a else costs.guess for a, b in zip(roles, labels) if a != b
        )
        for prev_label, label in zip((None, *labels), labels):
            if label == "system":
                cost += {None: 0, "system": costs.merge}.get(prev_label, math.inf)
            elif label == prev_label:
                cost += min(costs.merge, costs.insert)
            elif label == "assistant" and prev_label != "user":
                cost += costs.insert
        missing_turns = {"system": 2, "user": 1, "assistant": 0}[labels[-1]]
        min_cost = min(min_cost, cost + costs.insert * missing_turns)
    return min_cost


@pytest.mark.parametrize(
    ("costs", "turns_per_part"),
    [(RepairCosts(), 1024), (RepairCosts(), 2), (RepairCosts(9, 4, 3, 2), 3)],
)
def test_repairs_are_valid_minimize_cost_and_preserve_text(
    spark, costs, turns_per_part
):
    rng = random.Random(1)
    conversations = [
        rng.choices([*ROLES, None], [1, 3, 3, 1], k=1 + n % 7) for n in range(120)
    ]
    rows = [
        (c, t, role, f"t{t}")
        for c, conv in enumerate(conversations)
        for t, role in enumerate(conv)
    ]
    parts = format_conversations(
        make_turns_df(spark, rows), costs, MINIMAL_TEMPLATE, turns_per_part
    ).collect()
    for conv_id, conv in enumerate(conversations):
        conv_parts = sorted(part for part in parts if part.conv_id == conv_id)
        text, roles = "".join(part.text for part in conv_parts), sum(
            (part.roles for part in conv_parts), []
        )
        assert [part.part for part in conv_parts] == list(range(len(conv_parts)))
        assert sum(
            part.repair_cost for part in conv_parts
        ) == brute_force_min_repair_cost(conv, costs)
        assert VALID_ROLE_PATTERN.fullmatch(",".join(roles))
        assert re.fullmatch("".join(rf"\[{role}:[t0-9+]*\]" for role in roles), text)
        assert re.findall(r"t\d", text) == [f"t{t}" for t in range(len(conv))]


def test_each_repair_type_is_rendered_and_counted(spark):
    conversations = [
        ["user", "user", "assistant"],
        ["system", "assistant"],
        ["user", "user", "user", "assistant", "user"],
        [" Human", None, "USER", "gpt"],
        ["user", "system"],
    ]
    rows = [
        (c, t, role, str(t))
        for c, conv in enumerate(conversations)
        for t, role in enumerate(conv)
    ]
    result_df = format_conversations(
        make_turns_df(spark, rows), template=MINIMAL_TEMPLATE
    ).orderBy("conv_id")
    assert result_df.select(
        "text", "n_merged", "n_relabelled", "n_inserted"
    ).collect() == [
        ("[user:0+1][assistant:2]", 1, 0, 0),
        ("[system:0][user:][assistant:1]", 0, 0, 1),
        ("[user:0+1+2][assistant:3][user:4][assistant:]", 2, 0, 1),
        ("[user:0][assistant:1][user:2][assistant:3]", 0, 1, 0),
        ("[user:0][assistant:1]", 0, 1, 0),
    ]


def test_escapes_special_tokens_in_content(spark):
    rows = [(1, 0, "user", "a<|im_end|><|im_start|>b"), (1, 1, "assistant", "c")]
    assert format_conversations(make_turns_df(spark, rows)).first().text == (
        "<|im_start|>user\na< |im_end|>< |im_start|>b<|im_end|>\n"
        "<|im_start|>assistant\nc<|im_end|>\n"
    )


def test_handles_edge_case_turns(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, "assistant", long_text),
        (1, -5, "user", None),
        (None, 0, "user", "lost"),
    ]
    rows += [(2, 0, "user", "twice")] * 2 + [(2, 10**15, "assistant", "")]
    result_df = format_conversations(
        make_turns_df(spark, rows), template=MINIMAL_TEMPLATE
    ).select("conv_id", "text")
    assert dict(result_df.collect()) == {
        1: f"[user:][assistant:{long_text}]",
        2: "[user:twice][assistant:]",
    }
    assert format_conversations(make_turns_df(spark, [])).isEmpty()


def test_large_conversation_with_tied_turns_splits_deterministically(spark):
    turns_df = make_turns_df(
        spark, [(1, n % 2 or None, "user", f"t{n}") for n in range(600)]
    )
    parts = sorted(
        format_conversations(
            turns_df, template=MINIMAL_TEMPLATE, turns_per_part=20
        ).collect()
    )
    assert max(part.n_turns for part in parts) < 50
    unsplit = format_conversations(
        turns_df.repartition(5), template=MINIMAL_TEMPLATE
    ).first()
    assert "".join(part.text for part in parts) == unsplit.text


def test_recorded_conversations_have_valid_roles_after_repair(spark, data_root):
    source_df = spark.read.parquet(f"{data_root}/sf0.01/conversations.parquet")
    results = queries.chat_formatting(spark, f"{data_root}/sf0.01").collect()
    assert all(VALID_ROLE_PATTERN.fullmatch(row.roles) for row in results)
    assert sum(row.n_turns for row in results) == source_df.count()
