"""Apply minimum-cost role repair to chat logs and render them as training text.

Long conversations are split into *parts*, so no task has to hold one in full. Each part is reduced
to a small transfer matrix of costs between every pair of automaton states. These matrices determine
the optimal state at each part boundary, and the parts are then repaired and rendered in parallel.
The total cost is the minimum for the whole conversation.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    flatten,
    floor,
    get,
    inline,
    lit,
    lower,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from orbitlake.llm.role_repair import (
    ROLES,
    START_STATE,
    RepairCosts,
    RoleRepair,
    closing_turns,
)
from orbitlake.llm.texts import sanitize_text
from orbitlake.sources.scratch import materialise

# Common aliases for the three canonical roles in chat logs.
ROLE_ALIASES = {
    "system": ("developer",),
    "user": ("human", "prompter"),
    "assistant": ("ai", "bot", "gpt", "model"),
}
_EDIT_SCRIPT_SCHEMA = (
    "edits array<struct<inserted: array<string>, role: string, merged: boolean>>, "
    "closing array<string>, cost long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator for merged turns. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_content: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def opening(self, role: Column) -> Column:
        """Render the message header for `role`."""
        return concat(lit(self.before_role), role, lit(self.after_role))

    def empty_messages(self, roles: Column) -> Column:
        """Render one empty message for each role."""
        footer = lit(self.after_content)
        return array_join(
            transform(roles, lambda role: concat(self.opening(role), footer)), ""
        )

    def escaped(self, content: Column) -> Column:
        """Escape reserved markers by inserting a space, so that content cannot inject a turn."""
        for marker in self.reserved:
            content = replace(content, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return content


def format_conversations(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Repair and render conversations from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, the rendered `text`, `n_turns`, `n_merged`, `n_relabelled`,
    `n_inserted`, `repair_cost`, and the `roles` of the messages that start in the part. Each
    conversation produces one row, unless it exceeds `turns_per_part` turns. In that case its parts
    are numbered from 0, and concatenating their texts in order gives the full conversation.

    Null text is treated as empty, and long texts are not truncated. A null or unknown role is
    replaced by the lowest-cost role. Null turn numbers sort last. Distinct turns with the same
    number are all kept and ordered by hash, while identical rows are deduplicated. Turns with a
    null `conv_id` are dropped. Other columns are ignored. Empty input returns no rows.
    """
    repair = RoleRepair(costs)
    parts = _split_into_parts(turns, turns_per_part)
    defaults = {"part": lit(0), "entry": lit(START_STATE), "last": lit(True)}
    unsplit = parts.filter("size(place) = 0").withColumns(defaults)
    split = parts.filter("size(place) > 0")
    edit_script = _make_edit_script_udf(repair, costs)(
        "turns.role", "entry", "final", "last"
    )
    return (
        split.join(_resolve_part_boundaries(split, repair), ["conv_id", "place"])
        .unionByName(unsplit, allowMissingColumns=True)
        .select("conv_id", "part", "last", "turns", inline(array(edit_script)))
        .select(
            "conv_id", "part", _render_text(template).alias("text"), *_repair_metrics()
        )
    )


def _split_into_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Group turns into sorted parts. `place` is the part's sort key, or empty if unsplit."""
    role_label = lower(trim(col("role").cast("string")))
    role = coalesce(
        *(when(role_label.isin(name, *ROLE_ALIASES[name]), name) for name in ROLES)
    )
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    turns = (
        turns.filter(col("conv_id").isNotNull())
        .select(
            "conv_id",
            turn_number.alias("turn"),
            role.alias("role"),
            sanitize_text().alias("text"),
        )
        .withColumns(
            {"tie": xxhash64("role", "text"), "place": array().cast("array<long>")}
        )
    )
    range_keys = [expr(f"turn div {part_size}")]
    hash_keys = [col("turn"), floor(col("tie") / 2.0**64 * col("count") / part_size)]
    for split_keys in (range_keys, hash_keys):
        turn_counts = turns.groupBy("conv_id", "place").count()
        oversized_parts = materialise(turn_counts.filter(col("count") > part_size))
        if oversized_parts.isEmpty():
            break
        key_suffix = when(col("count").isNull(), array()).otherwise(array(*split_keys))
        turns = turns.join(oversized_parts, ["conv_id", "place"], "left")
        turns = turns.withColumn("place", concat("place", key_suffix)).drop("count")
    sorted_turns = sort_array(collect_set(struct("turn", "tie", "role", "text")))
    return turns.groupBy("conv_id", "place").agg(sorted_turns.alias("turns"))


def _resolve_part_boundaries(parts: DataFrame, repair: RoleRepair) -> DataFrame:
    """Compute each part's index and its entry and final states in the minimum-cost repair."""

    @arrow_udf("array<double>")
    def transfer_udf(roles: pa.Array) -> pa.Array:
        return pa.array(map(repair.transfer, roles.to_pylist()), pa.list_(pa.float64()))

    @arrow_udf("array<string>")
    def route_udf(transfer_matrices: pa.Array) -> pa.Array:
        return pa.array(
            map(repair.route, transfer_matrices.to_pylist()), pa.list_(pa.string())
        )

    summary = struct("place", transfer_udf("turns.role").alias("transfer"))
    return (
        parts.select("conv_id", summary.alias("summary"))
        .groupBy("conv_id")
        .agg(sort_array(collect_list("summary")).alias("parts"))
        .withColumn("states", route_udf("parts.transfer"))
        .select("conv_id", inline(transform("parts", _part_boundary)))
    )


def _part_boundary(part: Column, number: Column) -> Column:
    return struct(
        part["place"].alias("place"),
        number.alias("part"),
        get("states", number).alias("entry"),
        get("states", number + 1).alias("final"),
        (number + 1 == size("parts")).alias("last"),
    )


def _make_edit_script_udf(
    repair: RoleRepair, costs: RepairCosts
) -> Callable[..., Column]:
    roles_type = pa.list_(pa.string())
    edit_type = pa.struct(
        {"inserted": roles_type, "role": pa.string(), "merged": pa.bool_()}
    )
    script_type = pa.struct(
        {"edits": pa.list_(edit_type), "closing": roles_type, "cost": pa.int64()}
    )

    def build_edit_script(
        roles: list[str | None], entry: str, final: str | None, is_last: bool
    ) -> tuple:
        final = final or repair.route([repair.transfer(roles)])[-1]
        edits = repair.edits(roles, entry, final)
        closing_roles = closing_turns(final) if is_last else ()
        cost = sum(edit.cost for edit in edits) + costs.insert * len(closing_roles)
        return (
            [(edit.inserted, edit.role, edit.merged) for edit in edits],
            closing_roles,
            cost,
        )

    @arrow_udf(_EDIT_SCRIPT_SCHEMA)
    def edit_script_udf(
        roles: pa.Array, entry: pa.Array, final: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (roles, entry, final, is_last))
        return pa.array(map(build_edit_script, *columns), script_type)

    return edit_script_udf


def _render_text(template: ChatTemplate) -> Column:
    """Render the text of a part.

    A message is closed only when the next one starts, so merged turns can span part boundaries.
    """
    footer = lit(template.after_content)

    def render_turn(edit: Column, number: Column) -> Column:
        is_first_turn = (col("part") == 0) & (number == 0)
        message_start = concat(
            when(is_first_turn, "").otherwise(footer),
            template.empty_messages(edit["inserted"]),
            template.opening(edit["role"]),
        )
        prefix = when(edit["merged"], template.between_merged).otherwise(message_start)
        return concat(prefix, template.escaped(get("turns", number)["text"]))

    suffix = when(col("last"), concat(footer, template.empty_messages(col("closing"))))
    return concat_ws("", transform("edits", render_turn), suffix)


def _repair_metrics() -> list[Column]:
    def get_new_message_roles(edit: Column) -> Column:
        turn_role = when(edit["merged"], array()).otherwise(array(edit["role"]))
        return concat(edit["inserted"], turn_role)

    def count_true(flags: Column) -> Column:
        return size(F.filter(flags, lambda flag: flag)).cast("long")

    is_relabelled = zip_with(
        "turns.role", "edits.role", lambda old, new: ~old.eqNullSafe(new)
    )
    inserted_roles = concat(flatten("edits.inserted"), "closing")
    return [
        size("turns").cast("long").alias("n_turns"),
        count_true(col("edits.merged")).alias("n_merged"),
        count_true(is_relabelled).alias("n_relabelled"),
        size(inserted_roles).cast("long").alias("n_inserted"),
        col("cost").alias("repair_cost"),
        concat(flatten(transform("edits", get_new_message_roles)), "closing").alias(
            "roles"
        ),
    ]
