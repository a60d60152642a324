"""Reference implementations of the plans in DuckDB SQL, used to verify results independently.

Each file is named after its plan and reads the data folder's tables as views of the same names.
The relations in `shared` are prepended as CTEs to the statements that reference them.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)

# In dependency order: each relation may reference those listed before it.
_SHARED_RELATIONS = (
    "parsed_frames",
    "accepted_frames",
    "frame_packets",
    "stored_messages",
    "flat_telemetry",
    "merged_messages",
    "state_pairs",
    "stored_packets",
    "decoded_packets",
)


def names() -> list[str]:
    """Return the sorted names of the plans that have a SQL statement."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_FOLDER.iterdir()
        if f.name.endswith(".sql")
    )


def build_statement(plan_name: str) -> str:
    """Build a plan's SQL statement, including the shared CTEs it depends on."""
    query = _SQL_FOLDER.joinpath(f"{plan_name}.sql").read_text(encoding="utf-8")
    ctes: list[str] = []
    for cte_name in reversed(_SHARED_RELATIONS):
        if re.search(rf"\b{cte_name}\b", " ".join([query, *ctes])):
            cte_sql = _SQL_FOLDER.joinpath("shared", f"{cte_name}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{cte_name} AS MATERIALIZED (\n{cte_sql})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
