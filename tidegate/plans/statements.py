"""Reference implementations of the queries in DuckDB SQL: one file per result, stored next to its query.

The statements favour clarity over scalability, so they serve as both a readable specification
and an independent check of the Spark plans. A `-- uses:` line declares a statement's dependencies.
"""

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from pathlib import Path

FOLDER = Path(__file__).parent


def load(*folders: Path) -> dict[str, str]:
    """Recursively load the SQL files under `folders`, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }


def standalone(name: str, statements: Mapping[str, str]) -> str:
    """Return the named statement with its transitive dependencies as CTEs, so it needs only the input tables."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        uses_match = re.search(r"^-- uses: (.+)$", statements[current], re.MULTILINE)
        dependencies[current] = uses_match[1].split(", ") if uses_match else []
        pending += dependencies[current]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
