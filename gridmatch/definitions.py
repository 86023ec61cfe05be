"""Reference implementations of the jobs in DuckDB SQL, used to test the Spark code.

Each definition is a ``<job>.sql`` file next to the job's code. It references the input tables by
name and can use the common table expressions (CTEs) in ``shared_definitions.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTE_PATTERN = re.compile(r"^((\w+) AS \(\n.*?^\))", re.MULTILINE | re.DOTALL)


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query depends on, directly or transitively."""
    shared_sql = (_PACKAGE_DIR / "shared_definitions.sql").read_text()
    required_ctes = [f"result AS (\n{query})"]
    for cte_sql, cte_name in reversed(_SHARED_CTE_PATTERN.findall(shared_sql)):
        if re.search(rf"\b{cte_name}\b", " ".join(required_ctes)):
            required_ctes.insert(0, cte_sql)
    return "WITH " + ",\n".join(required_ctes) + "\nSELECT * FROM result"


def load_sql_definitions(directory: Path = _PACKAGE_DIR / "plans") -> dict[str, str]:
    """Load each definition under a directory as a self-contained query, keyed by job name."""
    return {
        path.stem: prepend_shared_ctes(path.read_text())
        for path in sorted(directory.rglob("*.sql"))
    }
