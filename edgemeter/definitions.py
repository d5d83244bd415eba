"""Reference SQL for job results, in DuckDB's dialect.

Most jobs have an adjacent ``.sql`` file of the same name that defines the expected output and is
not optimized for scale. Tests compare each job with its SQL, and analysts can use the SQL to audit
results on a small extract.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_CTE_FILES = (
    "sources/access_log.sql",
    "sources/bandwidth_feed.sql",
    "sources/traffic_store.sql",
    "operators/ledger.sql",
)


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` references, such as ``metered``."""
    tables = set(re.findall(r"\b(?:FROM|JOIN) (\w+)", query))
    cte_blocks = [(_PACKAGE_DIR / name).read_text().rstrip() for name in _CTE_FILES]
    required = [
        sql for sql in cte_blocks if tables & set(re.findall(r"(?m)^(\w+) AS \(", sql))
    ]
    return (
        "WITH\n" + ",\n".join(required) + f"\nSELECT * FROM (\n{query})"
        if required
        else query
    )


def get_job_sql(job_name: str) -> str | None:
    """Return a job's complete reference SQL, or ``None`` if it has no SQL definition."""
    path = next(_PACKAGE_DIR.rglob(f"{job_name}.sql"), None)
    return with_shared_ctes(path.read_text()) if path else None
