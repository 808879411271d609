"""Reference SQL definitions of job results.

Most jobs have an unoptimized DuckDB query in their package's `sql` directory that defines the expected output,
with the input tables registered as views. The tests compare each job's output against its definition.
A placeholder line such as `{{facts}}` expands to the common table expressions in `facts.cte.sql`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(job_name: str) -> str:
    """Return the job's reference SQL with all placeholders expanded."""
    return _expand_sql_file(f"{job_name}.sql")


def list_defined_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL definition."""
    return sorted(
        path.stem
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
        if not path.stem.endswith(".cte")
    )


def _expand_sql_file(file_name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{file_name}"):
        sql = path.read_text(encoding="utf-8").strip()
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: _expand_sql_file(f"{match[1]}.cte.sql"), sql
        )
    raise FileNotFoundError(f"No package holds sql/{file_name}")
