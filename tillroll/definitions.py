"""Reference SQL definitions of job results.

Each job whose result can be specified exactly has a ``<job name>.sql`` file next to its code. The queries target
DuckDB and favor readability over scalability. The tests compare each job's output with its reference query.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_VIEWS_PATH = _PACKAGE_DIR / "sources" / "shared_views.sql"


def find_job_sql_files() -> dict[str, Path]:
    """Return the paths of the SQL definition files, keyed by job name."""
    return {
        path.stem: path
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path != _SHARED_VIEWS_PATH
    }


def load_sql_definition(job_name: str) -> str:
    """Load the job's reference query as a single SQL statement over the input tables."""
    return with_shared_views(find_job_sql_files()[job_name].read_text("utf-8"))


def with_shared_views(query: str) -> str:
    """Prepend the views in ``shared_views.sql`` so the query runs directly against the input tables."""
    return f"{_SHARED_VIEWS_PATH.read_text('utf-8')}\nSELECT * FROM (\n{query}\n)"
