"""Expected job results, defined independently as DuckDB SQL over the data folder's tables.

The tests compare the result of `sql/NAME.sql` with the output of the job of the same name. A query
may use a `{{PART}}` placeholder to include the shared subquery in `sql/shared/PART.sql`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_expected_sql() -> dict[str, str]:
    """Return the rendered reference query of every job that has one, keyed by job name."""
    return {
        path.stem: _render_sql_template(path) for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def _render_sql_template(path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        subquery_path = _SQL_DIR / "shared" / f"{match[1]}.sql"
        return f"({_render_sql_template(subquery_path)})"

    return re.sub(r"\{\{(\w+)}}", render_subquery, path.read_text(encoding="utf-8"))
