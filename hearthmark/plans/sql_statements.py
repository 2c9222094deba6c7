"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify job output.

Each job's statement is stored next to its module, in a `.sql` file named after the job. A
`{{name}}` placeholder expands to another job's statement or to a shared SQL fragment.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parents[1].rglob("*.sql"))
}


def has_sql_statement(name: str) -> bool:
    return name in _SQL_FILES


def sql_statement(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{sql_statement(match[1])})", template
    )
