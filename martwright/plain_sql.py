"""Reference implementations of each job in plain DuckDB SQL, not optimized for scale.

The queries live in the `sql` folder of each job's package, and tests compare the jobs against them.
They read the source tables by name, and a `{{package/name}}` placeholder refers to another query.
"""

import re
from importlib import resources


def render_sql(name: str) -> str:
    """Load the query `package/name` and recursively inline its references as subqueries."""
    package, _, query_name = name.partition("/")
    sql_file = resources.files(f"{__package__}.{package}") / "sql" / f"{query_name}.sql"
    template = sql_file.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+/\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
