"""DuckDB reference queries for the plans, written against views named after the tables.

The queries favor clarity over scalability; the tests compare plan output against their results.
``${name}`` references another query in this directory. Names with a leading underscore are
helper queries used only through such references.
"""

import re
from importlib import resources


def list_sql_plans() -> set[str]:
    """Return the names of the plans that have a reference query."""
    file_names = (entry.name for entry in resources.files(__name__).iterdir())
    return {
        name.removesuffix(".sql")
        for name in file_names
        if re.fullmatch(r"[a-z]\w*\.sql", name)
    }


def load_sql(name: str) -> str:
    """Load the query ``name``, recursively inlining referenced queries as subqueries."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
