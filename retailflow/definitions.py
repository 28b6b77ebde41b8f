"""Reference SQL (DuckDB dialect) that defines the expected output of the reports and jobs.

The queries live in `sql` directories next to the code they describe and refer to tables by name.
They favour clarity over scalability, and the tests compare the Spark results against them.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files
from string import Template

_SQL_PACKAGES = ("retailflow.plans", "retailflow.streaming")


@cache
def _load_sql_templates() -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in _SQL_PACKAGES
        for entry in (files(package) / "sql").iterdir()
    }


def list_sql_names() -> set[str]:
    """Return the names of all SQL templates, both job queries and shared fragments."""
    return set(_load_sql_templates())


def render_sql(name: str) -> str:
    """Render the named template, recursively replacing `${other}` with the template `other`."""
    template = Template(_load_sql_templates()[name])
    return template.substitute(
        {key: render_sql(key) for key in template.get_identifiers()}
    )
