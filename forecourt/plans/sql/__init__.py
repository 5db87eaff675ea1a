"""Reference DuckDB SQL for the plans whose results can be specified exactly.

The tests compare the plans against these queries, which favour clarity over scalability and share no
code with the plans. Each table must be registered as a view of the same name.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_CTES_NAME = "terms"


def _read_sql_file(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` in a complete statement that includes the CTEs from ``terms.sql``."""
    return f"WITH\n{_read_sql_file(_SHARED_CTES_NAME)}\nSELECT * FROM (\n{query}\n)"


def get_plan_sql(plan_name: str) -> str:
    """Return the reference SQL for the given plan."""
    return with_shared_ctes(_read_sql_file(plan_name))


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have reference SQL."""
    names = [entry.name for entry in files(__name__).iterdir()]
    return sorted(
        {name.removesuffix(".sql") for name in names if name.endswith(".sql")}
        - {_SHARED_CTES_NAME}
    )
