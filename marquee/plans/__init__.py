"""End-to-end jobs, and reference SQL that restates what each query returns.

The SQL files in ``sql/`` are written for DuckDB over the input tables registered as views
under their own names. ``royalty_stages.sql`` and ``market_stages.sql`` declare the stages
of the two workloads as common table expressions; each other file selects one query's
result from them (a first line ``-- stages: market_stages`` picks the market stages).
Tests run them side by side with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_STAGES = ("royalty_stages", "market_stages")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")


def sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(
        p.name[: -len(".sql")]
        for p in folder.iterdir()
        if p.name.endswith(".sql") and p.name[: -len(".sql")] not in _STAGES
    )


def reference_sql(name: str) -> str:
    """Self-contained DuckDB SQL for query ``name``."""
    body = _read(name)
    stage_file = _STAGES[0]
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- stages:"):
        stage_file = first.split(":", 1)[1].strip()
    stages = "\n".join(
        line for line in _read(stage_file).splitlines() if not line.lstrip().startswith("--")
    )
    return f"WITH {stages}\n{body}"
