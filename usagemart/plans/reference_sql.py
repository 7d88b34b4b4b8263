"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of that name returns, over
the source tables registered as views under their own names. Tests run both
and compare the results.
"""

from __future__ import annotations

from importlib import resources


_FOLDER = resources.files("usagemart.plans").joinpath("sql")


def _compose(body: str) -> str:
    """Prefix a job's query with the shared definitions of ``_base.sql``."""
    base = _FOLDER.joinpath("_base.sql").read_text()
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH RECURSIVE {base.strip()},\n{body[5:]}"
    return f"WITH RECURSIVE {base.strip()}\n{body}"


def reference_sql(name: str) -> str:
    return _compose(_FOLDER.joinpath(f"{name}.sql").read_text())


def all_reference_sql() -> dict[str, str]:
    return {p.name[:-4]: _compose(p.read_text()) for p in _FOLDER.iterdir()
            if p.name.endswith(".sql") and not p.name.startswith("_")}
