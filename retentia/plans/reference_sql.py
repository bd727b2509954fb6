"""Independent SQL statements of what the reports return, for testing.

Each ``sql/<query>.sql`` file states one report in plain SQL (DuckDB
dialect) over the raw tables registered as views under their own names.
Report statements read a relation ``clean_accounts``; :func:`reference_sql`
prefixes the statement of ``sql/clean_accounts.sql`` as a common table
expression so every statement is complete on its own.
"""

from __future__ import annotations

from importlib import resources

_CLEAN = "clean_accounts"


def _read(name: str) -> str:
    return resources.files("retentia.plans").joinpath("sql", f"{name}.sql").read_text()


def _body(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    folder = resources.files("retentia.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The complete reference statement of one query."""
    body = _body(_read(name))
    if name == _CLEAN:
        return body
    clean = _body(_read(_CLEAN))
    needs_clean = _CLEAN in body
    if not needs_clean:
        return body
    if body[:4].upper() == "WITH":
        return f"WITH {_CLEAN} AS (\n{clean}\n),\n{body[4:].lstrip()}"
    return f"WITH {_CLEAN} AS (\n{clean}\n)\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in available()}
