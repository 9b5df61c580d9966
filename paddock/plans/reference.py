"""Reference SQL (DuckDB dialect) stating what queries return, read from the
``sql`` folder beside this module: ``state.sql`` states the stored state
after every delivery as common table expressions, and ``<query>.sql`` the
query over it. Tests run both sides over the same feed tables."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "state")


def reference_sql(name: str) -> str:
    state = (SQL_DIR / "state.sql").read_text()
    state = "\n".join(line for line in state.splitlines() if not line.startswith("--"))
    body = "\n".join(line for line in (SQL_DIR / f"{name}.sql").read_text().splitlines()
                     if not line.startswith("--")).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {state.strip()},\n{body[5:]}"
    return f"WITH {state.strip()}\n{body}"
