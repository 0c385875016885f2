"""Reference SQL for the queries, in DuckDB's dialect, used to check them.

Each query with an exact answer has ``sql/<query name>.sql``: one SELECT over
views named after the raw tables (``app_logs``, ``change_entries``,
``provinces``).  Shared definitions (usable logs, parsed orders, ...) live in
``sql/*_prelude.sql`` and are put in front of every statement.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDES = ("logs_prelude.sql", "changes_prelude.sql")


@lru_cache(maxsize=None)
def _prelude() -> str:
    parts = []
    for name in PRELUDES:
        path = SQL_DIR / name
        if not path.exists():
            continue
        lines = [ln for ln in path.read_text().splitlines() if not ln.lstrip().startswith("--")]
        text = "\n".join(lines).strip()
        if text.upper().startswith("WITH"):
            text = text[4:].strip()
        parts.append(text)
    return "WITH\n" + ",\n".join(parts)


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.endswith("_prelude"))


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"{_prelude()},\nquery_result AS (\n{body}\n)\nSELECT * FROM query_result"


def register_tables(con, folder: str, names=("app_logs", "change_entries", "provinces")) -> None:
    """Create DuckDB views over the Parquet tables of ``folder`` and pin UTC."""
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
