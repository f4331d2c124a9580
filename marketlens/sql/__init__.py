"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes one query's result over the raw tables,
registered as views under their table names.  The cleaned feeds the reports
use (``cleaned_*.sql``) and the decoded stream records
(``checked_stream_records.sql``) are spelled out once and put in front of
each query as common table expressions.  Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
CLEANED = ["cleaned_transactions", "cleaned_shipments", "cleaned_sellers", "checked_stream_records"]
CTE_NAMES = {
    "cleaned_transactions": "tx",
    "cleaned_shipments": "sh",
    "cleaned_sellers": "sellers",
    "checked_stream_records": "stream",
}


def read_sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def with_cleaned(body: str) -> str:
    """``body`` preceded by the CTEs ``tx``, ``sh``, ``sellers`` and ``stream``."""
    ctes = ",\n".join(f"{CTE_NAMES[n]} AS (\n{read_sql(n).strip()}\n)" for n in CLEANED)
    lines = [ln for ln in body.strip().splitlines() if not ln.lstrip().startswith("--")]
    text = "\n".join(lines).strip()
    if text.upper().startswith("WITH "):
        return f"WITH {ctes},\n{text[5:]}"
    return f"WITH {ctes}\n{text}"


def oracle_queries() -> dict[str, str]:
    """Query name to its full reference SQL."""
    out = {}
    for path in sorted(HERE.glob("*.sql")):
        name = path.stem
        if name in CLEANED:
            continue
        out[name] = with_cleaned(path.read_text())
    return out
