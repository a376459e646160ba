"""Reference SQL of the jobs, for checking them against an independent engine.

``star_load.sql`` restates the whole load over the raw feeds (cleaning, reject
rules, failed lots, latest accepted row per key) as SQL common table
expressions that end in the five stored tables; every other file is one
report's final SELECT over those tables.  :func:`reference_sql` joins the two
into one statement per job.  The SQL is written for DuckDB.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
STAR_LOAD = "star_load"


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Job name to a complete SQL statement over the raw feeds."""
    prefix = _read(STAR_LOAD)
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.stem == STAR_LOAD:
            continue
        body = path.read_text()
        out[path.stem] = body if body.lstrip().upper().startswith("WITH") else f"{prefix}\n{body}"
    return out
