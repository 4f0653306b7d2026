"""DuckDB statements stating what some jobs return, one ``<job>.sql`` file per job.

Each statement reads the input tables as views named after them.  Tests run
the statement and the Spark job on the same folder and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
