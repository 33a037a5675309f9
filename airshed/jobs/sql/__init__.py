"""DuckDB SQL stating what the flat-export jobs return, used to test them.

Each ``<job>.sql`` is a final query over the common definitions in
``flat_model.sql`` (cleaned rows, wide rows, dimensions joined by natural
keys, exact city means), run with the input tables registered as views. Jobs
whose output holds hash keys have no SQL here: their values are Spark's own.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_MODEL_MARK = "-- over: flat_model"


def oracle_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    if text.startswith(_MODEL_MARK):
        return (_HERE / "flat_model.sql").read_text() + "\n" + text
    return text


def oracle_queries() -> dict[str, str]:
    """Every job name with SQL, mapped to its complete DuckDB text."""
    names = sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "flat_model")
    return {n: oracle_sql(n) for n in names}
