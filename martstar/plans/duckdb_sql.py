"""DuckDB statements that restate what each query returns.

Each ``<query>.sql`` file in this folder continues the WITH list of
``clean_tables.sql``, which rebuilds the raw, clean and star tables in DuckDB
over views named after the raw exports (``raw_orders``, ...). The statements
are an independent second formulation of the rules, used to check the Spark
plans row for row on small data.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).parent
_COMMON = "clean_tables"


@lru_cache(maxsize=None)
def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """The queries that have a DuckDB statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _COMMON)


def statement(name: str) -> str:
    """The complete single DuckDB statement for query ``name``."""
    common = "\n".join(line for line in _text(_COMMON).splitlines() if not line.startswith("--"))
    body = _text(name).strip()
    sep = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {common.strip()}{sep}{body}"
