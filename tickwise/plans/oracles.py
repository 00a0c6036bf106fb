"""DuckDB SQL that states some results independently of Spark.

Each statement is kept in a ``.sql`` file beside this module, named for the
result it computes; tables are registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
