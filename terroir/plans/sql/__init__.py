"""SQL statements that state what the queries return, one ``<query>.sql`` file each.

They are written for DuckDB over views named after the tables (``parcels``,
``cover``, ``crop_codes``) and serve as an independent statement of each query's
result: the tests run them and compare with the Spark queries. Only queries
with an exact result have one; geometry processing has none.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statements() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
