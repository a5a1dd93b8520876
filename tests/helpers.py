"""Shared test helpers: table folders, DuckDB views and result comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("parcels", "cover", "crop_codes")


def data_dir(name: str) -> str:
    """A folder of test tables (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` in DuckDB over views of the tables in ``root``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) and not isinstance(v, str):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(x.asDict(recursive=True) if hasattr(x, "asDict") else x for x in r))
    return out


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, repr(type(v)), v if not isinstance(v, float) else round(v, 4)) for v in row)


def same_multiset(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Compares rows as multisets; floats may differ by a relative ``rel``.

    Sums of doubles depend on the order of addition, which differs between engines.
    """
    a = sorted((tuple(_norm(v, 17) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v, 17) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"sizes {len(a)} vs {len(b)}; first rows {a[:2]} vs {b[:2]}"
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return False, f"row {x} differs from {y}"
    return True, ""
