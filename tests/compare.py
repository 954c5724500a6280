"""Result comparison for tests: order-insensitive, float-tolerant, NaN-aware."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck(root: str, sql: str, tables=("trade_log", "trades", "exchange_frames", "topics", "subscriptions",
                                       "band_steps")):
    """Run ``sql`` in DuckDB with each table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("n", int(v))
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if v is None:
        return ("", None)
    return ("s", str(v))


def _sort_key(row):
    out = []
    for v in row:
        k, x = _norm(v)
        if k == "n":
            x = (0, 0.0) if math.isnan(x) else (1, round(x, 6) if math.isfinite(x) else x)
        out.append((k, x))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    ka, xa = _norm(a)
    kb, xb = _norm(b)
    if ka != kb:
        return False
    if ka == "n":
        if math.isnan(xa) or math.isnan(xb):
            return math.isnan(xa) and math.isnan(xb)
        if math.isinf(xa) or math.isinf(xb):
            return xa == xb
        return math.isclose(xa, xb, rel_tol=rel, abs_tol=abs_)
    return xa == xb


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(got, want, ordered: bool = False, rel: float = 1e-9):
    """Assert two ``(columns, rows)`` results hold the same rows."""
    gcols, grows = got
    wcols, wrows = want
    assert list(gcols) == list(wcols), f"columns differ: {gcols} vs {wcols}"
    assert len(grows) == len(wrows), f"row counts differ: {len(grows)} vs {len(wrows)}"
    if not ordered:
        grows = sorted(grows, key=_sort_key)
        wrows = sorted(wrows, key=_sort_key)
    for i, (g, w) in enumerate(zip(grows, wrows)):
        for c, a, b in zip(gcols, g, w):
            assert _close(a, b, rel), f"row {i} column {c}: {a!r} != {b!r}\n got {g}\nwant {w}"
