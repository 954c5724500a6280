"""Stateful streaming scorer: the two stacked row frames, per symbol, on a stream.

Spark rejects row-frame windows on streams, so the scoring runs in
``applyInPandasWithState`` grouped by symbol, with an event-time watermark
and event-time timeouts:

* Spark drops rows at or below the watermark before they reach the state
  function; they take no frame slot and are counted in the query progress.
* New rows wait in state until the watermark passes them.  Any later row
  must then have a greater event time, so released rows are final and are
  scored in ``(trade_time, trade_id nulls first, topic, partition, offset)``
  order, exactly as the batch scorer orders them.
* A symbol that goes quiet is woken by its timeout once the watermark passes
  its oldest pending row; its price history is always kept.
* State holds the last ``preceding`` prices and the last ``threshold_preceding``
  z-scores, plus pending rows: bounded per symbol, independent of history length.

Each released row's statistics depend only on the rows of its frames, never
on how the input was split into micro-batches.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

INPUT_COLUMNS = ["topic", "partition", "offset", "symbol", "trade_id", "trade_time", "price", "event_time_ms"]

OUTPUT = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("trade_time", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("dynamic_threshold", T.DoubleType()),
    T.StructField("event_time_ms", T.LongType()),
])

STATE = T.StructType([
    T.StructField("prices", T.ArrayType(T.DoubleType())),
    T.StructField("z", T.ArrayType(T.DoubleType())),
    T.StructField("p_topic", T.ArrayType(T.StringType())),
    T.StructField("p_partition", T.ArrayType(T.IntegerType())),
    T.StructField("p_offset", T.ArrayType(T.LongType())),
    T.StructField("p_trade_id", T.ArrayType(T.LongType())),
    T.StructField("p_trade_time", T.ArrayType(T.LongType())),
    T.StructField("p_price", T.ArrayType(T.DoubleType())),
    T.StructField("p_event_time_ms", T.ArrayType(T.LongType())),
    T.StructField("p_trade_id_null", T.ArrayType(T.BooleanType())),
])

_PENDING = ["topic", "partition", "offset", "trade_id", "trade_time", "price", "event_time_ms"]
_PENDING_TYPES = [str, int, int, int, int, float, int]
_BLOCK = 8192


def _frames(values: np.ndarray, start: int, width: int):
    """Blocks of trailing frames of ``width`` for each position from ``start`` on.

    Positions before a full frame exists are padded with NaN on the left, so
    short frames at the start of a symbol use what exists.  Yields
    ``(first_position, frames)`` with ``frames`` of shape ``(rows, width)``.
    """
    padded = np.concatenate([np.full(width - 1, np.nan), values])
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)
    for b in range(start, len(values), _BLOCK):
        yield b, windows[b: min(len(values), b + _BLOCK)]


def _rolling(values: np.ndarray, start: int, width: int):
    """Mean and sample deviation over each trailing frame; exactly zero deviation for equal values."""
    n = len(values) - start
    means, stds = np.empty(n), np.empty(n)
    with np.errstate(invalid="ignore", divide="ignore"):
        for b, w in _frames(values, start, width):
            k = slice(b - start, b - start + len(w))
            counts = (~np.isnan(w)).sum(axis=1)
            means[k] = np.nanmean(w, axis=1)
            s = np.nanstd(w, axis=1, ddof=1) if w.shape[1] > 1 else np.full(len(w), np.nan)
            s = np.where(counts > 1, s, np.nan)
            s[(np.nanmax(w, axis=1) == np.nanmin(w, axis=1)) & (counts > 1)] = 0.0
            stds[k] = s
    return means, stds


def _rolling_abs_mean(values: np.ndarray, start: int, width: int) -> np.ndarray:
    """Mean of the non-NaN values in each trailing frame of ``width``; NaN when none."""
    out = np.empty(len(values) - start)
    for b, w in _frames(values, start, width):
        counts = (~np.isnan(w)).sum(axis=1)
        sums = np.nansum(w, axis=1)
        with np.errstate(invalid="ignore", divide="ignore"):
            out[b - start: b - start + len(w)] = np.where(counts > 0, sums / np.maximum(counts, 1), np.nan)
    return out


def score_rows(prices_hist: np.ndarray, z_hist: np.ndarray, rows: pd.DataFrame, preceding: int,
               threshold_preceding: int, risk_scale: float, multiplier: float):
    """Score ``rows`` (already in scoring order) after the given histories."""
    a = np.concatenate([prices_hist, rows["price"].to_numpy(dtype=float)])
    means, stds = _rolling(a, len(prices_hist), preceding + 1)
    price = a[len(prices_hist):]
    with np.errstate(invalid="ignore", divide="ignore"):
        z = np.where((stds > 0) & ~np.isnan(stds), (price - means) / np.where(stds > 0, stds, 1.0), np.nan)
    zall = np.concatenate([z_hist, np.abs(z)])
    mabs = _rolling_abs_mean(zall, len(z_hist), threshold_preceding + 1)
    return z, np.abs(z) * risk_scale, mabs * multiplier, a[-preceding:], zall[-threshold_preceding:]


def make_state_function(preceding: int = 100, threshold_preceding: int = 50, risk_scale: float = 20.0,
                        multiplier: float = 3.0):
    """The per-symbol state function for ``applyInPandasWithState``."""

    def fn(key, pdfs, state: GroupState):
        symbol = key[0]
        if state.exists:
            st = state.get
            prices = np.asarray(st[0] or [], dtype=float)
            zs = np.asarray(st[1] or [], dtype=float)
            pending = pd.DataFrame({c: list(st[2 + i] or []) for i, c in enumerate(_PENDING)})
            pending["trade_id"] = pd.array(
                [None if n else v for v, n in zip(pending["trade_id"], st[2 + len(_PENDING)] or [])], dtype="Int64")
        else:
            prices, zs = np.empty(0), np.empty(0)
            pending = pd.DataFrame({c: [] for c in _PENDING})
        if not state.hasTimedOut:
            new = [p[_PENDING] for p in pdfs if len(p)]
            if new:
                pending = pd.concat([pending] + new, ignore_index=True)
        pending = pending.drop_duplicates(subset=["topic", "partition", "offset"])
        watermark = state.getCurrentWatermarkMs()
        ready = pending["event_time_ms"].astype("int64") <= watermark
        out = pending[ready].copy()
        keep = pending[~ready]
        if len(out):
            out["trade_id"] = out["trade_id"].astype("Int64")
            out = out.sort_values(["trade_time", "trade_id", "topic", "partition", "offset"],
                                  na_position="first", kind="mergesort")
            z, risk, thr, prices, zs = score_rows(prices, zs, out, preceding, threshold_preceding,
                                                  risk_scale, multiplier)
            result = pd.DataFrame({
                "topic": out["topic"].to_numpy(),
                "partition": out["partition"].astype("int32").to_numpy(),
                "offset": out["offset"].astype("int64").to_numpy(),
                "symbol": symbol,
                "trade_id": out["trade_id"].astype("Int64").to_numpy(),
                "trade_time": out["trade_time"].astype("int64").to_numpy(),
                "price": out["price"].astype(float).to_numpy(),
                "z_score": z,
                "risk_score": risk,
                "dynamic_threshold": thr,
                "event_time_ms": out["event_time_ms"].astype("int64").to_numpy(),
            })
            for c in ("z_score", "risk_score", "dynamic_threshold"):
                result[c] = result[c].where(~np.isnan(result[c]), None)
            yield result
        # State arrays hold no nulls: a missing z is NaN, a missing trade id is
        # 0 with a separate null flag.
        tid = keep["trade_id"].astype("Int64")
        pend = [[t(v) for v in keep[c].tolist()] if c != "trade_id" else [int(v) if not pd.isna(v) else 0 for v in tid]
                for c, t in zip(_PENDING, _PENDING_TYPES)]
        state.update((
            [float(v) for v in prices],
            [float(v) for v in zs],
            *pend,
            [bool(pd.isna(v)) for v in tid],
        ))
        if len(keep):
            state.setTimeoutTimestamp(int(keep["event_time_ms"].min()) - 1)

    return fn


def score_stream(features: DataFrame, delay: str = "1 second", **params) -> DataFrame:
    """Score a stream of trade features per symbol in event-time order.

    ``features`` needs the batch feature columns (``event_time`` included).
    Rows at or below the watermark (largest event time seen minus ``delay``)
    are dropped by Spark and reported as ``numRowsDroppedByWatermark``.
    """
    from pyspark import cloudpickle
    from pyspark.sql import functions as F

    # Ship the state function by value, so Python workers need only numpy and
    # pandas, not this package, on their path.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    f = features.withWatermark("event_time", delay).select(
        *INPUT_COLUMNS[:-1], F.unix_millis("event_time").alias("event_time_ms"), "event_time"
    )
    return f.groupBy("symbol").applyInPandasWithState(
        make_state_function(**params), OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
