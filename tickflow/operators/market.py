"""Dashboard queries over the stored trade table.

Every function takes the trade table (``symbol, price, quantity,
is_buyer_maker, timestamp, trade_id``) and returns long-form results with a
``symbol`` column, so one call serves every symbol.  Time ranges are inclusive
at both ends and open when a bound is ``None``; buckets are UTC-aligned and
labelled by their start, and an empty bucket has no row.  Repeated rows,
``UNKNOWN`` symbols, zeros and NaN values are all counted as stored.

When the table carries a ``trade_date`` partition column, range filters also
constrain it, so only the days in range are read.

The labels follow the dashboard: ``is_buyer_maker = 1`` is shown as buy
volume although a maker buyer means the seller initiated the trade, and sell
volume is negated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.functions import text as TX
from tickflow.functions import time as TM

def _ts() -> Column:
    return F.col("timestamp")


def in_range(trades: DataFrame, start=None, end=None, symbols=None) -> DataFrame:
    """Rows with ``start <= timestamp <= end`` and, optionally, one of ``symbols``."""
    out = trades.where(TM.in_range(_ts(), start, end))
    if "trade_date" in trades.columns and (start is not None or end is not None):
        if start is not None:
            out = out.where(F.col("trade_date") >= TM.to_timestamp(start).strftime("%Y-%m-%d"))
        if end is not None:
            out = out.where(F.col("trade_date") <= TM.to_timestamp(end).strftime("%Y-%m-%d"))
    if symbols is not None:
        out = out.where(F.col("symbol").isin(list(symbols)))
    return out


def _series(trades: DataFrame, value: str, start, end, symbols) -> DataFrame:
    rows = in_range(trades, start, end, symbols)
    return rows.select("symbol", _ts().alias("time"), "trade_id", value).orderBy(
        "symbol", "time", F.col("trade_id").asc_nulls_first()
    )


def price_series(trades: DataFrame, start=None, end=None, symbols=None) -> DataFrame:
    """Every trade's price in range, ordered by symbol, time and trade id."""
    return _series(trades, "price", start, end, symbols)


def quantity_series(trades: DataFrame, start=None, end=None, symbols=None) -> DataFrame:
    """Every trade's quantity in range (not summed), ordered like the price series."""
    return _series(trades, "quantity", start, end, symbols)


def newest_by_symbol(trades: DataFrame) -> DataFrame:
    """Per symbol, the newest row as a struct ``n`` of ``(time, trade_id, price)``.

    Newest means greatest timestamp, then trade id (null lowest), then price
    (NaN highest).  A partial-aggregated pass; no sort of the table.
    """
    newest = F.max(F.struct(_ts().alias("time"), F.col("trade_id"), F.col("price"))).alias("n")
    return trades.groupBy("symbol").agg(newest)


def flatten_newest(df: DataFrame) -> DataFrame:
    return df.select("symbol", "n.time", "n.trade_id", "n.price")


def latest_price(trades: DataFrame) -> DataFrame:
    """Each symbol's newest trade over the whole table, ignoring any range."""
    return flatten_newest(newest_by_symbol(trades))


def latest_trades(trades: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest rows across symbols, ``position`` 1 being the newest.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    ``n`` newest rows, so no full sort or shuffle of the table happens.
    """
    order = [_ts().desc(), F.col("trade_id").desc_nulls_last(), F.col("symbol").desc(), F.col("price").desc(),
             F.col("quantity").desc(), F.col("is_buyer_maker").desc()]
    top = trades.select("symbol", "price", "quantity", "is_buyer_maker", "timestamp", "trade_id").orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w)).select(
        "position", "symbol", "price", "quantity", "is_buyer_maker", "timestamp", "trade_id"
    )


def trades_per_minute(trades: DataFrame, start=None, end=None) -> DataFrame:
    """Trades per UTC minute across all symbols."""
    rows = in_range(trades, start, end)
    return rows.groupBy(TM.bucket_start(_ts(), 60).alias("time")).agg(F.count("*").alias("trades_count"))


def trades_in_range(trades: DataFrame, start=None, end=None) -> DataFrame:
    """One row: the number of trades in range (0 when none)."""
    return in_range(trades, start, end).agg(F.count("*").alias("trades"))


def minute_market_metrics(trades: DataFrame, start=None, end=None, seconds: int = 60) -> DataFrame:
    """Per symbol and minute, in one pass: trades, volatility, volume, buy and sell volume.

    Volatility is the sample standard deviation of price: null for a single
    trade, NaN when any price is NaN.  A side with no trades is null.
    """
    rows = in_range(trades, start, end)
    q = F.col("quantity")
    return rows.groupBy("symbol", TM.bucket_start(_ts(), seconds).alias("time")).agg(
        F.count("*").alias("trades"),
        F.stddev_samp("price").alias("volatility"),
        F.sum(q).alias("volume"),
        F.sum(F.when(F.col("is_buyer_maker") == 1, q)).alias("buy_volume"),
        (-F.sum(F.when(F.col("is_buyer_maker") == 0, q))).alias("sell_volume"),
    )


def panel_minutes(trades: DataFrame, start=None, end=None, min_notional: float = 50_000.0) -> DataFrame:
    """The minute metrics, with what the price, quantity and whale panels need of each minute."""
    rows = in_range(trades, start, end)
    q, big = F.col("quantity"), notional()
    return rows.groupBy("symbol", TM.bucket_start(_ts(), 60).alias("time")).agg(
        F.count("*").alias("trades"),
        F.stddev_samp("price").alias("volatility"),
        F.sum(q).alias("volume"),
        F.sum(F.when(F.col("is_buyer_maker") == 1, q)).alias("buy_volume"),
        (-F.sum(F.when(F.col("is_buyer_maker") == 0, q))).alias("sell_volume"),
        F.max(F.struct(_ts().alias("time"), "trade_id", "price", "quantity")).alias("newest"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        F.max(q).alias("quantity_max"),
        F.count(F.when(J.finite(big) & (big > F.lit(float(min_notional))), 1)).alias("whales"),
    )


def volatility_per_minute(trades: DataFrame, start=None, end=None) -> DataFrame:
    """Per symbol and minute: trade count and sample deviation of price."""
    rows = in_range(trades, start, end)
    return rows.groupBy("symbol", TM.bucket_start(_ts(), 60).alias("time")).agg(
        F.count("*").alias("trades"), F.stddev_samp("price").alias("volatility")
    )


def buy_sell_pressure(trades: DataFrame, start=None, end=None) -> DataFrame:
    """Per symbol and minute: maker-buyer quantity and negated maker-seller quantity."""
    return minute_market_metrics(trades, start, end).select("symbol", "time", "buy_volume", "sell_volume")


def volume(trades: DataFrame, seconds: int, start=None, end=None) -> DataFrame:
    """Summed quantity per symbol in buckets of ``seconds``."""
    rows = in_range(trades, start, end)
    return rows.groupBy("symbol", TM.bucket_start(_ts(), seconds).alias("time")).agg(F.sum("quantity").alias("volume"))


def volume_5m(trades: DataFrame, start=None, end=None) -> DataFrame:
    """Quantity per symbol in five-minute buckets."""
    return volume(trades, 300, start, end)


def volume_1h(trades: DataFrame, start=None, end=None) -> DataFrame:
    """Hourly quantity, and that volume spread over the hour's twelve five-minute buckets.

    The dashboard labels the hourly series "÷12" but plots the raw sum;
    both are returned.
    """
    return volume(trades, 3600, start, end).withColumn("volume_per_5m", F.col("volume") / F.lit(12.0))


def volume_5m_vs_hourly(trades: DataFrame, start=None, end=None) -> DataFrame:
    """Each five-minute volume against its hour's average five-minute volume.

    The hourly figure is summed from the five-minute aggregates over a window
    on the aggregated rows, so the table is scanned and shuffled once.
    """
    five = volume(trades, 300, start, end)
    hour = TM.bucket_start(F.col("time"), 3600)
    hourly = F.sum("volume").over(Window.partitionBy("symbol", hour)) / F.lit(12.0)
    out = five.withColumn("hourly_per_5m", hourly)
    ratio = F.when(F.col("hourly_per_5m") != 0, F.col("volume") / F.col("hourly_per_5m"))
    return out.select("symbol", "time", F.col("volume").alias("volume_5m"), "hourly_per_5m", ratio.alias("ratio"))


def trades_per_symbol(trades: DataFrame) -> DataFrame:
    """Row count of the whole table per symbol."""
    return trades.groupBy("symbol").agg(F.count("*").alias("trades"))


def notional() -> Column:
    return F.col("price") * F.col("quantity")


def whale_trades(trades: DataFrame, start=None, end=None, min_notional: float = 50_000.0,
                 ordered: bool = True) -> DataFrame:
    """Trades whose finite notional is strictly above ``min_notional``, across symbols."""
    rows = in_range(trades, start, end).withColumn("notional", notional())
    big = rows.where(J.finite(F.col("notional")) & (F.col("notional") > F.lit(float(min_notional))))
    out = big.select("symbol", _ts().alias("time"), "trade_id", "price", "quantity", "notional")
    if ordered:
        out = out.orderBy("time", "symbol", F.col("trade_id").asc_nulls_first())
    return out


def whale_counts(trades: DataFrame, start=None, end=None, min_notional: float = 50_000.0) -> DataFrame:
    """Whale trades per symbol and UTC day: count, total and largest notional."""
    w = whale_trades(trades, start, end, min_notional, ordered=False)
    return w.groupBy("symbol", TM.ts_date_string(F.col("time")).alias("trade_date")).agg(
        F.count("*").alias("whales"), F.sum("notional").alias("notional"), F.max("notional").alias("largest")
    )


def series_summary(trades: DataFrame, start=None, end=None, symbols=None) -> DataFrame:
    """Legend reductions of each symbol's price and quantity series.

    ``last`` is the value of the series' final row by ``(time, trade_id)``.
    Both series are reduced in one aggregation, then unpivoted.
    """
    rows = in_range(trades, start, end, symbols)
    order = F.struct(_ts(), F.col("trade_id"))
    aggs = []
    for s in ("price", "quantity"):
        c = F.col(s)
        aggs += [F.max_by(c, order).alias(f"{s}_last"), F.min(c).alias(f"{s}_min"), F.max(c).alias(f"{s}_max"),
                 F.avg(c).alias(f"{s}_mean"), F.sum(c).alias(f"{s}_sum")]
    wide = rows.groupBy("symbol").agg(F.count("*").alias("n"), *aggs)

    def cols(s: str) -> str:
        return f"'{s}', {s}_last, {s}_min, {s}_max, {s}_mean, {s}_sum"

    return wide.selectExpr(
        "symbol", f"stack(2, {cols('price')}, {cols('quantity')}) as (series, last, min, max, mean, sum)", "n as count"
    ).select("symbol", "series", "last", "min", "max", "mean", "sum", "count")


def price_summary_by_day(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC day: first, last, low, high and mean price, trades and volume."""
    order = F.struct(_ts(), F.col("trade_id"), F.col("price"))
    p = F.col("price")
    return trades.groupBy("symbol", TM.ts_date_string(_ts()).alias("trade_date")).agg(
        F.min_by(p, order).alias("first_price"),
        F.max_by(p, order).alias("last_price"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        F.avg(p).alias("mean_price"),
        F.count("*").alias("trades"),
        F.sum("quantity").alias("volume"),
    )


def pressure_imbalance(trades: DataFrame, start=None, end=None) -> DataFrame:
    """Per symbol and UTC hour: buy and (negated) sell volume, 0 for a missing side, and their net."""
    rows = in_range(trades, start, end)
    q = F.col("quantity")
    agg = rows.groupBy("symbol", TM.bucket_start(_ts(), 3600).alias("time")).agg(
        F.coalesce(F.sum(F.when(F.col("is_buyer_maker") == 1, q)), F.lit(0.0)).alias("buy_volume"),
        (F.lit(0.0) - F.coalesce(F.sum(F.when(F.col("is_buyer_maker") == 0, q)), F.lit(0.0))).alias("sell_volume"),
        F.count("*").alias("trades"),
    )
    return agg.select("symbol", "time", "buy_volume", "sell_volume",
                      (F.col("buy_volume") + F.col("sell_volume")).alias("net"), "trades")


def top_symbols_by_notional(trades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the largest traded notional per UTC day.

    The rank runs on the small per-(day, symbol) aggregate, not on trades.
    """
    rows = trades.withColumn("notional", notional()).where(J.finite(F.col("notional")))
    per = rows.groupBy(TM.ts_date_string(_ts()).alias("trade_date"), "symbol").agg(
        F.sum("notional").alias("notional"), F.count("*").alias("trades")
    )
    w = Window.partitionBy("trade_date").orderBy(F.col("notional").desc(), F.col("symbol").asc())
    ranked = per.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select("trade_date", "position", "symbol", "notional", "trades")


def trade_table_partitions(trades: DataFrame) -> DataFrame:
    """Per UTC day: rows, distinct symbols and time bounds."""
    return trades.groupBy(TM.ts_date_string(_ts()).alias("trade_date")).agg(
        F.count("*").alias("rows"),
        F.countDistinct("symbol").alias("symbols"),
        F.min(_ts()).alias("first_timestamp"),
        F.max(_ts()).alias("last_timestamp"),
    )


TABLE_COLUMNS = ["symbol", "price", "quantity", "is_buyer_maker", "timestamp", "trade_id"]


def table_duplicates(trades: DataFrame) -> DataFrame:
    """Rows stored more than once (all six columns equal; NaN equals NaN, null equals null)."""
    return (
        trades.groupBy(*TABLE_COLUMNS).agg(F.count("*").alias("copies")).where(F.col("copies") >= 2)
    )


def line_protocol_lines(trades: DataFrame) -> DataFrame:
    """The table as line-protocol text, one line per row with finite price and quantity."""
    rows = trades.where(J.finite(F.col("price")) & J.finite(F.col("quantity")))
    nanos = F.unix_micros(_ts()) * F.lit(1000)
    return rows.select(
        TX.line_protocol(F.col("symbol"), F.col("price"), F.col("quantity"), F.col("is_buyer_maker"), nanos).alias("line")
    )


# ---------------------------------------------------------------- colour bands


def band_lookup(steps: DataFrame, panel: str) -> DataFrame:
    """Per symbol, the base colour and the valued steps of one dashboard panel.

    Colour steps are dashboard configuration: a handful of rows per symbol,
    bounded by the number of symbols, not by trade volume.
    """
    p = steps.where(F.col("panel") == panel)
    return p.groupBy("symbol").agg(
        F.min(F.when(F.col("value").isNull(), F.col("color"))).alias("_base"),
        F.array_sort(F.collect_list(F.when(F.col("value").isNotNull(), F.struct("value", "color")))).alias("_steps"),
    )


def band_of(x: Column) -> Column:
    """The colour of the highest step at or below ``x``, else the base colour.

    Null when ``x`` is null or NaN.  A value equal to a step takes that step.
    Needs the ``_base`` and ``_steps`` columns of :func:`band_lookup`.
    """
    hit = F.try_element_at(F.filter(F.col("_steps"), lambda s: s["value"] <= x), F.lit(-1))
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string")).otherwise(
        F.coalesce(hit["color"], F.col("_base"))
    )


def with_band(df: DataFrame, steps: DataFrame, panel: str, value: str) -> DataFrame:
    lookup = band_lookup(steps, panel)
    return df.join(lookup, "symbol", "left").withColumn("band", band_of(F.col(value))).drop("_base", "_steps")


def volatility_bands(trades: DataFrame, steps: DataFrame, start=None, end=None) -> DataFrame:
    """Each per-minute volatility with its dashboard colour band."""
    vol = volatility_per_minute(trades, start, end)
    return with_band(vol, steps, "volatility", "volatility").select("symbol", "time", "volatility", "band")


def last_price_bands(trades: DataFrame, steps: DataFrame) -> DataFrame:
    """Each symbol's latest price with its dashboard colour."""
    return with_band(latest_price(trades), steps, "last_price", "price").select("symbol", "time", "price", "band")


def volatility_band_minutes(trades: DataFrame, steps: DataFrame, start=None, end=None) -> DataFrame:
    """Minutes per symbol, UTC day and volatility band (band may be null)."""
    b = volatility_bands(trades, steps, start, end)
    return b.groupBy("symbol", TM.ts_date_string(F.col("time")).alias("trade_date"), "band").agg(
        F.count("*").alias("minutes")
    )


# ---------------------------------------------------------------- approximations


def approx_quantiles(df: DataFrame, keys: list, value: Column, count_name: str,
                     accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles per group.

    ``percentile_approx`` returns values of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy(*keys).agg(F.count("*").alias(count_name), q.alias("_q"))
    return agg.select(*keys, count_name, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_notional_quantiles(trades: DataFrame) -> DataFrame:
    """Approximate notional quantiles per symbol and UTC day, over finite notionals."""
    rows = trades.withColumn("notional", notional()).where(J.finite(F.col("notional")))
    rows = rows.withColumn("trade_date", TM.ts_date_string(_ts()))
    return approx_quantiles(rows, ["symbol", "trade_date"], F.col("notional"), "trades")


def approx_volatility_quantiles(trades: DataFrame) -> DataFrame:
    """Approximate quantiles of finite per-minute volatility per symbol."""
    vol = volatility_per_minute(trades).where(J.finite(F.col("volatility")))
    return approx_quantiles(vol, ["symbol"], F.col("volatility"), "minutes")
