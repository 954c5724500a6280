"""Correlation of returns between all pairs of symbols.

Prices are put on one time grid, where a symbol without trades keeps its last
price.  Its return is then zero, so only buckets with trades are stored.  Sums
over pairs are matrix products: the grid is cut into tiles of some symbols by
some buckets, and every pair of tiles is one task of a fixed size, whatever the
number of trades.  No pair is ever joined bucket by bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import time as TM

#: Symbols and buckets of one tile.
SYMBOLS, BUCKETS = 512, 2048


def bucket_returns(trades: DataFrame, seconds: int) -> DataFrame:
    """Log return of each symbol in every bucket where it traded; null in its first.

    ``k`` numbers the buckets in which any symbol traded, from 0.  There are at
    most as many as the calendar has, so they are numbered in one task.
    ``changed`` is the latest bucket known from this row in which the return
    differs from that of the bucket before.
    """
    usable = trades.where((F.col("price") > 0) & (F.col("price") < float("inf")))
    last = F.max(F.struct("timestamp", "trade_id", "price"))["price"]
    prices = usable.groupBy("symbol", TM.bucket_start(F.col("timestamp"), seconds).alias("time")).agg(last.alias("price"))
    numbers = prices.select("time").distinct().withColumn("k", F.row_number().over(Window.orderBy("time")).cast("long") - 1)
    numbers = numbers.withColumn("_last", F.lead("k").over(Window.orderBy("time")).isNull())
    own = Window.partitionBy("symbol").orderBy("k")
    returns = (prices.join(numbers, "time")
               .withColumn("value", F.log(F.col("price") / F.lag("price").over(own)))
               .withColumns({"_k": F.lag("k").over(own), "_value": F.lag("value").over(own), "_next": F.lead("k").over(own)}))
    before = F.when(F.col("_k") == F.col("k") - 1, F.col("_value")).otherwise(0.0)
    stops = ~F.col("_last") & (F.coalesce("_next", F.lit(-1)) != F.col("k") + 1) & (F.col("value") != 0)
    changed = F.when(stops, F.col("k") + 1).when(before != F.col("value"), F.col("k"))
    return returns.select("symbol", "k", "value", changed.alias("changed"))


def pair_sums(returns: DataFrame, first: np.ndarray) -> DataFrame:
    """Sums over the common buckets of every pair of symbols, ``a < b``.

    ``returns`` has the symbols as numbers in ``n``.  A symbol has returns after
    bucket ``first[n]``.
    """
    blocks = -(-len(first) // SYMBOLS)
    shared = returns.sparkSession.sparkContext.broadcast(first)

    def products(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        chunk, i, j = (k.as_py() for k in key)
        n, k = table.column("n").to_numpy(), table.column("k").to_numpy() - chunk * BUCKETS
        value = table.column("value").to_numpy()

        def tile(block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            begins = shared.value[block * SYMBOLS:(block + 1) * SYMBOLS]
            own = n // SYMBOLS == block
            out = np.zeros((len(begins), BUCKETS))
            out[n[own] - block * SYMBOLS, k[own]] = value[own]
            return block * SYMBOLS + np.arange(len(begins)), out, (np.arange(BUCKETS) + chunk * BUCKETS > begins[:, None]).astype(float)

        (a, x, has_x), (b, y, has_y) = tile(i), tile(j)
        sums = {"xy": x @ y.T, "x": x @ has_y.T, "y": has_x @ y.T, "xx": (x * x) @ has_y.T, "yy": has_x @ (y * y).T}
        row, column = np.nonzero(a[:, None] < b[None, :])
        return pa.table({"a": a[row], "b": b[column]} | {name: s[row, column] for name, s in sums.items()})

    pair = F.explode(F.expr(f"transform(sequence(0, {blocks - 1}), o -> struct(least(o, n div {SYMBOLS}) AS i, greatest(o, n div {SYMBOLS}) AS j))"))
    tiles = returns.select(TM.floor_div(F.col("k"), BUCKETS).alias("chunk"), pair.alias("p"), "n", "k", "value").select("chunk", "p.*", "n", "k", "value")
    parts = tiles.groupBy("chunk", "i", "j").applyInArrow(products, "a long, b long, xy double, x double, y double, xx double, yy double")
    return parts.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("xy", "x", "y", "xx", "yy")])


def return_correlations(trades: DataFrame, seconds: int = 300) -> DataFrame:
    """Pearson correlation of the returns of every two symbols, and over how many buckets.

    Only buckets after both symbols' first trades count, and pairs without any
    are left out.  The correlation is null when one symbol's returns there are
    all equal.  Trades without a finite price above 0 are ignored.

    The list of symbols is kept by the driver and sent to every task; the result
    has about half its square in rows.
    """
    from tickflow.session import saved

    spark = trades.sparkSession
    returns = saved(bucket_returns(trades, seconds))
    symbols = returns.groupBy("symbol").agg(F.min("k").alias("first"), F.coalesce(F.max("changed"), F.lit(-1)).alias("changed")).collect()
    symbols.sort(key=lambda s: s.symbol.encode())
    if not symbols:
        return spark.createDataFrame([], "symbol_a string, symbol_b string, buckets long, correlation double")
    about = spark.createDataFrame([(n, *s) for n, s in enumerate(symbols)], "n long, symbol string, first long, changed long")
    sums = pair_sums(returns.fillna(0.0, "value").join(about.select("n", "symbol"), "symbol"), np.array([s.first for s in symbols]))

    every = returns.agg(F.max("k")).first()[0] + 1
    side = lambda x: about.toDF(x, f"symbol_{x}", f"first_{x}", f"changed_{x}")
    pairs = sums.join(side("a"), "a").join(side("b"), "b").withColumn("begin", F.greatest("first_a", "first_b") + 1)
    n = F.lit(every) - F.col("begin")
    spread = lambda square, total: F.col(square) - F.col(total) * F.col(total) / n
    value = (F.col("xy") - F.col("x") * F.col("y") / n) / F.sqrt(spread("xx", "x") * spread("yy", "y"))
    varied = (F.col("changed_a") > F.col("begin")) & (F.col("changed_b") > F.col("begin"))
    return pairs.where(n > 0).select(
        "symbol_a", "symbol_b", n.alias("buckets"), F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))).alias("correlation"))
