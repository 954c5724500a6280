"""What prices did after a trade: the largest move within a horizon, per alert level.

The followers of a trade are cut at multiples of the horizon, so they lie in the
rest of its own time block and the beginning of the next.  Each part is a running
minimum and maximum, which costs the same for a trade with one follower as for
one with a million, and a symbol's blocks are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import time as TM

_ROW = ["symbol", "trade_time", "price", "risk_level", "trades"]


def following_prices(rows: DataFrame, horizon_ms: int) -> DataFrame:
    """Add ``low`` and ``high``, the price range of the same symbol over the next ``horizon_ms``.

    A trade in the same millisecond does not count, one exactly at the horizon
    does.  Both are null when nothing follows.  Needs ``symbol``, ``trade_time``
    and ``price``; other columns pass through.
    """
    columns = rows.columns
    blocks = rows.withColumn("_block", TM.floor_div(F.col("trade_time"), horizon_ms))
    later = Window.partitionBy("symbol", "_block").orderBy(F.col("trade_time").desc()).rangeBetween(Window.unboundedPreceding, -1)
    rest = blocks.select("*", F.min("price").over(later).alias("_low"), F.max("price").over(later).alias("_high"))

    # Every row stands once for its price, and once in the next block, at the end of its horizon, to ask for the range up to there.
    both = F.array(F.lit(False), F.lit(True))
    asked = rest.select("*", F.explode(both).alias("_asks")).withColumns({
        "_time": F.col("trade_time") + F.when(F.col("_asks"), horizon_ms).otherwise(0),
        "_block": F.col("_block") + F.col("_asks").cast("int"),
        "_price": F.when(~F.col("_asks"), F.col("price")),
    })
    upto = Window.partitionBy("symbol", "_block").orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = asked.select("*", F.min("_price").over(upto).alias("_next_low"), F.max("_price").over(upto).alias("_next_high"))
    return ranged.where("_asks").select(
        *columns, F.least("_low", "_next_low").alias("low"), F.greatest("_high", "_next_high").alias("high"))


def alert_outcomes(levels: DataFrame, horizon_seconds: float = 300) -> DataFrame:
    """How far prices moved after the trades of each symbol and risk level.

    ``levels`` needs ``symbol, trade_time, price, risk_level``.  A trade's move is
    the largest relative distance of any follower's price from its own.  Trades
    that agree in all four columns are followed alike, so they are counted
    before anything is shuffled or sorted.
    """
    rows = levels.where("price > 0").groupBy("symbol", "trade_time", "price", "risk_level").agg(F.count("*").alias("trades"))
    found = following_prices(rows, int(horizon_seconds * 1000))
    move = F.greatest(F.abs(F.col("high") / F.col("price") - 1), F.abs(F.col("low") / F.col("price") - 1))
    followed = F.when(F.col("move").isNotNull(), F.col("trades"))
    return found.select(*_ROW, move.alias("move")).groupBy("symbol", "risk_level").agg(
        F.sum("trades").alias("trades"), F.coalesce(F.sum(followed), F.lit(0)).alias("followed"),
        (F.sum(F.col("move") * F.col("trades")) / F.sum(followed)).alias("mean_move"), F.max("move").alias("max_move"))
