"""Trades that a stored table lacks although the log holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What identifies a stored trade besides its id.
VALUES = ["symbol", "price", "quantity", "is_buyer_maker", "timestamp"]


def missing_trades(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct trades of ``accepted`` that no row of ``stored`` matches.

    A row matches when it has the same symbol, price, quantity, maker flag and
    time, and the same trade id or a null one on either side.  Copies are
    removed on both sides before they are shuffled.  ``trade_date`` is carried
    along and not compared.
    """
    wanted = accepted.groupBy(*VALUES, "trade_id").agg(F.min("trade_date").alias("trade_date"))
    known = stored.groupBy(*VALUES).agg(F.bool_or(F.col("trade_id").isNull()).alias("_any_id"))
    # A trade without an id is stored if anything agrees; one with an id, if a row without an id does.
    unsure = wanted.join(known, VALUES, "left").where(
        F.col("_any_id").isNull() | (F.col("trade_id").isNotNull() & ~F.col("_any_id"))).drop("_any_id")
    by_id = stored.where("trade_id is not null").select(*VALUES, "trade_id").distinct()
    return unsure.join(by_id, [*VALUES, "trade_id"], "left_anti").select(*VALUES, "trade_id", "trade_date")
