"""Row filtering helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, with the condition evaluated once.

    A plain ``where`` on decoded columns is pushed below the projections that
    decode them, and the optimizer then copies every decoding expression
    (JSON parse included) into the predicate once per reference.  Emitting
    the kept rows from a generator keeps the predicate above the decoding
    projection, so each record is parsed exactly once.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(cond, F.array(row)).otherwise(F.array())))
