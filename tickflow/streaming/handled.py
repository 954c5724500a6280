"""Which log records a streaming job has handled, as ranges of offsets.

A log numbers the records of a partition in order, so what a job has handled is
a few unbroken ranges however many records there were.  Ranges are found in two
steps: within stretches of ``STRETCH`` offsets, which splits a hot partition over
many tasks, and then across stretches, where only ranges are left to join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Offsets that one task puts in order.
STRETCH = 1_000_000

RANGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()),
])

_LOG = ["topic", "partition"]


def _stretch(offset: str) -> Column:
    return F.expr(f"{offset} div {STRETCH}")


def joined(ranges: DataFrame, *within: str) -> DataFrame:
    """Ranges of one partition that overlap or touch become one."""
    order = Window.partitionBy(*_LOG, *within).orderBy("first_offset")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    reach = ranges.withColumn("_reach", F.max("last_offset").over(before))
    starts = F.col("_reach").isNull() | (F.col("first_offset") > F.col("_reach") + 1)
    runs = reach.withColumn("_run", F.sum(starts.cast("int")).over(order))
    return runs.groupBy(*_LOG, *within, "_run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).select(*RANGES.fieldNames())


def ranges_of(records: DataFrame) -> DataFrame:
    """The unbroken ranges of offsets in ``records``.

    Rows that :func:`not_handled` returned with their stretch lie together by it
    already, so only their ranges are shuffled.
    """
    stretched = records if "_stretch" in records.columns else records.withColumn("_stretch", _stretch("offset"))
    single = stretched.select(*_LOG, F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"), "_stretch")
    return joined(joined(single, "_stretch"))


def not_handled(records: DataFrame, handled: DataFrame, with_stretch: bool = False) -> DataFrame:
    """One row of each record outside the ``handled`` ranges, and every row without an offset.

    ``records`` is read once, however costly it is to compute.  ``with_stretch``
    keeps the column ``_stretch``, for :func:`ranges_of`.
    """
    # Rows without an offset are compared with nothing, so they are dealt out by chance.
    rows = records.withColumn("_stretch", F.coalesce(_stretch("offset"), -1 - F.pmod(F.monotonically_increasing_id(), F.lit(STRETCH))))
    # Ranges are cut to stretches; there is one more part for each ``STRETCH`` records handled.
    begin = F.col("_stretch") * STRETCH
    parts = handled.withColumn("_stretch", F.explode(F.sequence(_stretch("first_offset"), _stretch("last_offset")))).select(
        *_LOG, "_stretch", F.greatest("first_offset", begin).alias("offset"), F.col("last_offset").alias("_until"))
    order = Window.partitionBy(*_LOG, "_stretch").orderBy("offset", F.col("_until").desc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.unionByName(parts, allowMissingColumns=True).select(
        "*", F.max("_until").over(before).alias("_covered"), F.lag("offset").over(order).alias("_before"))
    new = (F.coalesce("_covered", F.col("offset") - 1) < F.col("offset")) & ~F.coalesce(F.col("_before") == F.col("offset"), F.lit(False))
    return seen.where(F.col("_until").isNull() & (F.col("offset").isNull() | new)).select(
        *records.columns, *["_stretch"] * with_stretch)
