"""Connected components of a link table, without gathering it anywhere.

Alternates two steps that hang every vertex's neighbours on the smallest one,
first the larger neighbours, then the smaller, until each component is a star
around its smallest vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import saved



#: Links that one task handles in an early step, at least.
ROWS = 200_000


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return (edges.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
            .select("col.*").where("a != b").distinct())


def _kept(edges: DataFrame) -> DataFrame:
    """``edges`` saved, in no more partitions than their number is worth."""
    edges = saved(edges)
    return edges.coalesce(edges.count() // ROWS + 1)


def _unfinished(edges: DataFrame) -> bool:
    """Whether some vertex hangs on two others, or on one that hangs on another itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("v"), F.lit(1).alias("up")), F.struct(F.col("b").alias("v"), F.lit(0).alias("up"))))).select("col.*")
    seen = ends.groupBy("v").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return not seen.where("up > 1 or (up = 1 and least = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``(a, b)`` for every linked vertex ``a`` that is not its component's smallest, with ``b`` that smallest one.

    ``links`` holds pairs of long ids in its first two columns, in any
    direction, repeated or not; pairs of one id with itself are ignored.
    """
    edges = _kept(links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while _unfinished(edges):
        edges = _kept(_small_star(_large_star(edges)))
    return edges
