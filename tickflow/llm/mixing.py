"""Mixing of documents to target shares by iterative proportional fitting.

Token weights are summed per cell, one for each combination of the given
columns.  Raking scales the cells to the target shares of one column after the
other, never above the tokens a cell has, until nothing changes any more.  The
share of its tokens that a cell keeps is the chance with which each of its
documents is sampled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.session import saved



def tempered_targets(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Current token shares of one column raised to ``power``: below 1 this lifts rare values."""
    sums = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("goal"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("goal").alias("all")))).select(column, (F.col("goal") / F.col("all")).alias("goal"))


def raked(cells: DataFrame, targets: dict[str, DataFrame], rate: float, tolerance: float = 0.01, most_sweeps: int = 40) -> DataFrame:
    """``cells`` with ``chance``, the share of each cell's tokens that meets the targets.

    Each target table holds a column's values and their ``goal`` shares of the
    sample, which has ``rate`` of all tokens.  Values without a goal get
    nothing; where a value has fewer tokens than its goal asks for, all are
    taken and the sample stays smaller.  Stops when no chance moves by more than
    ``tolerance`` in a sweep.
    """
    total = cells.agg(F.sum("tokens").alias("n")).first().n or 0
    for column, goals in targets.items():
        cells = cells.join(goals.withColumnRenamed("goal", f"goal_{column}"), column, "left")
    cells = saved(cells.withColumn("chance", F.lit(float(rate))))
    for _ in range(most_sweeps):
        cells = cells.withColumn("before", F.col("chance"))
        for column in targets:
            sums = cells.groupBy(column).agg(F.sum(F.col("chance") * F.col("tokens")).alias("sum"))
            scale = F.coalesce(f"goal_{column}", F.lit(0.0)) * (rate * total) / F.col("sum")
            cells = cells.join(sums, column).withColumn(
                "chance", F.when(F.col("sum") > 0, F.least(F.col("chance") * scale, F.lit(1.0))).otherwise(0.0)).drop("sum")
        cells = saved(cells)
        moved = cells.agg(F.max(F.abs(F.col("chance") - F.col("before"))).alias("moved")).first().moved
        cells = cells.drop("before")
        if (moved or 0) <= tolerance:
            break
    return cells.drop(*(f"goal_{c}" for c in targets))


def mixed(docs: DataFrame, columns: dict[str, Column], tokens: Column, targets: dict[str, DataFrame] | None = None,
          rate: float = 0.7, power: float = 0.7, seed: int = 0) -> DataFrame:
    """``docs`` with ``mix_tokens``, ``mix_probability`` and ``mixed_in``, the sampling decision.

    ``columns`` names the expressions to balance; a null value counts as empty
    text.  The sample has about ``rate`` of all tokens.  Without ``targets`` the
    shares are the current ones raised to ``power``.  Documents without tokens are never sampled.  A document's
    decision depends only on its id, the seed and its probability.
    """
    keys = {f"mix_{name}": F.coalesce(value.cast("string"), F.lit("")) for name, value in columns.items()}
    docs = docs.withColumns(keys | {"mix_tokens": F.coalesce(tokens.cast("long"), F.lit(0))})
    cells = saved(docs.groupBy(*keys).agg(F.sum("mix_tokens").alias("tokens")))
    goals = {k: targets[k.removeprefix("mix_")].toDF(k, "goal") if targets else saved(tempered_targets(cells, k, power)) for k in keys}
    chances = raked(cells, goals, rate).select(*keys, F.col("chance").alias("mix_probability"))
    same = reduce(lambda a, b: a & b, [docs[k] == chances[k] for k in keys])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (docs.join(chances, same).select(docs["*"], "mix_probability")
            .withColumn("mixed_in", (F.col("mix_tokens") > 0) & (draw < F.col("mix_probability"))))
