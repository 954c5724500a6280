"""Folders whose outputs are replaced together.

A folder has two versions that take turns.  A rebuild writes the one that nobody
reads and declares it finished at the very end, so readers see the old outputs
until all new ones are complete, and a rebuild that fails changes nothing for
them.  A reader that has begun keeps its files until the rebuild after the next.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import SparkSession

from tickflow.session import path_exists

_NAMES = ("a", "b")


def _number(spark: SparkSession, path: str, name: str) -> int:
    """The rebuild that finished this version; 0 for none."""
    mark = os.path.join(path, name, "_finished")
    if not path_exists(spark, os.path.join(mark, "_SUCCESS")):
        return 0
    return spark.read.schema("number long").parquet(mark).first().number


def current(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest finished version, or None before the first."""
    number, name = max((_number(spark, path, name), name) for name in _NAMES)
    return os.path.join(path, name) if number else None


def replace(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a folder, then make that folder the current version; returns it.

    ``write`` must overwrite whatever an earlier attempt left there.
    """
    numbers = {name: _number(spark, path, name) for name in _NAMES}
    name = min(_NAMES, key=numbers.get)
    folder = os.path.join(path, name)
    write(folder)
    spark.range(1).selectExpr(f"{max(numbers.values()) + 1}L AS number").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "_finished"))
    return folder
