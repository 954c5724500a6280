"""How often the streaming writer and counter decode a record."""

from __future__ import annotations

import json
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tickflow.operators import coerce as C
from tickflow.sources import tables as src
from tickflow.streaming import handled as H
from tickflow.streaming import jobs as SJ

ROWS = 40


def _land(spark, folder):
    """Made-up log records of one topic."""
    body = json.dumps({"symbol": "TESTUSDT", "price": "1", "quantity": "1", "trade_time": 1_700_000_000_000})
    spark.range(ROWS).select(
        F.lit(b"k").alias("key"), F.encode(F.lit(body), "UTF-8").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"), F.lit(0).alias("timestampType")).write.parquet(folder)


@pytest.mark.parametrize("job", ["table", "counts"])
def test_each_record_is_decoded_once(spark, monkeypatch, job):
    work = tempfile.mkdtemp(prefix="decoded-", dir="/tmp")
    _land(spark, os.path.join(work, "in"))
    decoded, outcomes = spark.sparkContext.accumulator(0), C.outcomes

    def counted(log, *args):
        def tally(batches):
            for batch in batches:
                decoded.add(batch.num_rows)
                yield batch

        return outcomes(log.mapInArrow(tally, log.schema), *args)

    monkeypatch.setattr(C, "outcomes", counted)
    log, checkpoint = src.stream_table(spark, os.path.join(work, "in"), "trade_log"), os.path.join(work, "cp")
    if job == "table":
        query = SJ.start_trade_table(log, None, os.path.join(work, "table"), checkpoint, now_ms=0, available_now=True)
    else:
        query = SJ.start_ingest_counts(log, checkpoint, now_ms=0, available_now=True)
    SJ.run_to_end(query)
    assert [r.records for r in SJ.read_ingest_counts(spark, checkpoint).collect()] == [ROWS]
    assert decoded.value == ROWS


def test_rows_without_an_offset_are_all_new(spark):
    rows = spark.createDataFrame([("a", 0, None), ("a", 0, None), ("a", 0, 1), ("a", 0, 2), ("a", 0, 2)], "topic string, partition int, offset long")
    handled = spark.createDataFrame([("a", 0, 0, 1)], H.RANGES)
    assert sorted(r.offset or 0 for r in H.not_handled(rows, handled).collect()) == [0, 0, 2]


def test_new_records_are_not_shuffled_again_for_their_ranges(spark):
    rows = spark.range(50).select(F.lit("a").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    fresh = H.not_handled(rows, spark.createDataFrame([("a", 0, 0, 9)], H.RANGES), with_stretch=True).persist()
    try:
        ranges = H.ranges_of(fresh)
        assert [tuple(r) for r in ranges.collect()] == [("a", 0, 10, 49)]
        plan = ranges._jdf.queryExecution().sparkPlan().toString()
        prepared = ranges._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].split("InMemoryRelation")[0]
        assert "InMemoryTableScan" in plan and prepared.count("Exchange hashpartitioning") == 1
    finally:
        fresh.unpersist()


def test_decoding_is_short_enough_for_java_to_compile(spark, capsys):
    work = tempfile.mkdtemp(prefix="decoded-", dir="/tmp")
    _land(spark, os.path.join(work, "in"))
    log = spark.read.schema(src.TABLE_SCHEMAS["trade_log"]).parquet(os.path.join(work, "in"))
    C.outcomes(log, 0).drop("value").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
