"""Physical-plan properties the queries rely on at scale."""

from __future__ import annotations

from tickflow.operators import log as L
from tickflow.plans import batch as B
from tickflow.sources import tables as src


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_stays_in_the_jvm(spark, sf001):
    plan = _plan(B.risk_indicators(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Window" in plan


def test_time_range_reaches_the_scan(spark, sf001):
    plan = _plan(B.price_series(spark, sf001, start="2026-05-05T00:00:00", end="2026-05-05T01:00:00"))
    scan = [line for line in plan.split("\n") if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(timestamp" in scan
    assert "ReadSchema: struct<symbol:string,price:double,timestamp:timestamp,trade_id:bigint>" in scan


def test_subscriptions_filter_the_log_without_shuffling_it(spark, sf001):
    plan = _plan(L.for_group(src.trade_log(spark, sf001), src.subscriptions(spark, sf001), "risk-scorer"))
    join = [i for i, line in enumerate(plan.split("\n")) if "BroadcastHashJoin" in line and "LeftSemi" in line]
    log = [i for i, line in enumerate(plan.split("\n")) if "FileScan" in line and "value#" in line]
    assert join and log and not any("Exchange" in line for line in plan.split("\n")[join[0]:log[0]])


def test_topic_head_limits_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(B.topic_head(spark, sf001))


def test_latest_trades_is_a_top_k(spark, sf001):
    plan = _plan(B.latest_trades(spark, sf001))
    assert "TakeOrderedAndProject" in plan or "limit=20" in plan.replace(" ", "").lower() or "Limit" in plan


def test_band_steps_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(B.volatility_bands(spark, sf001))


def test_range_prunes_day_partitions_of_the_trade_table(spark, sf0001):
    from tickflow.operators import market as M
    from tickflow.plans import jobs as JB

    table = JB.log_to_trade_table(spark, sf0001, now_ms=1_777_000_000_000)
    rows = M.in_range(table, start="2026-05-05T00:00:00", end="2026-05-05T00:30:00")
    scan = [line for line in _plan(rows).split("\n") if "PartitionFilters" in line][0]
    assert "trade_date" in scan.split("PartitionFilters")[1].split("]")[0]
    assert rows.count() == table.where("timestamp between '2026-05-05 00:00:00' and '2026-05-05 00:30:00'").count()
