import datetime as dt
import json
from decimal import Decimal

import pandas as pd
from quarry.streaming import jobs, live
from quarry.tables import ORDER_FEED_SCHEMA
from tests.test_live_metrics import CountedState

T0 = dt.datetime(2026, 3, 2, 14, 0, 0)


def _drop_file(spark, folder, orders, offset):
    # made-up orders for the test: (client, symbol, amount, price, side)
    rows = []
    for i, (client, symbol, amount, price, side) in enumerate(orders):
        oid = offset + i
        line = f"2026-03-02 14:{oid % 60:02d}:00,{oid},{client},{symbol},{amount},{price},{side}"
        rows.append((T0 + dt.timedelta(seconds=oid), line))
    spark.createDataFrame(rows, ORDER_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _metrics(dashboard, spark):
    out = {}
    for r in dashboard.all_metrics(spark).collect():
        out.setdefault(r["batch_id"], {})[r["metric"]] = list(r["items"])
    return out


def test_replayed_batch_overwrites_its_own_metrics(spark, tmp_path):
    from quarry.streaming.dashboard import TradingDashboard
    d = TradingDashboard(str(tmp_path / "metrics"))
    batch = spark.createDataFrame([(T0, "BUYS", ["1"])], "slot_end timestamp, metric string, items array<string>")
    d(batch, 0)
    d(batch, 0)
    assert _metrics(d, spark) == {0: {"BUYS": ["1"]}}


def test_many_batch_folders_are_listed_by_few_tasks(spark, tmp_path):
    rows = spark.range(100).selectExpr("id AS slot", "id AS orders")
    rows.write.partitionBy("slot").parquet(str(tmp_path / "batch_id=0"))
    context = spark.sparkContext
    context.setJobGroup("listing", "")
    try:
        found = jobs.read_changelog(spark, str(tmp_path), "slot long, orders long")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * context.defaultParallelism
    assert found.count() == 100 and found.where("slot = orders").count() == 100


def test_orders_are_summed_up_before_they_are_handed_on():
    at = pd.Timestamp("2026-03-02 14:00:00")
    # made-up orders for the test, one a second for two hours, in chunks as Spark hands them over
    orders = pd.DataFrame({"slot_end": at, "item": [str(i % 7) for i in range(7200)], "total": Decimal("2.50"),
                           "order_time": [at + pd.Timedelta(seconds=i) for i in range(7200)], "symbol": "KX", "amount": 2, "buy": [i % 3 > 0 for i in range(7200)]})
    step = live.BatchSums(k=2, window_seconds=3600)
    step.init(CountedState())
    chunks = (orders[i:i + 1000].copy() for i in range(0, 7200, 1000))
    handed_on = pd.concat(step.handleInputRows(("clients", 3), chunks, None))
    items = {board: [json.loads(i) for i in part] for board, part in handed_on.groupby("board")["items"]}
    assert items["clients"] == [[["0", "2572.50"], ["1", "2572.50"]]]
    assert sorted(items["sides"][0]) == [["False", "0", 2400], ["True", "0", 4800]]
    assert items["symbols"] == [[["KX", "2", 1]]] * 3600
