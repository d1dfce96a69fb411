import datetime as dt
from decimal import Decimal
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.plans import trading
from quarry.streaming.orders import parse_orders, valid_orders
from tests.oracle import assert_same_rows, spark_rows

CASES = ["parsed_orders", "rejected_order_lines", "side_counts_per_slot", "running_client_totals",
         "top_clients", "sliding_symbol_volume", "sliding_symbol_volume_by_arrival", "top_symbols",
         "trading_dashboard", "metric_feed_payload"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, odd, name):
    df = getattr(trading, name)(spark, odd)
    assert_same_rows(df, odd, getattr(trading, name.upper() + "_SQL"))


def _lines(spark, lines):
    t0 = dt.datetime(2026, 3, 2, 14, 0, 0)
    rows = [(t0 + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "arrived_at timestamp, line string")


def test_validation_examples(spark):
    # made-up order lines for the test
    lines = ["2026-03-02 14:30:00,1,7,KX,100,12.50,X",
             "2026-03-02 14:30:00,2,7,KX,100,12.50",
             "2026-02-31 14:30:00,3,7,KX,100,12.50,B",
             "2026-03-02 12:30:00,4,7,KX,100,12.50,S",
             "2026-03-02 20:30:00,5,7,KX,100,12.50,B,extra",
             "2026-03-02 25:30:00,6,7,KX,100,12.50,B",
             "2026-03-02 14:30:00,7,7,,100,12.50,B",
             "2026-03-02 14:30:00,8,7,KX,many,12.50,B",
             "2026-03-02 14:30:00,9,7,KX,100,,B",
             "2026-03-02 14:30:00,10,7,KX,100,12.50,b",
             ""]
    parsed = parse_orders(_lines(spark, lines))
    ok = sorted(r["order_id"] for r in valid_orders(parsed).collect())
    assert ok == [4, 5]
    hours = {r["order_id"]: r["order_time"].hour for r in valid_orders(parsed).collect()}
    assert hours == {4: 12, 5: 20}


def test_first_arrival_kept(spark):
    from quarry.streaming.orders import first_arrivals
    line = "2026-03-02 14:30:00,1,7,KX,100,12.50,B"
    rows = first_arrivals(valid_orders(parse_orders(_lines(spark, [line, line, line])))).collect()
    assert len(rows) == 1 and rows[0]["arrived_at"] == dt.datetime(2026, 3, 2, 14, 0, 0)


def test_parsed_plus_rejected_plus_redeliveries_is_feed(spark, odd):
    from quarry import tables
    feed = tables.load(spark, odd, "order_feed").count()
    parsed = trading.parsed_orders(spark, odd).count()
    rejected = trading.rejected_order_lines(spark, odd).count()
    valid_deliveries = valid_orders(parse_orders(tables.load(spark, odd, "order_feed"))).count()
    assert parsed + rejected + (valid_deliveries - parsed) == feed


def test_hourly_window_membership(spark):
    from quarry.streaming.jobs import pane_volumes, windows_from_panes
    orders = spark.createDataFrame(
        [("X", dt.datetime(2026, 3, 2, 10, 0, 0), 1), ("Y", dt.datetime(2026, 3, 2, 11, 5, 0), 2)],
        "symbol string, order_time timestamp, amount int")
    windows = windows_from_panes(pane_volumes(orders, "order_time"))
    after = windows.where(F.col("window_end") == F.lit(dt.datetime(2026, 3, 2, 11, 5, 5)))
    assert [(r.symbol, r.volume) for r in after.collect()] == [("Y", 2)]
    assert windows.where("symbol = 'X'").count() == 720


def test_console_preview_reports_batches(spark, sf0001):
    df = trading.order_console_preview(spark, sf0001)
    assert df.agg(F.sum("input_rows")).first()[0] > 0


def test_window_methods_agree(spark, odd):
    from quarry.streaming.jobs import pane_volumes, windows_from_panes
    orders = trading.parsed_orders(spark, odd)
    panes = pane_volumes(orders, "order_time").persist()
    a = Counter(spark_rows(windows_from_panes(panes, method="expand")))
    b = Counter(spark_rows(windows_from_panes(panes, method="sweep")))
    assert a == b and len(a) > 0
    panes.unpersist()


def test_stream_parsing_ignores_session_zone(spark, odd):
    from quarry.plans import trading as t
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = t.running_client_totals(spark, odd)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(df, odd, t.RUNNING_CLIENT_TOTALS_SQL)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = t.sliding_symbol_volume(spark, odd).agg(F.min("window_end")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows is not None


def test_batch_folders_as_text(spark, tmp_path):
    import glob
    import os
    from quarry.streaming.jobs import ChangelogSink
    sink = ChangelogSink(str(tmp_path / "out"), single_file=True, fmt="text", sep="#")
    batch = spark.createDataFrame([("BUYS", 2), ("SELLS", None)], "metric string, n int").repartition(3)
    sink(batch, 0)
    sink(batch, 0)
    files = [p for p in glob.glob(str(tmp_path / "out" / "batch_id=0" / "*")) if os.path.basename(p).startswith("part-")]
    assert len(files) == 1
    assert sorted(open(files[0]).read().splitlines()) == ["BUYS#2", "SELLS#"]


def test_compacted_changelog_reads_the_same(spark, tmp_path):
    from quarry.streaming import jobs
    path = str(tmp_path / "changes")
    sink = jobs.ChangelogSink(path)
    ddl = "client_id bigint, total decimal(38,2)"
    batches = [[(1, "5.00"), (2, "1.00")], [(1, "7.00")], [(3, "2.00"), (2, "4.00")]]
    for i, rows in enumerate(batches[:2]):
        sink(spark.createDataFrame([(c, Decimal(t)) for c, t in rows], ddl), i)
    assert jobs.compact_changelog(spark, path, ddl, ["client_id"], ["total"]) == 1
    assert jobs.compact_changelog(spark, path, ddl, ["client_id"], ["total"]) == 1
    sink(spark.createDataFrame([(c, Decimal(t)) for c, t in batches[2]], ddl), 2)
    got = {r.client_id: str(r.total) for r in jobs.read_latest(spark, path, ddl, ["client_id"], ["total"]).collect()}
    full = {r.client_id: str(r.total) for r in jobs.latest_per_key(
        jobs.read_changelog(spark, path, ddl), ["client_id"], ["total"]).collect()}
    assert got == full == {1: "7.00", 2: "4.00", 3: "2.00"}
    assert jobs.compact_changelog(spark, path, ddl, ["client_id"], ["total"]) == 2
    again = {r.client_id: str(r.total) for r in jobs.read_latest(spark, path, ddl, ["client_id"], ["total"]).collect()}
    assert again == full


def test_small_batches_save_the_changes_of_few_state_partitions(spark, tmp_path):
    lines = [(dt.datetime(2026, 3, 2, 14), f"2026-03-02 14:00:00,{i},{i % 3},A,1,2.00,B") for i in range(9)]  # made up for the test
    spark.createDataFrame(lines, "arrived_at timestamp, line string").write.parquet(str(tmp_path / "feed"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        totals = trading.resumable_client_totals(spark, str(tmp_path / "feed"), str(tmp_path / "work"))
        assert sorted((r.client_id, int(r.total)) for r in totals.collect()) == [(0, 6), (1, 6), (2, 6)]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "12"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    state = tmp_path / "work" / "checkpoint" / "state" / "0"
    assert len([p for p in state.iterdir() if p.name.isdigit()]) == 8 and list(state.glob("*/*.changelog"))


def test_slot_counts_are_not_read_from_the_slot_folders(spark, tmp_path):
    feed, work = str(tmp_path / "order_feed.parquet"), str(tmp_path / "work")

    def arrive(*orders):
        # made-up order lines for the test: (seconds, order id, side)
        rows = [(dt.datetime(2026, 3, 2, 14) + dt.timedelta(seconds=s), f"2026-03-02 14:00:00,{i},7,KX,1,2.50,{side}") for s, i, side in orders]
        spark.createDataFrame(rows, "arrived_at timestamp, line string").coalesce(1).write.mode("append").parquet(feed)
        return trading.side_counts_per_slot(spark, str(tmp_path), work)

    arrive(*[(5 * i, i, "B") for i in range(50)], (0, 50, "S"), (7, 0, "B"), (8, 51, "X"), (9, 52, ""))
    # A restart: an order that came before, and one more in a slot that was counted already.
    slots = arrive((3, 1, "B"), (4, 60, "B"), (600, 61, "S"))
    got = {((r.slot_start - dt.datetime(2026, 3, 2, 14)).seconds, r.side): r.orders for r in slots.collect()}
    assert got == {(5 * i, "BUYS"): 1 for i in range(50)} | {(0, "BUYS"): 2, (0, "SELLS"): 1, (600, "SELLS"): 1}
    folders = list((tmp_path / "work" / "batches").glob("batch_id=*/slot_start=*"))
    assert len(folders) == 52 and all(len(list(f.glob("*.parquet"))) == 1 for f in folders)
    assert len(slots.inputFiles()) < 25
