import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pandas as pd

from quarry.plans import trading
from quarry.streaming import live
from quarry.tables import ORDER_TOPIC_SCHEMA
from tests.oracle import assert_same_rows

T0 = dt.datetime(2026, 3, 2, 14)


def test_matches_sql(spark, sf0001):
    assert_same_rows(trading.live_trading_metrics(spark, sf0001), sf0001, trading.LIVE_TRADING_METRICS_SQL)


def put(spark, folder, orders):
    # made-up records for the test: (seconds, offset, order id, client, symbol, amount, price, side)
    rows = [(offset, 0, T0 + dt.timedelta(seconds=s), None, f"2026-03-02 14:00:00,{i},{c},{symbol},{n},{price},{side}")
            for s, offset, i, c, symbol, n, price, side in orders]
    spark.createDataFrame(rows + [(10_000 + rows[0][0], 0, rows[0][2], None, None)], ORDER_TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_whole_topic_takes_one_batch_of_records_and_one_that_closes_slots(spark, tmp_path):
    topic = str(tmp_path / "order_topic.parquet")
    # Repeated orders, and records that come before earlier ones.
    put(spark, topic, [(i * 7 % 100, i, i % 50, i % 9, f"S{i % 4}", i % 5, "1.50", "BS"[i % 2]) for i in range(80)])
    put(spark, topic, [(i, 100 + i, 60 + i, i % 9, "S1", 2, "1.50", "B") for i in (99, 3, 50)])
    whole = trading.live_trading_metrics(spark, str(tmp_path), str(tmp_path / "whole"))
    assert len(list((tmp_path / "whole" / "checkpoint" / "commits").glob("[0-9]*"))) == 2
    assert_same_rows(whole, str(tmp_path), trading.LIVE_TRADING_METRICS_SQL)


class CountedState:
    """State of one key in memory, for a step under test; counts how often it is used."""

    def __init__(self):
        self.values, self.rows, self.uses, self.timers = {}, [], 0, []

    def getMapState(self, *_):
        return self

    getListState = getMapState

    def getValueState(self, *_):
        return SimpleNamespace(exists=lambda: False, update=lambda value: None)

    def registerTimer(self, at):
        self.timers.append(at)

    def getValue(self, key):
        self.uses += 1
        return self.values.get(key)

    def updateValue(self, key, value):
        self.uses += 1
        self.values[key] = value

    def appendValue(self, value):
        self.uses += 1
        self.rows.append(value)

    def get(self):
        return iter(self.rows)

    def clear(self):
        self.rows = []


def test_many_orders_take_few_uses_of_the_state():
    state, step = CountedState(), live.Orders(8)
    step.init(state)
    n, start = 5000, pd.Timestamp("2026-03-02 10:00:00")
    orders = pd.DataFrame({"order_id": range(n), "at": start + pd.to_timedelta([i % 20 for i in range(n)], unit="s"), "place": range(n),
                           "client_id": 7, "symbol": "AB", "amount": 2, "value": Decimal("3.50"), "buy": True})
    step.handleInputRows((0,), iter([orders]), None)
    # A later batch repeats all orders, and knows an earlier record of one.
    again = orders.assign(at=orders["at"] + pd.Timedelta(seconds=1))
    again.loc[19, "at"] = start
    step.handleInputRows((0,), iter([again]), None)
    assert state.uses < 30
    until = int((start + pd.Timedelta(seconds=10)).timestamp() * 1000)
    boards = pd.concat(step.handleExpiredTimer((0,), SimpleNamespace(getCurrentWatermarkInMs=lambda: until), None))
    sides = boards[boards["board"] == "sides"].sort_values("slot_end")
    assert sides["orders"].tolist() == [1251, 1250] and sides["item"].tolist() == ["True", "True"]
    clients = boards[boards["board"] == "clients"].sort_values("slot_end")
    assert clients["total"].tolist() == [1251 * Decimal("3.50"), 1250 * Decimal("3.50")]
    assert sum(len(live.pa.ipc.open_stream(rows).read_all()) for rows, in state.rows) == n - 2501
