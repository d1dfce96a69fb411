"""Trading metrics for every 5-second slot of a message topic, from state that Spark keeps.

Three keyed steps follow one another in one streaming query; their state lies in Spark's state store and is
saved with the query's progress, so a restart counts nothing twice.

1. Orders are dealt over tasks by their id.  A step remembers every id, holds each order at its earliest record
   until a timer closes the slot, and then hands on sums per slot.
2. Client totals are dealt over tasks by client.  Only clients with new orders are read and written, and each
   task hands on its leaders when they may have changed.
3. One small step per metric merges the leaders of all tasks, or adds up the last hour's slots.

A slot closes when records arrive that are later than it by the allowed lateness.  A quiet topic needs a tick to
close its last slots.
"""

from __future__ import annotations

import json
import sys
from collections import Counter, deque
from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from quarry.streaming.jobs import PANE_SECONDS, WINDOW_SECONDS, ChangelogSink, run_stream
from quarry.streaming.orders import ORDER_COLUMNS, parse_orders, traded_value

# Executors get the steps below with each task and need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMS = "slot_end timestamp, board string, shard int, item string, total decimal(38,2), orders long"
LEADERS = "slot_end timestamp, board string, shard int, items string"
METRICS = "slot_end timestamp, metric string, items array<string>"
# An order that waits for its slot to close, its time in microseconds.
ORDER = pa.schema([("order_id", pa.int64()), ("at", pa.int64()), ("place", pa.int64()), ("client_id", pa.int64()), ("symbol", pa.string()),
                   ("amount", pa.int64()), ("value", pa.decimal128(38, 2)), ("buy", pa.bool_())])
RECORD = np.dtype([("order_id", "<i8"), ("at", "<i8"), ("place", "<i8")])
# Ids that share an entry of the orders seen, and the number of parts that orders are dealt over.
NEIGHBOURS = 1024
PARTS = 64


def utc(times: pd.Series) -> pd.Series:
    """Times without a zone, as state and output columns take them."""
    return times.dt.tz_convert("UTC").dt.tz_localize(None) if getattr(times.dtype, "tz", None) else times


def micros(times: pd.Series) -> np.ndarray:
    """Times as microseconds since 1970."""
    return utc(times).to_numpy("datetime64[us]").astype(np.int64)


def slot_ends(at: np.ndarray) -> np.ndarray:
    """End of the slot that holds each time in microseconds, in seconds."""
    return (at // (PANE_SECONDS * 1_000_000) + 1) * PANE_SECONDS


def by_slot(rows: pd.DataFrame, *columns: str) -> Iterator[tuple[pd.Timestamp, list[tuple]]]:
    """Each slot's end with the columns of its rows, in order of time."""
    rows = rows.sort_values("slot_end", kind="stable")
    for end, part in groupby(zip(*(rows[c].tolist() for c in ("slot_end", *columns))), itemgetter(0)):
        yield end, [row[1:] for row in part]


class Orders(StatefulProcessor):
    """Each order once, at its earliest record, summed up when its slot closes.

    Every access to the state costs about as much as the work on a thousand orders.  So orders with neighbouring
    ids share one entry of those that were seen, and the open orders of a batch are one entry as well.
    """

    def __init__(self, shards: int):
        self.shards = shards

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getMapState("seen", "neighbours long", "records binary")
        self.open = handle.getListState("open", "orders binary")
        self.closed = handle.getValueState("closed", "until long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        closed = self.closed.get()[0] if self.closed.exists() else 0
        new = pd.concat(list(rows)).sort_values(["at", "place"]).drop_duplicates("order_id")
        records = np.empty(len(new), RECORD)
        records["order_id"], records["at"], records["place"] = new["order_id"], micros(new["at"]), new["place"]
        near = np.unique(records["order_id"] // NEIGHBOURS).tolist()
        seen = np.concatenate([np.empty(0, RECORD), *(np.frombuffer(found[0], RECORD) for n in near if (found := self.seen.getValue((n,))))])
        place = np.searchsorted(seen["order_id"], records["order_id"])
        known = place < len(seen)
        known[known] = seen["order_id"][place[known]] == records["order_id"][known]
        # An earlier record of an order moves it while its slot is open.
        before, now = seen[place[known]], records[known]
        earlier = (now["at"] < before["at"]) | ((now["at"] == before["at"]) & (now["place"] < before["place"]))
        held = ~known
        held[known] = earlier & (slot_ends(before["at"]) * 1000 > closed)
        if held.any():
            changed = np.unique(records["order_id"][held] // NEIGHBOURS)
            seen = np.concatenate([records[held], seen])
            seen = seen[np.unique(seen["order_id"], return_index=True)[1]]
            starts, ends = (np.searchsorted(seen["order_id"] // NEIGHBOURS, changed, side) for side in ("left", "right"))
            for n, start, end in zip(changed.tolist(), starts, ends):
                self.seen.updateValue((n,), (seen[start:end].tobytes(),))
            self.hold(pa.Table.from_pandas(new[held].assign(at=records["at"][held])[ORDER.names], ORDER, preserve_index=False))
        return iter([])

    def hold(self, orders: pa.Table) -> None:
        """Keep orders until the first of their slots closes."""
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, ORDER) as out:
            out.write_table(orders)
        self.open.appendValue((sink.getvalue().to_pybytes(),))
        self.handle.registerTimer(int(slot_ends(orders["at"].to_numpy()).min()) * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        until = timerValues.getCurrentWatermarkInMs()
        self.closed.update((until,))
        held = [pa.ipc.open_stream(orders).read_all() for orders, in self.open.get()]
        if not held:
            return
        orders = pa.concat_tables(held).sort_by([("order_id", "ascending"), ("at", "ascending"), ("place", "ascending")])
        ids = orders["order_id"].to_numpy()
        orders = orders.filter(np.append(True, ids[1:] != ids[:-1]))
        ends = slot_ends(orders["at"].to_numpy())
        ready = ends * 1000 <= until
        if not ready.any():
            return
        self.open.clear()
        if not ready.all():
            self.hold(orders.filter(~ready))
        orders = orders.filter(ready).append_column("slot_end", pa.array(ends[ready]))
        # Clients keep their share for good; the sums of a slot meet in one task, and those of others elsewhere.
        for board, item, value in ("clients", "client_id", "value"), ("symbols", "symbol", "amount"), ("sides", "buy", None):
            sums = orders.group_by(["slot_end", item]).aggregate([("order_id", "count"), *([(value, "sum")] if value else [])]).to_pandas()
            total = sums[f"{value}_sum"].map(Decimal) if value else Decimal(0)
            yield pd.DataFrame({
                "slot_end": pd.to_datetime(sums["slot_end"], unit="s"), "board": board,
                "shard": (sums[item] if board == "clients" else sums["slot_end"] // PANE_SECONDS) % self.shards,
                "item": sums[item].astype(str), "total": total, "orders": sums["order_id_count"]})


def leading(totals: dict[str, Decimal], k: int) -> list[tuple[str, str]]:
    """The ``k`` clients with the largest totals, then the smallest ids."""
    best = sorted(totals.items(), key=lambda pair: (-pair[1], int(pair[0])))[:k]
    return [(item, str(total)) for item, total in best]


class Clients(StatefulProcessor):
    """Running totals of a share of the clients; the sums of other boards pass through."""

    def __init__(self, k: int):
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getMapState("totals", "item string", "total decimal(38,2)")
        self.leaders = handle.getValueState("leaders", "items string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        sums = pd.concat(list(rows)).groupby(["slot_end", "item"], as_index=False).agg(total=("total", "sum"), orders=("orders", "sum"))
        out = []
        if key[0] == "clients":
            known = {item: (self.totals.getValue((item,)) or (Decimal(0),))[0] for item in sums["item"].unique()}
            seen: dict[str, Decimal] = {}
            top = {item: Decimal(total) for item, total in json.loads(self.leaders.get()[0])} if self.leaders.exists() else {}
            everyone = None
            for end, part in by_slot(sums, "item", "total"):
                changed = dict(part)
                for item, total in changed.items():
                    known[item] += total
                    seen[item] = known[item]
                at_hand = top | {item: known[item] for item in changed}
                if any(changed.get(item, 0) < 0 for item in top):
                    # A leader that lost may fall behind any client.
                    everyone = everyone or {item[0]: total[0] for item, total in self.totals.iterator()}
                    at_hand = everyone | seen
                best = leading(at_hand, self.k)
                top = {item: at_hand[item] for item, _ in best}
                out.append((end, json.dumps(best)))
            for item in seen:
                self.totals.updateValue((item,), (known[item],))
            self.leaders.update((out[-1][1],))
        else:
            for end, part in by_slot(sums, "item", "total", "orders"):
                out.append((end, json.dumps([(i, str(t), n) for i, t, n in part])))
        frame = pd.DataFrame(out, columns=["slot_end", "items"])
        frame["slot_end"] = utc(frame["slot_end"])
        yield frame.assign(board=key[0], shard=key[1])[["slot_end", "board", "shard", "items"]]


class Board(StatefulProcessor):
    """One metric's rows: the leaders of all shares of clients, the last hour's symbols, or the sides."""

    def __init__(self, k: int, window_seconds: int):
        self.k = k
        self.window = pd.Timedelta(seconds=window_seconds)

    def init(self, handle: StatefulProcessorHandle) -> None:
        # Leaders by share of clients, or sums by slot of the last hour.
        self.parts = handle.getMapState("parts", "part string", "items string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows))
        new["slot_end"] = utc(new["slot_end"])
        parts = {part[0]: items[0] for part, items in sorted(self.parts.iterator())} if key[0] != "sides" else {}
        before, out = dict(parts), []
        live = self.add({}, parts.values()) if key[0] == "symbols" else {}
        leaders = {part: json.loads(items) for part, items in parts.items()} if key[0] == "clients" else {}
        oldest = deque(parts)
        for end, part in by_slot(new, "shard", "items"):
            if key[0] == "sides":
                for side, _, n in json.loads(part[0][1]):
                    out.append((end, "BUYS" if side == "True" else "SELLS", [str(n)]))
            elif key[0] == "clients":
                for shard, items in part:
                    parts[str(shard)], leaders[str(shard)] = items, json.loads(items)
                best = leading({i: Decimal(t) for items in leaders.values() for i, t in items}, self.k)
                out.append((end, "TOP5CLIENTS", [item for item, _ in best]))
            else:
                while oldest and pd.Timestamp(oldest[0]) <= end - self.window:
                    live = self.add(live, [parts.pop(oldest.popleft())], -1)
                oldest.append(str(end))
                parts[str(end)] = part[0][1]
                live = self.add(live, [parts[str(end)]])
                best = sorted(live, key=lambda s: (-live[s][0], s.encode()))[:self.k]
                out.append((end, "TOP5STOCKS", best))
        for part in before.keys() - parts.keys():
            self.parts.removeKey((part,))
        for part in parts:
            if parts[part] != before.get(part):
                self.parts.updateValue((part,), (parts[part],))
        yield pd.DataFrame(out, columns=["slot_end", "metric", "items"])

    @staticmethod
    def add(live: dict[str, tuple[Decimal, int]], parts, sign: int = 1) -> dict[str, tuple[Decimal, int]]:
        """Volumes and orders by symbol with more slots in them, or out of them; symbols without orders go."""
        for items in parts:
            for item, total, n in json.loads(items):
                volume, orders = live.get(item, (Decimal(0), 0))
                live[item] = volume + sign * Decimal(total), orders + sign * n
                if not live[item][1]:
                    del live[item]
        return live


def slot_metrics(valid: DataFrame, shards: int = 8, k: int = 5, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """``slot_end, metric, items`` for every closed slot that holds an order.

    ``valid`` is a stream of typed orders with ``arrived_at``, which has a watermark, and ``place``, which
    tells records of one time apart.  State is kept by shard, so their number must not change between runs.
    """
    orders = valid.select(F.pmod(F.xxhash64(F.floor(F.col("order_id") / NEIGHBOURS)), F.lit(PARTS)).cast("int").alias("part"), "order_id", F.col("arrived_at").alias("at"), "place",
                          "client_id", "symbol", F.col("amount").cast("long").alias("amount"), traded_value().cast("decimal(38,2)").alias("value"), "buy")
    sums = orders.groupBy("part").transformWithStateInPandas(Orders(shards), SUMS, "append", "eventTime", eventTimeColumnName="slot_end")
    leaders = sums.groupBy("board", "shard").transformWithStateInPandas(Clients(k), LEADERS, "append", "eventTime", eventTimeColumnName="slot_end")
    return leaders.groupBy("board").transformWithStateInPandas(Board(k, window_seconds), METRICS, "append", "eventTime", eventTimeColumnName="slot_end")


class BatchSums(Clients):
    """A batch's orders of a share of the clients: the leading clients, the shares traded per second, and the sides.

    Each row that comes to Python costs far more than summing it up, so every order comes once for all metrics.
    """

    def __init__(self, k: int, window_seconds: int):
        super().__init__(k)
        self.window = pd.Timedelta(seconds=window_seconds)

    def recent(self, rows: pd.DataFrame) -> pd.DataFrame:
        """Rows that the window may still hold; those of all shares end at this share's latest order or later."""
        return rows[rows["order_time"] > rows["order_time"].max() - self.window]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        totals, volumes, sides = [], [], Counter()
        for new in rows:
            new["order_time"] = utc(new["order_time"])
            totals.append(new.groupby(["slot_end", "item"], as_index=False).agg(total=("total", "sum"), orders=("buy", "size")))
            volumes.append(self.recent(new).groupby(["order_time", "symbol"], as_index=False).agg(volume=("amount", "sum"), orders=("buy", "size")))
            sides.update(new["buy"].tolist())
        yield from super().handleInputRows(key, iter(totals), timerValues)
        volume = self.recent(pd.concat(volumes)).groupby(["order_time", "symbol"], as_index=False).sum().rename(columns={"order_time": "slot_end"})
        out = [(end, "symbols", json.dumps([(s, str(v), n) for s, v, n in part])) for end, part in by_slot(volume, "symbol", "volume", "orders")]
        out.append((out[-1][0], "sides", json.dumps([(str(buy), "0", n) for buy, n in sides.items()])))
        yield pd.DataFrame(out, columns=["slot_end", "board", "items"]).assign(shard=key[1])[["slot_end", "board", "shard", "items"]]


class LatestBoard(Board):
    """One row per metric and batch; the hour of the symbols ends at the latest order time so far."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows))
        new["slot_end"] = utc(new["slot_end"])
        if key[0] == "clients":
            yield from super().handleInputRows(key, iter([new]), timerValues)
            return
        if key[0] == "sides":
            sides = self.add({}, new["items"])
            out = [("BUYS" if side == "True" else "SELLS", [str(n)]) for side, (_, n) in sides.items()]
        else:
            parts = {part[0]: items[0] for part, items in self.parts.iterator()}
            before = dict(parts)
            for second, items in zip(new["slot_end"].astype(str), new["items"]):
                volumes = self.add({}, [parts.get(second, "[]"), items])
                parts[second] = json.dumps([(symbol, str(volume), n) for symbol, (volume, n) in volumes.items()])
            start = str(pd.Timestamp(max(parts)) - self.window)
            for part in [part for part in parts if part <= start]:
                del parts[part]
            for part in before.keys() - parts.keys():
                self.parts.removeKey((part,))
            for part, items in parts.items():
                if items != before.get(part):
                    self.parts.updateValue((part,), (items,))
            live = self.add({}, parts.values())
            out = [("TOP5STOCKS", sorted(live, key=lambda s: (-live[s][0], s.encode()))[:self.k])]
        yield pd.DataFrame([(new["slot_end"].max(), *row) for row in out], columns=["slot_end", "metric", "items"])


def batch_metrics(orders: DataFrame, shards: int = 8, k: int = 5, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """``slot_end, metric, items`` for every batch of new orders: its sides, the leading clients and symbols.

    ``orders`` is a stream in which every order comes once.  The number of shards must not change between runs.
    """
    parts = orders.select(
        F.lit("clients").alias("board"), F.pmod("client_id", F.lit(shards)).cast("int").alias("shard"), F.current_timestamp().alias("slot_end"),
        F.col("client_id").cast("string").alias("item"), traded_value().cast("decimal(38,2)").alias("total"), "order_time", "symbol",
        F.col("amount").cast("long").alias("amount"), "buy")
    leaders = parts.groupBy("board", "shard").transformWithStateInPandas(BatchSums(k, window_seconds), LEADERS, "append", "none")
    return leaders.groupBy("board").transformWithStateInPandas(LatestBoard(k, window_seconds), METRICS, "append", "none")


TICKS = "arrived_at timestamp"


def tick(spark: SparkSession, work_dir: str, at: str) -> None:
    """Let the metrics of a work folder see that it is ``at`` (UTC): slots that ended before are closed."""
    spark.sql("SELECT CAST(:at AS timestamp) AS arrived_at", {"at": at}).coalesce(1).write.mode("append").parquet(f"{work_dir}/ticks")


def follow_topic(records: DataFrame, work_dir: str, lateness: str = "10 seconds", publish: Callable[[DataFrame, int], None] | None = None,
                 processing_time: str | None = None, **options) -> StreamingQuery:
    """Run :func:`slot_metrics` over a topic's records and keep each batch's rows under ``<work_dir>/metrics``.

    ``records`` has ``arrived_at, line, place``.  Records more than ``lateness`` behind the latest one
    may find their slot closed, and are then left out.  ``publish`` gets every batch's rows, at least once.  Calling
    again with the same folder goes on where the last run ended.
    """
    spark = records.sparkSession
    # The folder must be there before it can be followed.
    spark.createDataFrame([], TICKS).write.mode("append").parquet(f"{work_dir}/ticks")
    ticks = spark.readStream.schema(TICKS).parquet(f"{work_dir}/ticks")
    timed = records.unionByName(ticks, allowMissingColumns=True).withWatermark("arrived_at", lateness)
    # Spark moves filters ahead of the watermark unless they read the time, and ticks would never reach it.
    fit = F.coalesce("reject_reason", F.when(F.col("arrived_at").isNull(), "no time")).isNull()
    valid = parse_orders(timed).where(fit).select(*ORDER_COLUMNS, "arrived_at", "place")
    store = ChangelogSink(f"{work_dir}/metrics", single_file=True)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        if publish:
            publish(spark.read.schema(METRICS).parquet(f"{work_dir}/metrics/batch_id={batch_id}"), batch_id)

    return run_stream(slot_metrics(valid, **options), deliver, f"{work_dir}/checkpoint", "append", processing_time)
