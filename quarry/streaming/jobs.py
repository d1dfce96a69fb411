"""Stateful order-stream jobs.

* Redeliveries are dropped with Spark's own keyed state (``dropDuplicates`` on
  the order id), or, where the first arrival time matters, with a keyed
  aggregation that keeps the earliest delivery of each order.
* Running client totals are a streaming aggregation in update mode.
* A one-hour window sliding every five seconds is not computed by exploding
  each order into 720 windows: orders are summed into 5-second panes by the
  stream, and the windows are assembled from panes afterwards.
* Results leave the stream through ``foreachBatch`` into a changelog folder
  with one sub-folder per batch id, overwritten on replay, so a restarted
  query does not double-count.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.orders import ORDER_COLUMNS, traded_value

STATE_CHANGES_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
PANE_SECONDS = 5
WINDOW_SECONDS = 3600


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, scales with keys).

    A batch saves its changes to the state, and only now and then a whole copy.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    if spark.conf.get(STATE_CHANGES_KEY, None) is None:
        spark.conf.set(STATE_CHANGES_KEY, "true")


def drop_redeliveries(valid: DataFrame, horizon: str | None = None) -> DataFrame:
    """One row per order id across the whole stream.

    Without ``horizon`` every order id stays in state (exact for any delay).
    With ``horizon`` (e.g. '10 minutes') ids are forgotten once the arrival-time
    watermark passes them, which bounds state when redeliveries are known to
    arrive within that delay.
    """
    if horizon:
        return valid.withWatermark("arrived_at", horizon).dropDuplicatesWithinWatermark(["order_id"])
    return valid.dropDuplicates(["order_id"])


def first_delivery_mode(horizon: str | None = None) -> str:
    """The output mode that :func:`first_deliveries` needs."""
    return "append" if horizon else "update"


def first_deliveries(valid: DataFrame, horizon: str | None = None) -> DataFrame:
    """Streaming aggregation keeping the earliest delivery of each order id.

    Without ``horizon`` every order id stays in state.  Each batch emits
    (update mode) every order id it touched, with the batch time of the
    order's first and latest sighting; :func:`fresh_orders` keeps those first
    seen in the current batch.  The batch time is the micro-batch's own
    timestamp, kept in the checkpoint, so a replayed batch sees the same value
    and later batches see later ones.

    With ``horizon`` (e.g. '10 minutes') deliveries of one order that arrive
    within the horizon of each other form one session window; a session is
    emitted once (append mode) when the arrival-time watermark passes it, and
    its state is then dropped, so state stays bounded.  Orders are published
    one horizon late, and a copy arriving after a longer gap counts again.
    """
    first = F.min(F.struct("arrived_at", *[c for c in ORDER_COLUMNS if c != "order_id"]))
    if horizon:
        sessions = (valid.withWatermark("arrived_at", horizon)
                    .groupBy("order_id", F.session_window("arrived_at", horizon))
                    .agg(first.alias("_first")))
        stamp = F.current_timestamp()
        return sessions.select("order_id", "_first", stamp.alias("_first_batch"),
                               stamp.alias("_last_batch"))
    stamped = valid.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy("order_id").agg(first.alias("_first"),
                                          F.min("_batch_time").alias("_first_batch"),
                                          F.max("_batch_time").alias("_last_batch"))


def fresh_orders(batch: DataFrame) -> DataFrame:
    """Inside ``foreachBatch``: orders seen for the first time in this batch."""
    fresh = batch.where(F.col("_first_batch") == F.col("_last_batch"))
    return fresh.select(*[F.col("order_id") if c == "order_id" else F.col(f"_first.{c}").alias(c)
                          for c in ORDER_COLUMNS], F.col("_first.arrived_at").alias("arrived_at"))


def client_totals(orders: DataFrame) -> DataFrame:
    """Traded value (amount x price) per client; buys and sells both add."""
    return orders.groupBy("client_id").agg(F.sum(traded_value()).alias("total"))


def floor_time(col: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long slot holding a timestamp (UTC epoch aligned)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000)) * seconds)


def pane_volumes(orders: DataFrame, time_col: str, pane_seconds: int = PANE_SECONDS) -> DataFrame:
    """Shares and orders per symbol and pane of ``time_col`` (a streaming-friendly aggregation)."""
    return (orders.groupBy(F.window(time_col, f"{pane_seconds} seconds").alias("_pane"), "symbol")
            .agg(F.sum("amount").alias("volume"), F.count(F.lit(1)).alias("orders"))
            .select("symbol", F.col("_pane.start").alias("pane_start"), "volume", "orders"))


def _pane_slots(panes: DataFrame, slide_us: int) -> DataFrame:
    slot = F.floor(F.unix_micros("pane_start") / F.lit(slide_us)).cast("bigint")
    return panes.select("symbol", slot.alias("slot"), "volume", "orders")


def _windows_by_expansion(p: DataFrame, n: int) -> DataFrame:
    """Direct method: each pane added to the n windows holding it, summed per end."""
    ends = p.select("symbol", "volume", "orders",
                    F.explode(F.sequence(F.col("slot") + 1, F.col("slot") + n)).alias("_end"))
    return ends.groupBy("symbol", "_end").agg(F.sum("volume").alias("_v"), F.sum("orders").alias("_c"))


def _windows_by_sweep(p: DataFrame, n: int) -> DataFrame:
    """Sweep line: a pane at slot s adds its volume from end slot s + 1 and removes it at s + n + 1.

    Between consecutive event slots the window sums are constant, so each
    constant segment is expanded straight into output rows.  Running sums are
    taken per (symbol, bucket of n slots), at most 2n + 1 event slots per
    group however many orders arrive; what earlier buckets leave active is
    carried in by a running sum over each symbol's buckets (one row per bucket).
    """
    slot, volume, orders = F.col("slot"), F.col("volume"), F.col("orders")
    events = p.select("symbol", F.inline(F.array(
        F.struct((slot + 1).alias("t"), volume.alias("dv"), orders.alias("dc")),
        F.struct((slot + n + 1).alias("t"), (-volume).alias("dv"), (-orders).alias("dc"))))
    ).withColumn("b", F.floor(F.col("t") / n))
    per_bucket = events.groupBy("symbol", "b").agg(F.sum("dv").alias("bv"), F.sum("dc").alias("bc"))
    earlier = Window.partitionBy("symbol").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("symbol", "b", F.coalesce(F.sum("bv").over(earlier), F.lit(0)).alias("cv"),
                              F.coalesce(F.sum("bc").over(earlier), F.lit(0)).alias("cc"))
    starts = carry.select("symbol", (F.col("b") * n).alias("t"), F.lit(0).cast("bigint").alias("dv"),
                          F.lit(0).cast("bigint").alias("dc"), "b")
    points = (events.unionByName(starts).groupBy("symbol", "b", "t")
              .agg(F.sum("dv").alias("dv"), F.sum("dc").alias("dc")))
    order = Window.partitionBy("symbol", "b").orderBy("t")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    run = points.join(carry, ["symbol", "b"]).select(
        "symbol", "t",
        (F.col("cv") + F.sum("dv").over(upto)).alias("_v"),
        (F.col("cc") + F.sum("dc").over(upto)).alias("_c"),
        F.coalesce(F.lead("t").over(order), (F.col("b") + 1) * n).alias("_next"))
    live = run.where(F.col("_c") > 0)
    return live.select("symbol", "_v", "_c", F.explode(F.sequence("t", F.col("_next") - 1)).alias("_end"))


def windows_from_panes(panes: DataFrame, length_seconds: int = WINDOW_SECONDS,
                       slide_seconds: int = PANE_SECONDS, method: str = "sweep") -> DataFrame:
    """Sliding-window volumes [end - length, end) for every end on the slide grid.

    ``panes`` holds (symbol, pane_start, volume, orders) with slide-sized
    panes.  Only windows holding at least one order appear.  ``sweep`` (the
    default) does work in proportion to panes plus output rows; ``expand``
    adds each pane to all n = length / slide windows holding it (n x panes
    rows before aggregation) and serves as a simple cross-check.
    """
    if length_seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")
    n = length_seconds // slide_seconds
    slide_us = slide_seconds * 1_000_000
    p = _pane_slots(panes, slide_us)
    build = {"expand": _windows_by_expansion, "sweep": _windows_by_sweep}[method]
    sums = build(p, n)
    end = F.timestamp_micros(F.col("_end") * F.lit(slide_us))
    return (sums.where(F.col("_c") > 0)
            .select("symbol", (end - F.make_interval(secs=F.lit(length_seconds))).alias("window_start"),
                    end.alias("window_end"), F.col("_v").cast("bigint").alias("volume")))


class ChangelogSink:
    """``foreachBatch`` target writing each batch's rows to ``<path>/batch_id=<n>``.

    A replayed batch overwrites its own folder, so the folder always holds
    exactly one copy of every committed batch.  ``fmt`` is any file format;
    with ``text`` the columns are joined by ``sep`` into one line per row.
    ``single_file`` writes each batch as one file (for small per-batch results);
    ``folder_per`` writes one folder with a single file for each value of a column.
    """

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 single_file: bool = False, fmt: str = "parquet", sep: str = ",",
                 folder_per: str | None = None):
        self.path = path.rstrip("/")
        self.transform = transform
        self.single_file = single_file
        self.fmt = fmt
        self.sep = sep
        self.folder_per = folder_per

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch) if self.transform else batch
        if self.fmt == "text":
            fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in out.columns]
            out = out.select(F.concat_ws(self.sep, *fields).alias("value"))
        if self.single_file:
            # Merging partitions instead would run the steps before this one in a single task as well.
            out = out.repartition(1)
        if self.folder_per:
            # With a number given, Spark doesn't merge small partitions, and all cores write folders.
            out = out.repartition(int(out.sparkSession.conf.get("spark.sql.shuffle.partitions")), self.folder_per)
        writer = out.write.partitionBy(self.folder_per) if self.folder_per else out.write
        writer.mode("overwrite").format(self.fmt).save(f"{self.path}/batch_id={batch_id}")


def read_changelog(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """All batches of a changelog folder, with their ``batch_id`` column."""
    schema = f"{schema_ddl}, batch_id int"
    tasks = spark.conf.get(LISTING_TASKS_KEY)
    try:
        # By default each folder is listed by a task of its own, up to 10,000, which costs more than the listing.
        spark.conf.set(LISTING_TASKS_KEY, min(int(tasks), 4 * spark.sparkContext.defaultParallelism))
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch_id=*")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
    finally:
        spark.conf.set(LISTING_TASKS_KEY, tasks)


def latest_per_key(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Final state from an update-mode changelog: each key's value in its last batch."""
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return changes.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v)
                                                                        for v in values])


def _snapshots(spark: SparkSession, path: str) -> list[int]:
    """Batch ids covered by the snapshots of a changelog folder, oldest first."""
    try:
        listed = spark.read.parquet(f"{path}/snapshots").inputFiles()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return []
        raise
    found = (re.search(r"/upto=(\d+)/", name) for name in listed)
    return sorted({int(m.group(1)) for m in found if m})


def read_latest(spark: SparkSession, path: str, schema_ddl: str, keys: Sequence[str],
                values: Sequence[str], upto_batch: int | None = None) -> DataFrame:
    """Each key's latest values, from the newest snapshot plus only the batches after it."""
    changes = read_changelog(spark, path, schema_ddl)
    if upto_batch is not None:
        changes = changes.where(F.col("batch_id") <= upto_batch)
    covered = [b for b in _snapshots(spark, path) if upto_batch is None or b <= upto_batch]
    if covered:
        base = spark.read.schema(schema_ddl).parquet(f"{path}/snapshots/upto={covered[-1]}")
        changes = base.withColumn("batch_id", F.lit(-1)).unionByName(
            changes.where(F.col("batch_id") > covered[-1]))
    return latest_per_key(changes, keys, values)


def compact_changelog(spark: SparkSession, path: str, schema_ddl: str, keys: Sequence[str],
                      values: Sequence[str]) -> int | None:
    """Write a snapshot of each key's latest values; later reads start from it.

    For an update-mode changelog of a long-running query, reads then cost the
    snapshot plus the batches since, not the whole history.  The snapshot
    goes to a new folder named after the last batch it covers and no batch
    folder is touched.  Returns that batch id (None for an empty changelog).
    """
    last = read_changelog(spark, path, schema_ddl).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    covered = _snapshots(spark, path)
    if covered and covered[-1] >= last:
        return covered[-1]
    latest = read_latest(spark, path, schema_ddl, keys, values, upto_batch=last)
    latest.write.mode("errorifexists").parquet(f"{path}/snapshots/upto={last}")
    return last


def run_stream(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update", processing_time: str | None = None,
               query_name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query with a checkpoint.

    With ``processing_time`` (e.g. '5 seconds') the query keeps running and
    is returned; without it, everything available now is processed in capped
    batches and the call returns when the query has finished.

    Every batch opens and saves each partition of the state, so a query with small batches wants few:
    ``state_partitions`` is their largest number.  A checkpoint keeps the number it began with.
    """
    spark = stream.sparkSession
    use_rocksdb_state(spark)
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        # A query copies the session's settings when it starts.
        spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), state_partitions or int(partitions)))
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    if not processing_time:
        query.awaitTermination()
    return query
