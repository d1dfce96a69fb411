"""Jobs over the trade order feed: validation, stream state and the dashboard.

Stream jobs follow the feed table, one file or a folder of files, as a file
stream, run until all available input is processed and return the
final state read from their sink.  Work folders and checkpoints go under the
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.operators.relational import top_k, top_k_per_group
from quarry.operators.trading import realized_profit
from quarry.session import materialize, scratch_path
from quarry.streaming import jobs, live
from quarry.streaming.dashboard import TradingDashboard, kafka_publisher, metric_payload
from quarry.streaming.orders import first_arrivals, parse_orders, rejected_lines, traded_value, valid_orders
from quarry.streaming.sources import stream_kafka_topic, stream_stored_topic, stream_table_files

FEED = "order_feed"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, FEED)


def order_stream(spark: SparkSession, data_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed table as a stream of (arrived_at, line)."""
    # A file stream takes a folder or a pattern; this pattern matches the table either way.
    return stream_table_files(spark, f"{tables.table_path(data_dir, FEED)[:-1]}[t]", max_files_per_trigger=max_files_per_trigger)


def _valid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_orders(parse_orders(order_stream(spark, data_dir)))


def parsed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per distinct valid order id, with the time of its first arrival."""
    return first_arrivals(valid_orders(parse_orders(_feed(spark, data_dir))))


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery that fails validation, with its arrival time and a reason."""
    return rejected_lines(parse_orders(_feed(spark, data_dir)))


# Validation in DuckDB: the same checks, in the same order, as parse_orders.
_PARSE_SQL = r"""
SELECT arrived_at, line, len(p) AS n_fields,
       try_strptime(p[1], '%Y-%m-%d %H:%M:%S') AS order_time,
       CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN try_cast(p[2] AS BIGINT) END AS order_id,
       CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN try_cast(p[3] AS BIGINT) END AS client_id,
       CASE WHEN p[4] <> '' THEN p[4] END AS symbol,
       CASE WHEN regexp_full_match(p[5], '[+-]?[0-9]+') THEN try_cast(p[5] AS INTEGER) END AS amount,
       CASE WHEN regexp_full_match(p[6], '[+-]?[0-9]{1,16}(\.[0-9]{1,2})?')
            THEN try_cast(p[6] AS DECIMAL(18,2)) END AS price,
       CASE p[7] WHEN 'B' THEN true WHEN 'S' THEN false END AS buy
FROM (SELECT arrived_at, line, string_split(line, ',') AS p FROM order_feed)
"""
_REASON_SQL = """
CASE WHEN n_fields < 7 THEN 'fewer than seven fields'
     WHEN order_time IS NULL THEN 'bad order_time' WHEN order_id IS NULL THEN 'bad order_id'
     WHEN client_id IS NULL THEN 'bad client_id' WHEN symbol IS NULL THEN 'empty symbol'
     WHEN amount IS NULL THEN 'bad amount' WHEN price IS NULL THEN 'bad price'
     WHEN buy IS NULL THEN 'bad side' END
"""
REJECTED_ORDER_LINES_SQL = f"""
SELECT arrived_at, line, reason FROM (SELECT *, {_REASON_SQL} AS reason FROM ({_PARSE_SQL}))
WHERE reason IS NOT NULL
"""
PARSED_ORDERS_SQL = f"""
SELECT DISTINCT ON (order_id) order_time, order_id, client_id, symbol, amount, price, buy, arrived_at
FROM (SELECT *, {_REASON_SQL} AS reason FROM ({_PARSE_SQL})) WHERE reason IS NULL
ORDER BY order_id, arrived_at
"""


def _slot_counts(fresh: DataFrame) -> DataFrame:
    slot = jobs.floor_time(F.col("arrived_at"), jobs.PANE_SECONDS)
    return (fresh.groupBy(slot.alias("slot_start"),
                          F.when(F.col("buy"), "BUYS").otherwise("SELLS").alias("side"))
            .agg(F.count(F.lit(1)).alias("orders")))


_SLOT_COUNTS_DDL = "slot_start timestamp, side string, orders bigint"


def side_counts_per_slot(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         horizon: str | None = None) -> DataFrame:
    """Buy and sell counts per 5-second slot of first arrival.

    Each slot's counts are written to a folder of their own as a single file, for
    those who want one slot.  The result is read from a changelog that holds a
    batch's slots together; a slot that straddles two batches is the sum of its
    two partial counts.  ``horizon`` bounds the redelivery state (see ``jobs.first_deliveries``).
    """
    work = work_dir or scratch_path(spark, "side-counts")
    counts = jobs.ChangelogSink(f"{work}/counts", lambda b: _slot_counts(jobs.fresh_orders(b)))
    folders = jobs.ChangelogSink(f"{work}/batches", folder_per="slot_start")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        counts(batch, batch_id)
        folders(spark.read.schema(_SLOT_COUNTS_DDL).parquet(f"{work}/counts/batch_id={batch_id}"), batch_id)

    # Progress lies beside the counts, so that it never covers a batch without them.
    jobs.run_stream(jobs.first_deliveries(_valid_stream(spark, data_dir), horizon), deliver,
                    f"{work}/counts-checkpoint", output_mode=jobs.first_delivery_mode(horizon))
    changes = jobs.read_changelog(spark, f"{work}/counts", _SLOT_COUNTS_DDL)
    return changes.groupBy("slot_start", "side").agg(F.sum("orders").cast("bigint").alias("orders"))


SIDE_COUNTS_PER_SLOT_SQL = f"""
SELECT make_timestamp(CAST(floor(epoch_us(arrived_at) / 5000000) * 5000000 AS BIGINT)) AS slot_start,
       CASE WHEN buy THEN 'BUYS' ELSE 'SELLS' END AS side, count(*) AS orders
FROM ({PARSED_ORDERS_SQL}) GROUP BY ALL
"""


_TOTALS_DDL = "client_id bigint, total decimal(38,2)"


def _client_totals(spark: SparkSession, data_dir: str, work_dir: str | None,
                   horizon: str | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "client-totals")
    stream = jobs.client_totals(jobs.drop_redeliveries(_valid_stream(spark, data_dir), horizon))
    jobs.run_stream(stream, jobs.ChangelogSink(f"{work}/changes"), f"{work}/checkpoint")
    return jobs.read_latest(spark, f"{work}/changes", _TOTALS_DDL, ["client_id"], ["total"])


def running_client_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          horizon: str | None = None) -> DataFrame:
    """All-time traded value per client, kept as streaming state (update mode).

    ``horizon`` bounds the redelivery state (see ``jobs.drop_redeliveries``).
    """
    return _client_totals(spark, data_dir, work_dir, horizon)


RUNNING_CLIENT_TOTALS_SQL = f"""
SELECT client_id, CAST(sum(amount * price) AS DECIMAL(38,2)) AS total FROM ({PARSED_ORDERS_SQL})
GROUP BY client_id
"""


def top_clients(spark: SparkSession, data_dir: str, k: int = 5, work_dir: str | None = None,
                horizon: str | None = None) -> DataFrame:
    """The k clients with the largest running traded value."""
    totals = _client_totals(spark, data_dir, work_dir, horizon)
    return top_k(totals, [F.col("total").desc(), F.col("client_id")], k).select("rank", "client_id", "total")


TOP_CLIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, client_id) AS INTEGER) AS rank, client_id, total
FROM ({RUNNING_CLIENT_TOTALS_SQL}) ORDER BY total DESC, client_id LIMIT 5
"""


def resumable_client_totals(spark: SparkSession, source_folder: str, work_dir: str,
                            max_files_per_trigger: int = 1, file_glob: str | None = None, state_partitions: int = 8) -> DataFrame:
    """Run the client-total stream over a folder of feed files, resuming from ``work_dir``.

    Progress and state live in ``work_dir``'s checkpoint: calling again after
    new files arrive (or after a stop) continues where the last run ended,
    with no order lost or counted twice.  Intake is capped at
    ``max_files_per_trigger`` files per batch; such small batches get ``state_partitions`` at most.
    """
    feed = stream_table_files(spark, source_folder, file_glob, max_files_per_trigger)
    stream = jobs.client_totals(jobs.drop_redeliveries(valid_orders(parse_orders(feed))))
    jobs.run_stream(stream, jobs.ChangelogSink(f"{work_dir}/changes"), f"{work_dir}/checkpoint", state_partitions=state_partitions)
    return jobs.read_latest(spark, f"{work_dir}/changes", _TOTALS_DDL, ["client_id"], ["total"])


_PANES_DDL = "symbol string, pane_start timestamp, volume bigint, orders bigint"


def _order_time_windows(spark: SparkSession, data_dir: str, work_dir: str | None,
                        horizon: str | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "symbol-volume")
    stream = jobs.pane_volumes(jobs.drop_redeliveries(_valid_stream(spark, data_dir), horizon), "order_time")
    jobs.run_stream(stream, jobs.ChangelogSink(f"{work}/panes"), f"{work}/checkpoint")
    panes = jobs.read_latest(spark, f"{work}/panes", _PANES_DDL, ["symbol", "pane_start"], ["volume", "orders"])
    return jobs.windows_from_panes(materialize(panes, "panes"))


def sliding_symbol_volume(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          horizon: str | None = None) -> DataFrame:
    """Shares per symbol over one-hour windows sliding every 5 seconds, by order time.

    Late orders update their panes whenever they arrive, so every valid order
    counts.  ``horizon`` bounds the redelivery state.
    """
    return _order_time_windows(spark, data_dir, work_dir, horizon)


def _windows_sql(time_col: str) -> str:
    return f"""
WITH e AS (SELECT symbol, amount,
                  CAST(floor(epoch_us({time_col}) / 5000000) * 5000000 AS BIGINT) AS pane_us
           FROM ({PARSED_ORDERS_SQL})),
     w AS (SELECT symbol, amount, make_timestamp(pane_us + k * 5000000) AS window_end
           FROM e, range(1, 721) t(k))
SELECT symbol, window_end - INTERVAL 60 MINUTE AS window_start, window_end, CAST(sum(amount) AS BIGINT) AS volume
FROM w GROUP BY symbol, window_end
"""


SLIDING_SYMBOL_VOLUME_SQL = _windows_sql("order_time")
SLIDING_SYMBOL_VOLUME_BY_ARRIVAL_SQL = _windows_sql("arrived_at")


def sliding_symbol_volume_by_arrival(spark: SparkSession, data_dir: str,
                                     work_dir: str | None = None, horizon: str | None = None) -> DataFrame:
    """The same windows timed by each order's first arrival instead of its order time.

    ``horizon`` bounds the redelivery state (see ``jobs.first_deliveries``).
    """
    work = work_dir or scratch_path(spark, "symbol-volume-arrival")
    sink = jobs.ChangelogSink(f"{work}/panes",
                              lambda b: jobs.pane_volumes(jobs.fresh_orders(b), "arrived_at"))
    jobs.run_stream(jobs.first_deliveries(_valid_stream(spark, data_dir), horizon), sink,
                    f"{work}/checkpoint", output_mode=jobs.first_delivery_mode(horizon))
    changes = jobs.read_changelog(spark, f"{work}/panes", _PANES_DDL)
    panes = changes.groupBy("symbol", "pane_start").agg(F.sum("volume").alias("volume"),
                                                        F.sum("orders").alias("orders"))
    return jobs.windows_from_panes(materialize(panes, "panes"))


def top_symbols(spark: SparkSession, data_dir: str, k: int = 5, work_dir: str | None = None,
                horizon: str | None = None) -> DataFrame:
    """The k symbols with the highest volume in each sliding one-hour window."""
    volumes = _order_time_windows(spark, data_dir, work_dir, horizon)
    ranked = top_k_per_group(volumes, ["window_end"], [F.col("volume").desc(), F.col("symbol")], k)
    return ranked.select("window_end", "rank", "symbol", "volume")


TOP_SYMBOLS_SQL = f"""
SELECT window_end, rank, symbol, volume FROM (
  SELECT window_end, symbol, volume,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY volume DESC, symbol) AS INTEGER) AS rank
  FROM ({SLIDING_SYMBOL_VOLUME_SQL}))
WHERE rank <= 5
"""


def run_dashboard(spark: SparkSession, feed: DataFrame, work_dir: str, publish=None,
                  processing_time: str | None = None, k: int = 5,
                  horizon: str | None = None) -> TradingDashboard:
    """Start the dashboard and the quarantine of rejected lines on one feed stream.

    ``publish`` receives each batch's metrics (e.g. ``kafka_publisher``);
    ``horizon`` bounds the redelivery state (see ``jobs.drop_redeliveries``).
    With ``processing_time`` both queries keep running; their handles are in
    the returned dashboard's ``queries``.
    """
    parsed = parse_orders(feed)
    rejects = (rejected_lines(parsed).writeStream.format("parquet")
               .option("path", f"{work_dir}/rejected")
               .option("checkpointLocation", f"{work_dir}/checkpoint-rejected"))
    dashboard = TradingDashboard(f"{work_dir}/metrics", publish)
    if processing_time:
        quarantine = rejects.trigger(processingTime=processing_time).start()
    else:
        quarantine = rejects.trigger(availableNow=True).start()
        quarantine.awaitTermination()
    orders = jobs.drop_redeliveries(valid_orders(parsed), horizon)
    metrics = jobs.run_stream(live.batch_metrics(orders, k=k), dashboard, f"{work_dir}/checkpoint-dashboard",
                              output_mode="append", processing_time=processing_time)
    dashboard.queries = [quarantine, metrics]
    return dashboard


def trading_dashboard(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None, publish=None, servers: str | None = None,
                      topic: str | None = None, processing_time: str | None = None,
                      run_seconds: float | None = None) -> DataFrame:
    """Per-batch dashboard metrics (metric, items) of the feed.

    By default the job ends when it has consumed what is there.  With ``processing_time`` (say "5
    seconds") it looks for new lines that often, for ``run_seconds`` or until a query fails.  Each
    batch's metrics go to ``publish``, or to the Kafka ``topic`` at ``servers``.
    """
    work = work_dir or scratch_path(spark, "dashboard")
    if publish is None and topic:
        publish = kafka_publisher(servers, topic)
    dashboard = run_dashboard(spark, order_stream(spark, data_dir, max_files_per_trigger), work, publish, processing_time)
    if processing_time:
        dashboard.queries[-1].awaitTermination(run_seconds)
        for query in dashboard.queries:
            query.stop()
    return dashboard.latest_metrics(spark)


TRADING_DASHBOARD_SQL = f"""
WITH o AS ({PARSED_ORDERS_SQL}), t AS (SELECT max(order_time) AS latest FROM o)
SELECT 'BUYS' AS metric, [CAST(count(*) AS VARCHAR)] AS items FROM o WHERE buy HAVING count(*) > 0
UNION ALL
SELECT 'SELLS', [CAST(count(*) AS VARCHAR)] FROM o WHERE NOT buy HAVING count(*) > 0
UNION ALL
SELECT 'TOP5CLIENTS', list(CAST(client_id AS VARCHAR) ORDER BY total DESC, client_id)
FROM (SELECT client_id, sum(amount * price) AS total FROM o GROUP BY client_id
      ORDER BY total DESC, client_id LIMIT 5)
UNION ALL
SELECT 'TOP5STOCKS', list(symbol ORDER BY volume DESC, symbol)
FROM (SELECT symbol, sum(amount) AS volume FROM o, t
      WHERE order_time > latest - INTERVAL 60 MINUTE AND order_time <= latest
      GROUP BY symbol ORDER BY volume DESC, symbol LIMIT 5)
"""


def metric_feed_payload(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """The (key, value) records the dashboard publishes to the metrics topic.

    ``options`` are those of :func:`trading_dashboard`, such as the servers and topic to publish to.
    """
    return metric_payload(trading_dashboard(spark, data_dir, work_dir, **options))


METRIC_FEED_PAYLOAD_SQL = f"SELECT metric AS key, to_json(items) AS value FROM ({TRADING_DASHBOARD_SQL})"


def order_console_preview(spark: SparkSession, data_dir: str, n: int = 10,
                          work_dir: str | None = None) -> DataFrame:
    """Print the first ``n`` parsed records of every batch to the console.

    Only those ``n`` rows reach the driver.  Returns one row per batch with its id and row count.
    """
    work = work_dir or scratch_path(spark, "console-preview")
    parsed = parse_orders(order_stream(spark, data_dir))
    counts = jobs.ChangelogSink(f"{work}/batches", lambda b: b.agg(F.count(F.lit(1)).alias("input_rows")))

    def preview(batch: DataFrame, batch_id: int) -> None:
        batch.limit(n).show(n, truncate=False)
        counts(batch, batch_id)

    jobs.run_stream(parsed, preview, f"{work}/checkpoint", output_mode="append")
    return jobs.read_changelog(spark, f"{work}/batches", "input_rows bigint").select(
        F.col("batch_id").cast("bigint"), "input_rows")


def hourly_traded_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order-time hour and side: orders, shares and traded value of distinct valid orders."""
    orders = parsed_orders(spark, data_dir)
    return (orders.groupBy(F.date_trunc("hour", "order_time").alias("hour"),
                           F.when(F.col("buy"), "BUY").otherwise("SELL").alias("side"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.col("amount").cast("bigint")).alias("shares"),
                 F.sum(traded_value()).cast("decimal(38,2)").alias("value")))


HOURLY_TRADED_VALUE_SQL = f"""
SELECT date_trunc('hour', order_time) AS hour, CASE WHEN buy THEN 'BUY' ELSE 'SELL' END AS side,
       count(*) AS orders, CAST(sum(amount) AS BIGINT) AS shares,
       CAST(sum(amount * price) AS DECIMAL(38,2)) AS value
FROM ({PARSED_ORDERS_SQL}) GROUP BY ALL
"""


def client_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and symbol: shares bought, shares sold and the net position, over distinct valid orders."""
    orders = parsed_orders(spark, data_dir)
    shares = F.col("amount").cast("bigint")
    return (orders.groupBy("client_id", "symbol")
            .agg(F.sum(F.when(F.col("buy"), shares).otherwise(F.lit(0))).alias("bought"),
                 F.sum(F.when(~F.col("buy"), shares).otherwise(F.lit(0))).alias("sold"))
            .withColumn("net", F.col("bought") - F.col("sold")))


CLIENT_NET_POSITIONS_SQL = f"""
SELECT client_id, symbol, bought, sold, bought - sold AS net FROM (
  SELECT client_id, symbol,
         CAST(sum(CASE WHEN buy THEN amount ELSE 0 END) AS BIGINT) AS bought,
         CAST(sum(CASE WHEN NOT buy THEN amount ELSE 0 END) AS BIGINT) AS sold
  FROM ({PARSED_ORDERS_SQL}) GROUP BY client_id, symbol)
"""


def symbol_daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and order date: orders, shares and the volume-weighted average price."""
    orders = parsed_orders(spark, data_dir)
    shares = F.col("amount").cast("bigint")
    daily = (orders.groupBy("symbol", F.to_date("order_time").alias("trade_date"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum(shares).alias("shares"),
                  F.sum(traded_value()).alias("_value")))
    vwap = F.try_divide(F.col("_value").cast("double"), F.col("shares").cast("double"))
    return daily.select("symbol", "trade_date", "orders", "shares",
                        F.when(F.col("shares") != 0, vwap).alias("vwap"))


SYMBOL_DAILY_VWAP_SQL = f"""
SELECT symbol, CAST(order_time AS DATE) AS trade_date, count(*) AS orders, CAST(sum(amount) AS BIGINT) AS shares,
       CAST(sum(amount * price) AS DOUBLE) / CAST(NULLIF(sum(amount), 0) AS DOUBLE) AS vwap
FROM ({PARSED_ORDERS_SQL}) GROUP BY ALL
"""


def symbol_session_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and order date: first, last, highest and lowest price of distinct valid orders.

    First and last follow order time, ties broken by order id.
    """
    orders = parsed_orders(spark, data_dir)
    when = F.struct("order_time", "order_id")
    return (orders.groupBy("symbol", F.to_date("order_time").alias("trade_date"))
            .agg(F.min_by("price", when).alias("first_price"), F.max_by("price", when).alias("last_price"),
                 F.max("price").alias("high"), F.min("price").alias("low")))


SYMBOL_SESSION_PRICES_SQL = f"""
SELECT symbol, CAST(order_time AS DATE) AS trade_date,
       arg_min(price, (order_time, order_id)) AS first_price, arg_max(price, (order_time, order_id)) AS last_price,
       max(price) AS high, min(price) AS low
FROM ({PARSED_ORDERS_SQL}) GROUP BY ALL
"""


def client_realized_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each client earned per symbol by first-in-first-out matching, and what is still open."""
    return realized_profit(parsed_orders(spark, data_dir))


CLIENT_REALIZED_PROFIT_SQL = f"""
WITH o AS (SELECT *, sum(amount) OVER (PARTITION BY client_id, symbol, buy ORDER BY order_time, order_id) - amount AS before
           FROM ({PARSED_ORDERS_SQL}) WHERE amount > 0),
     t AS (SELECT client_id, symbol, coalesce(sum(amount) FILTER (buy), 0) AS b, coalesce(sum(amount) FILTER (NOT buy), 0) AS s
           FROM o GROUP BY ALL),
     m AS (SELECT o.*, b, s, greatest(0, least(amount, least(b, s) - before)) AS m FROM o JOIN t USING (client_id, symbol))
SELECT client_id, symbol, CAST(least(b, s) AS BIGINT) AS matched_shares,
       CAST(sum(CASE WHEN buy THEN -m ELSE m END * price) AS DECIMAL(38,2)) AS profit, CAST(b - s AS BIGINT) AS open_shares,
       CAST(sum((amount - m) * price) AS DECIMAL(38,2)) AS open_value
FROM m GROUP BY client_id, symbol, b, s
"""


def live_trading_metrics(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None,
                         servers: str | None = None, metrics_topic: str | None = None, publish=None) -> DataFrame:
    """Follow the order topic and publish metrics for every 5-second slot of record time.

    Per slot with an order: its buys and sells, the clients with the largest traded value so far, and the
    symbols with the most shares in the hour before the slot's end.  The job ends when it has read what is
    there and closed the last slots; rows go to ``publish`` or to the Kafka topic ``metrics_topic`` as well.
    :func:`follow_live_topic` keeps running instead.
    """
    work = work_dir or scratch_path(spark, "live-metrics")
    if publish is None and metrics_topic:
        publish = kafka_publisher(servers, metrics_topic)
    records = stream_stored_topic(spark, f"{tables.table_path(data_dir, 'order_topic')[:-1]}[t]", max_files_per_trigger)
    if max_files_per_trigger:
        # A tick in the first of several batches would close the slots of records that are still to come.
        live.follow_topic(records, work, publish=publish)
    latest = tables.load(spark, data_dir, "order_topic").agg(F.max("record_time") + F.expr("interval 1 minute")).first()[0]
    if latest is not None:
        live.tick(spark, work, str(latest))
    live.follow_topic(records, work, publish=publish)
    return jobs.read_changelog(spark, f"{work}/metrics", live.METRICS).select("slot_end", "metric", "items")


def follow_live_topic(spark: SparkSession, servers: str, topic: str, metrics_topic: str, work_dir: str, partitions: int,
                      max_per_partition: int = 10_000):
    """Take new orders from a Kafka topic every 5 seconds and publish the slots' metrics until stopped."""
    records = stream_kafka_topic(spark, servers, topic, partitions, max_per_partition)
    return live.follow_topic(records, work_dir, publish=kafka_publisher(servers, metrics_topic), processing_time="5 seconds")


# Running totals of all clients at every slot, and the orders of the hour before it.
LIVE_TRADING_METRICS_SQL = f"""
WITH o AS (SELECT DISTINCT ON (order_id) order_id, client_id, symbol, amount, amount * price AS value, buy,
                  make_timestamp(CAST(floor(epoch_us(arrived_at) / 5000000) * 5000000 + 5000000 AS BIGINT)) AS slot_end
           FROM (SELECT *, {_REASON_SQL} AS reason
                 FROM ({_PARSE_SQL.replace("SELECT arrived_at, line, len(p)", "SELECT arrived_at, line, record_offset, len(p)").replace(
                     "SELECT arrived_at, line, string_split(line, ',') AS p FROM order_feed",
                     "SELECT record_time AS arrived_at, value AS line, record_offset, string_split(value, ',') AS p FROM order_topic")}))
           WHERE line IS NOT NULL AND reason IS NULL ORDER BY order_id, arrived_at, record_offset),
     s AS (SELECT DISTINCT slot_end FROM o),
     c AS (SELECT s.slot_end, client_id, sum(value) AS total FROM s JOIN o ON o.slot_end <= s.slot_end GROUP BY ALL),
     v AS (SELECT s.slot_end, symbol, sum(amount) AS volume
           FROM s JOIN o ON o.slot_end <= s.slot_end AND o.slot_end > s.slot_end - INTERVAL 60 MINUTE GROUP BY ALL)
SELECT slot_end, CASE WHEN buy THEN 'BUYS' ELSE 'SELLS' END AS metric, [CAST(count(*) AS VARCHAR)] AS items FROM o GROUP BY slot_end, buy
UNION ALL
SELECT slot_end, 'TOP5CLIENTS', list(CAST(client_id AS VARCHAR) ORDER BY total DESC, client_id)
FROM (SELECT *, row_number() OVER (PARTITION BY slot_end ORDER BY total DESC, client_id) AS n FROM c) WHERE n <= 5 GROUP BY slot_end
UNION ALL
SELECT slot_end, 'TOP5STOCKS', list(symbol ORDER BY volume DESC, symbol)
FROM (SELECT *, row_number() OVER (PARTITION BY slot_end ORDER BY volume DESC, symbol) AS n FROM v) WHERE n <= 5 GROUP BY slot_end
"""
