"""The trading dashboard: four metrics published on one batch boundary.

Per micro-batch it publishes ``BUYS`` and ``SELLS`` (counts of the batch's new
orders), ``TOP5CLIENTS`` (largest all-time traded value) and ``TOP5STOCKS``
(largest share volume over the 60 minutes ending at the latest order time).

Client totals and the trailing hour of volumes are keyed state of the streaming query, saved with its
progress; a batch reads and writes only the clients that traded in it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

METRIC_DDL = "metric string, items array<string>"


def metric_payload(metrics: DataFrame) -> DataFrame:
    """Records for the metrics topic: key = metric name, value = items as a JSON array."""
    return metrics.select(F.col("metric").alias("key"), F.to_json("items").alias("value"))


def kafka_publisher(servers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """Send each batch's metrics to a Kafka topic (at least once)."""
    def publish(metrics: DataFrame, batch_id: int) -> None:
        (metric_payload(metrics).write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    return publish


class TradingDashboard:
    """``foreachBatch`` target that keeps and publishes the metrics of every batch.

    A replayed batch overwrites its own folder.  Totals and panes are not its business: they lie in the
    state of the query (:func:`quarry.streaming.live.batch_metrics`).
    """

    def __init__(self, metrics_dir: str, publish: Callable[[DataFrame, int], None] | None = None):
        self.metrics_dir = metrics_dir.rstrip("/")
        self.publish = publish
        self.queries: list = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.metrics_dir}/batch_id={batch_id}"
        batch.select("metric", "items").coalesce(1).write.mode("overwrite").parquet(path)
        if self.publish is not None:
            self.publish(batch.sparkSession.read.schema(METRIC_DDL).parquet(path), batch_id)

    def all_metrics(self, spark: SparkSession) -> DataFrame:
        """Every published batch: (batch_id, metric, items)."""
        try:
            return spark.read.option("basePath", self.metrics_dir).parquet(
                f"{self.metrics_dir}/batch_id=*").select("batch_id", "metric", "items")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return spark.createDataFrame([], f"batch_id int, {METRIC_DDL}")
            raise

    def latest_metrics(self, spark: SparkSession) -> DataFrame:
        """The metrics of the most recent batch."""
        all_batches = self.all_metrics(spark)
        last = all_batches.agg(F.max("batch_id")).first()[0]
        return all_batches.where(F.col("batch_id") == F.lit(last)).select("metric", "items")
