"""Binary classification on tables with ``pyspark.ml``.

Rows stay in the JVM: features are assembled by ``VectorAssembler``, the
forest is trained by ``RandomForestClassifier`` and the curve areas come from
``BinaryClassificationEvaluator`` without down-sampling (``numBins=0``), so the
areas are exact rather than binned.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

SEED = 13579


def usable_rows(df: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """Rows with every feature and the label present; the label as a double."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond).withColumn(label, F.col(label).cast("double"))


def assembler(features: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")


def assemble_features(df: DataFrame, features: Sequence[str], id_col: str,
                      label: str = "label") -> DataFrame:
    """id, the features as a dense vector (as an array of doubles) and the label."""
    vec = assembler(features).transform(usable_rows(df, features, label))
    return vec.select(id_col, vector_to_array("features").alias("features"), label)


def hash_fraction(key: Column, seed: int = SEED) -> Column:
    """A uniform number in [0, 1) from the key and seed.

    It depends only on the key's text, so copies of a case land on the same
    side and the split does not change with partitioning, row order or the
    key's integer width (a CSV reader may infer int where Parquet has bigint).
    """
    return F.pmod(F.xxhash64(F.lit(seed), key.cast("string")), F.lit(1 << 30)) / F.lit(float(1 << 30))


SPLIT_BUCKETS = 8192


def split_side(df: DataFrame, key: str, ratio: float = 0.7, seed: int = SEED) -> DataFrame:
    """Add ``side`` = 'train' or 'test' by a seeded hash of the case key.

    Distinct keys are counted in a fixed number of hash buckets, and the cut is the bucket border whose
    share is nearest to ``ratio``, so the share holds for any set of keys large enough to meet it.
    """
    bucket = F.floor(hash_fraction(F.col(key), seed) * SPLIT_BUCKETS).cast("int")
    counts = {r["b"]: r["n"] for r in df.select(key).distinct().groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total, below, cut, error = sum(counts.values()), 0, 0, ratio
    for b in sorted(counts):
        below += counts[b]
        if abs(below / total - ratio) < error:
            cut, error = b + 1, abs(below / total - ratio)
    return df.withColumn("side", F.when(bucket < cut, "train").otherwise("test"))


def forest(trees: int = 3, depth: int = 4, bins: int = 32, seed: int = SEED,
           label: str = "label") -> RandomForestClassifier:
    """Two-class forest: Gini impurity, automatic feature subsets, continuous features."""
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=bins, impurity="gini",
                                  featureSubsetStrategy="auto", seed=seed, labelCol=label,
                                  featuresCol="features")


def train_forest(train: DataFrame, features: Sequence[str], label: str = "label",
                 **params) -> PipelineModel:
    """Fit feature assembly and the forest as one pipeline."""
    return Pipeline(stages=[assembler(features), forest(label=label, **params)]).fit(train)


def predict(model: PipelineModel, df: DataFrame, id_col: str, label: str = "label") -> DataFrame:
    """Score rows: label, predicted class and the class-1 probability."""
    scored = model.transform(df)
    return scored.select(id_col, label, "prediction",
                         vector_to_array("probability")[1].alias("probability"))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label."""
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def _area(scored: DataFrame, metric: str, score: str, label: str) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                       metricName=metric, numBins=0)
    return ev.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                     F.col(label).cast("double").alias(label)))


def area_under_pr(scored: DataFrame, score: str = "score", label: str = "label") -> float:
    """Area under the precision-recall curve (tied scores enter together)."""
    return _area(scored, "areaUnderPR", score, label)


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label") -> float:
    """Area under the ROC curve (tied scores enter together)."""
    return _area(scored, "areaUnderROC", score, label)


def classification_report(cases: DataFrame, features: Sequence[str], id_col: str,
                          label: str = "label", ratio: float = 0.7, seed: int = SEED) -> dict:
    """Split, train, score and evaluate; returns counts, metrics and timings.

    The forest caches its own training input; only the narrow scored test
    rows (id, label, prediction, probability) are persisted, as three
    metrics read them.
    """
    usable = usable_rows(cases, features, label)
    sided = split_side(usable, id_col, ratio, seed)
    train = sided.where(F.col("side") == "train")
    test = sided.where(F.col("side") == "test")
    started = time.perf_counter()
    model = train_forest(train, features, label, seed=seed)
    train_seconds = time.perf_counter() - started
    started = time.perf_counter()
    scored = predict(model, test, id_col, label).persist()
    acc = accuracy(scored, label).first()
    pr = area_under_pr(scored, "probability", label)
    roc = area_under_roc(scored, "probability", label)
    eval_seconds = time.perf_counter() - started
    counts = {r["side"]: r["count"] for r in sided.groupBy("side").count().collect()}
    scored.unpersist()
    log.info("forest trained in %.2f s, evaluated in %.2f s", train_seconds, eval_seconds)
    return {"train_rows": counts.get("train", 0), "test_rows": counts.get("test", 0),
            "accuracy": acc["accuracy"], "area_under_pr": pr, "area_under_roc": roc,
            "train_seconds": train_seconds, "eval_seconds": eval_seconds}


def tune_forest(cases: DataFrame, features: Sequence[str], id_col: str, grid: Sequence[tuple[int, int]],
                label: str = "label", folds: int = 5, seed: int = SEED) -> tuple[list[tuple[int, int, float | None]], PipelineModel]:
    """Cross-validate forests over a grid of (trees, depth) and train the best one on all usable rows.

    Returns ``(trees, depth, mean area under the ROC curve)`` for each combination and the model.  Folds go
    by a seeded hash of the case key, so copies of a case share one.  A fold whose cases all have one label
    can't be scored and is skipped; the area is None if that holds for every fold.  Of equal areas the
    first combination wins.
    """
    usable = usable_rows(cases, features, label)
    ready = assembler(features).transform(usable).select(
        label, "features", F.floor(hash_fraction(F.col(id_col), seed) * folds).cast("int").alias("fold")).persist()
    try:
        seen = ready.groupBy("fold").agg(F.count_distinct(label).alias("labels")).collect()
        scored = [r["fold"] for r in seen if r["labels"] > 1]

        def area(job: tuple[int, int, int]) -> float:
            trees, depth, fold = job
            model = forest(trees, depth, seed=seed, label=label).fit(ready.where(F.col("fold") != fold))
            found = model.transform(ready.where(F.col("fold") == fold)).select(label, vector_to_array("probability")[1].alias("score"))
            return area_under_roc(found, "score", label)

        # The folds are independent Spark jobs; a few at a time keep the executors busy.
        with ThreadPoolExecutor(4) as pool:
            areas = list(pool.map(area, [(*size, fold) for size in grid for fold in scored]))
    finally:
        ready.unpersist()
    means = [sum(part) / len(part) if (part := areas[i * len(scored):(i + 1) * len(scored)]) else None for i in range(len(grid))]
    best = max(range(len(grid)), key=lambda i: (means[i] or 0.0, -i))
    model = train_forest(usable, features, label, trees=grid[best][0], depth=grid[best][1], seed=seed)
    return [(*size, mean) for size, mean in zip(grid, means)], model
