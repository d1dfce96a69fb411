"""Jobs over the labelled training table: features, split, forest and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.operators import ml
from quarry.session import scratch_path
from quarry.sources import files

FEATURES = tables.FEATURE_COLUMNS
ID = "sample_id"


def _cases(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    if csv_path is not None:
        return files.scan_csv(spark, csv_path)
    return tables.load(spark, data_dir, "training_set")


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable row as (sample_id, feature vector f01..f10, label as double)."""
    return ml.assemble_features(_cases(spark, data_dir), FEATURES, ID)


_USABLE = " AND ".join(f"{c} IS NOT NULL" for c in [*FEATURES, "label"])
TRAINING_FEATURES_SQL = f"""
SELECT sample_id, [{', '.join(FEATURES)}]::DOUBLE[] AS features, CAST(label AS DOUBLE) AS label
FROM training_set WHERE {_USABLE}
"""


def train_test_split(spark: SparkSession, data_dir: str, ratio: float = 0.7,
                     seed: int = ml.SEED) -> DataFrame:
    """One row per distinct usable sample: its side, 'train' or 'test'."""
    usable = ml.usable_rows(_cases(spark, data_dir), FEATURES).select(ID).distinct()
    return ml.split_side(usable, ID, ratio, seed)


def forest_predictions(spark: SparkSession, data_dir: str, ratio: float = 0.7,
                       seed: int = ml.SEED) -> DataFrame:
    """Train the forest on the training side and score every usable test row."""
    usable = ml.split_side(ml.usable_rows(_cases(spark, data_dir), FEATURES), ID, ratio, seed)
    model = ml.train_forest(usable.where(F.col("side") == "train"), FEATURES, seed=seed)
    return ml.predict(model, usable.where(F.col("side") == "test"), ID)


def forest_classification_report(spark: SparkSession, data_dir: str, csv_path: str | None = None,
                                 ratio: float = 0.7, seed: int = ml.SEED) -> DataFrame:
    """Split 70/30, train a 3-tree forest, report accuracy and both curve areas.

    ``csv_path`` reads the labelled cases from a headed CSV file instead of the
    table.  Training and evaluation times are logged and kept as metadata of
    the ``accuracy`` column (``train_seconds``, ``eval_seconds``).
    """
    report = ml.classification_report(_cases(spark, data_dir, csv_path), FEATURES, ID,
                                      ratio=ratio, seed=seed)
    result = spark.createDataFrame(
        [(report["train_rows"], report["test_rows"], report["accuracy"],
          report["area_under_pr"], report["area_under_roc"])],
        "train_rows bigint, test_rows bigint, accuracy double, area_under_pr double, "
        "area_under_roc double")
    timings = {"train_seconds": round(report["train_seconds"], 3),
               "eval_seconds": round(report["eval_seconds"], 3)}
    return result.withMetadata("accuracy", timings)


def _built_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with f01, f02 and label, scored by a fixed logistic formula of f01 - f02."""
    cases = ml.usable_rows(_cases(spark, data_dir), ["f01", "f02"])
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("f01") - F.col("f02"))))
    return cases.select(score.alias("score"), "label",
                        F.when(score >= 0.5, 1.0).otherwise(0.0).alias("prediction"))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a fixed logistic score of f01 - f02 against the label."""
    return ml.accuracy(_built_scores(spark, data_dir))


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the precision-recall curve of the fixed logistic score."""
    value = ml.area_under_pr(_built_scores(spark, data_dir))
    return spark.createDataFrame([(value,)], "area_under_pr double")


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the fixed logistic score."""
    value = ml.area_under_roc(_built_scores(spark, data_dir))
    return spark.createDataFrame([(value,)], "area_under_roc double")


_SCORES_SQL = """
SELECT 1.0 / (1.0 + exp(-(f01 - f02))) AS score, CAST(label AS DOUBLE) AS label
FROM training_set WHERE f01 IS NOT NULL AND f02 IS NOT NULL AND label IS NOT NULL
"""
PREDICTION_ACCURACY_SQL = f"""
SELECT count(*) AS rows,
       avg(CASE WHEN (CASE WHEN score >= 0.5 THEN 1.0 ELSE 0.0 END) = label THEN 1.0 ELSE 0.0 END)
         AS accuracy
FROM ({_SCORES_SQL})
"""
# Cumulative true and false positives at each distinct score, high to low.
_CURVE_SQL = f"""
WITH s AS ({_SCORES_SQL}),
     g AS (SELECT score, sum(label) AS tp, sum(1 - label) AS fp FROM s GROUP BY score),
     c AS (SELECT score, sum(tp) OVER (ORDER BY score DESC) AS ctp,
                  sum(fp) OVER (ORDER BY score DESC) AS cfp FROM g),
     t AS (SELECT sum(label) AS pos, sum(1 - label) AS neg FROM s)
"""
AREA_UNDER_ROC_SQL = f"""
{_CURVE_SQL},
     p AS (SELECT 0.0 AS x, 0.0 AS y, -2.0 AS k
           UNION ALL SELECT cfp / neg, ctp / pos, -score FROM c, t),
     d AS (SELECT x, y, lag(x) OVER (ORDER BY k) AS px, lag(y) OVER (ORDER BY k) AS py FROM p)
SELECT sum((x - px) * (y + py) / 2) AS area_under_roc FROM d WHERE px IS NOT NULL
"""
AREA_UNDER_PR_SQL = f"""
{_CURVE_SQL},
     q AS (SELECT score, ctp / pos AS r, ctp / (ctp + cfp) AS pr FROM c, t),
     p AS (SELECT 0.0 AS r, (SELECT pr FROM q ORDER BY score DESC LIMIT 1) AS pr, -1.0 AS k
           UNION ALL SELECT r, pr, -score FROM q),
     d AS (SELECT r, pr, lag(r) OVER (ORDER BY k) AS pr_r, lag(pr) OVER (ORDER BY k) AS pr_p FROM p)
SELECT sum((r - pr_r) * (pr + pr_p) / 2) AS area_under_pr FROM d WHERE pr_r IS NOT NULL
"""


def forest_tuning(spark: SparkSession, data_dir: str, trees: tuple[int, ...] = (3, 20), depths: tuple[int, ...] = (4, 8),
                  model_path: str | None = None) -> DataFrame:
    """Choose the forest's size and depth by cross-validation, and save the best model trained on all rows.

    The model goes to ``model_path``, which must not exist yet, or to a new folder in the shared scratch
    space; the ``best`` column's metadata names the folder (``model_path``).  ``PipelineModel.load`` reads it.
    """
    path = model_path or scratch_path(spark, "forest")
    areas, model = ml.tune_forest(_cases(spark, data_dir), FEATURES, ID, [(t, d) for t in trees for d in depths])
    model.save(path)
    top = max(range(len(areas)), key=lambda i: (areas[i][2] or 0.0, -i))
    rows = spark.createDataFrame([(*row, i == top) for i, row in enumerate(areas)],
                                 "num_trees int, max_depth int, mean_auc double, best boolean")
    return rows.withMetadata("best", {"model_path": path})
