import pytest
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.plans import classification as cls
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["training_features", "prediction_accuracy", "area_under_pr",
                                  "area_under_roc"])
def test_matches_sql(spark, odd, name):
    assert_same_rows(getattr(cls, name)(spark, odd), odd, getattr(cls, name.upper() + "_SQL"))


def test_hand_made_areas(spark):
    # 3 true positives, 1 false negative, 2 false positives, 4 true negatives (hard scores)
    rows = [(1.0, 1.0)] * 3 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 4
    df = spark.createDataFrame(rows, "score double, label double")
    assert ml.area_under_pr(df) == pytest.approx(0.575)
    assert ml.area_under_roc(df) == pytest.approx(0.70833, abs=1e-4)


def test_split_keeps_copies_together_and_is_stable(spark, sf001):
    split = cls.train_test_split(spark, sf001)
    assert split.groupBy("sample_id").count().where("count > 1").count() == 0
    again = cls.train_test_split(spark, sf001)
    assert split.exceptAll(again).count() == 0


def test_split_share_on_many_samples(spark):
    df = spark.range(20000).withColumnRenamed("id", "sample_id")
    share = ml.split_side(df, "sample_id").agg(F.avg((F.col("side") == "train").cast("double"))).first()[0]
    assert abs(share - 0.7) <= 0.02


def test_report_invariants(spark, sf001):
    from quarry import tables
    report = cls.forest_classification_report(spark, sf001)
    timings = report.schema["accuracy"].metadata
    assert timings["train_seconds"] > 0 and timings["eval_seconds"] > 0
    (r,) = report.collect()
    usable = ml.usable_rows(tables.load(spark, sf001, "training_set"), cls.FEATURES).count()
    assert r.train_rows + r.test_rows == usable
    if usable >= 1000:
        assert 0.27 <= r.test_rows / usable <= 0.33
    assert 0.0 <= r.area_under_pr <= 1.0 and r.area_under_roc >= 0.7


def test_predictions_beat_majority(spark, sf001):
    pred = cls.forest_predictions(spark, sf001)
    stats = pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
                     F.avg("label").alias("pos")).first()
    assert stats.acc >= max(stats.pos, 1 - stats.pos)
    assert pred.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0


def test_report_from_headed_csv(spark, odd, tmp_path):
    from quarry import tables
    path = str(tmp_path / "cases")
    tables.load(spark, odd, "training_set").write.option("header", True).csv(path)
    (r,) = cls.forest_classification_report(spark, odd, csv_path=path).collect()
    assert r.train_rows + r.test_rows > 0
