import pytest

from quarry import cli


def test_resolve_names_a_job():
    from quarry.plans import retail
    assert cli.resolve("retail.daily_sales") is retail.daily_sales
    with pytest.raises(SystemExit):
        cli.resolve("retail")
    with pytest.raises(SystemExit):
        cli.resolve("retail._purchases")
    with pytest.raises(SystemExit):
        cli.resolve("retail.scratch_path")


def test_runs_a_job_and_writes(spark, sf0001, tmp_path):
    target = str(tmp_path / "out")
    cli.main(["activity.top_pushers", sf0001, "--output", target, "--format", "json", "--param", "k=3"])
    rows = spark.read.json(target).collect()
    assert len(rows) == 3 and sorted(r["rank"] for r in rows) == [1, 2, 3]
