import pytest
from pyspark.sql import functions as F

from quarry.sources import files


def test_key_list_strips_and_dedups(spark, tmp_path):
    path = tmp_path / "members.txt"
    # made-up member list for the test: a tab-padded repeat, a blank line, a carriage return
    path.write_text("a\n\ta\n\n  \nb \r\nB\n")
    got = sorted(r["login"] for r in files.scan_key_list(spark, str(path)).collect())
    assert got == ["B", "a", "b"]


def test_delimited_lines_keep_fields(spark, tmp_path):
    df = spark.createDataFrame([("a", None, "b,c")], "x string, y string, z string")
    target = str(tmp_path / "out")
    files.write_delimited(df, target, "#")
    assert [r[0] for r in spark.read.text(target).collect()] == ["a##b,c"]
    files.write_delimited(df, target, "#")
    assert spark.read.text(target).count() == 1


def test_scan_delimited_short_lines(spark, tmp_path):
    path = tmp_path / "rows.txt"
    # made-up lines for the test: a trailing empty field and a short line
    path.write_text("1#x#\n2\n")
    rows = files.scan_delimited(spark, str(path), "#", ["a", "b", "c"]).collect()
    assert [tuple(r) for r in rows] == [("1", "x", ""), ("2", None, None)]


def test_write_format_refuses_existing_path(spark, tmp_path):
    df = spark.range(3)
    target = str(tmp_path / "t")
    files.write_format(df, target, "orc")
    with pytest.raises(Exception):
        files.write_format(df, target, "orc")
    with pytest.raises(ValueError):
        files.write_format(df, str(tmp_path / "u"), "xml")


def test_csv_with_header_infers_numbers(spark, tmp_path):
    path = tmp_path / "cases.csv"
    # made-up labelled cases for the test, one number quoted
    path.write_text('id,f1,label\n1,0.5,0\n2,"1.5",1\n')
    df = files.scan_csv(spark, str(path))
    assert dict(df.dtypes) == {"id": "int", "f1": "double", "label": "int"}


def test_json_inferred_nested_schema(spark, tmp_path):
    path = tmp_path / "events.json"
    # made-up events for the test, one with a NULL actor
    path.write_text('{"type": "PushEvent", "actor": {"login": "u7"}}\n{"type": "WatchEvent", "actor": null}\n')
    df = files.scan_json(spark, str(path))
    assert [r["login"] for r in df.select("actor.login").collect()] == ["u7", None]


def test_sql_query_over_views(spark):
    df = files.sql_query(spark, "SELECT count(*) AS n FROM nums WHERE id > 1", nums=spark.range(5))
    assert df.first()["n"] == 3


def test_literal_table(spark):
    df = files.literal_table(spark, [(1, "a")], "id int, v string")
    assert df.collect()[0]["v"] == "a"


def test_rollup_null_key_is_not_a_subtotal(spark):
    from quarry.operators.relational import grouping_counts
    df = spark.createDataFrame([(1, None), (1, "a")], "k int, v string")
    rows = {(r["v"], r["grouping_id"]): r["count"] for r in grouping_counts(df, ["k", "v"], "rollup").collect()}
    assert rows == {(None, 0): 1, ("a", 0): 1, (None, 1): 2, (None, 3): 2}


def test_aggregate_by_key_both_spellings(spark):
    from quarry.operators.relational import aggregate_by_key
    df = spark.createDataFrame([(1, 3), (1, 5), (None, 2)], "k int, score int")
    by_map = {r["k"]: r["max_score"] for r in aggregate_by_key(df, ["k"], {"score": "max"}).collect()}
    by_expr = {r["k"]: r["best"] for r in aggregate_by_key(df, ["k"], [F.max("score").alias("best")]).collect()}
    assert by_map == by_expr == {1: 5, None: 2}


def test_write_table_beside_an_orphaned_folder(spark):
    import os
    warehouse = spark.conf.get("spark.sql.warehouse.dir").replace("file:", "")
    orphan = os.path.join(warehouse, "orphaned_table")
    os.makedirs(orphan, exist_ok=True)
    with open(os.path.join(orphan, "left-by-another-session.txt"), "w") as f:
        f.write("kept")
    files.write_table(spark.range(4), "orphaned_table")
    assert spark.table("orphaned_table").count() == 4
    assert os.path.exists(os.path.join(orphan, "left-by-another-session.txt"))
    files.write_table(spark.range(2), "orphaned_table")
    assert spark.table("orphaned_table").count() == 2


def test_declared_table_schemas_match_the_files(spark, odd, sf0001):
    from quarry import tables
    for data_dir in (odd, sf0001):
        for name, schema in tables.KNOWN_SCHEMAS.items():
            inferred = spark.read.parquet(tables.table_path(data_dir, name)).schema
            assert [(f.name, f.dataType) for f in inferred] == [(f.name, f.dataType) for f in schema], name


def test_strict_ingest_rejects_unparsable_values(spark, tmp_path):
    from quarry import tables
    from quarry.sources import ingest
    path = tmp_path / "votes.txt"
    # made-up vote lines for the test; the vote type of the second is not a number
    path.write_text("900~42~2~2024-01-06 00:00:00.0\n901~42~up~2024-01-06 00:00:00.0\n")
    with pytest.raises(Exception):
        ingest.ingest_strict(spark, str(path), "~", tables.VOTE_SCHEMA).collect()
