"""Hand-made rows with expected results for cases that generated tables rarely hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.parse import fitting_decimal, strict_timestamp, whole_number
from quarry.operators.activity import events_per_type_like, keep_members_broadcast_udf, keep_members_sql_udf
from quarry.operators.ml import split_side
from quarry.operators.relational import cogroup_by_key, positions_within_groups
from quarry.operators.retail import run_promotions, unit_price_stats
from quarry.plans import trading
from quarry.sources.files import read_format, write_format
from quarry.sources.ingest import require_all


def test_positions_do_not_depend_on_exchange_reuse(spark):
    rows = spark.range(200_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"), F.col("id").alias("extra"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = positions_within_groups(rows, ["g"], [F.col("o")], num_partitions=13)
        want = rows.selectExpr("g", "o", "extra", "row_number() over (partition by g order by o) as position")
        assert got.count() == 200_000
        assert got.exceptAll(want.select(got.columns)).count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_missing_values_fail_counts_and_single_columns(spark):
    votes = spark.createDataFrame([(1, 5), (2, None)], "id int, post_id int")
    for use in (lambda d: d.count(), lambda d: d.select("id").collect()):
        with pytest.raises(Exception, match="post_id"):
            use(require_all(votes))
    assert require_all(votes.limit(1)).count() == 1


def test_line_ends_are_not_part_of_numbers(spark):
    text = spark.createDataFrame([("12\r", "2026-01-02 03:04:05.1234567"), (" 12 ", "2026-01-02 03:04:05")], "n string, t string")
    got = text.select(whole_number(F.col("n"), "int"), fitting_decimal(F.col("n")), strict_timestamp(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(None, None, dt.datetime(2026, 1, 2, 3, 4, 5, 123456)), (12, None, dt.datetime(2026, 1, 2, 3, 4, 5))]


def test_backslash_in_a_like_pattern_is_a_character(spark):
    events = spark.createDataFrame([("a\\bc", 1), ("ab", 2)], "type string, event_id long")
    assert [r[0] for r in events_per_type_like(events, "a\\b%").collect()] == ["a\\bc"]


def test_csv_keeps_spaces_and_lines(spark, tmp_path):
    rows = [(" a ", "x"), ("two\nlines", "y")]
    write_format(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "t"), "csv")
    assert sorted(map(tuple, read_format(spark, str(tmp_path / "t"), "csv").collect())) == sorted(rows)


def test_member_functions_are_exact(spark):
    events = spark.createDataFrame([((f"u{i}",),) for i in range(3000)] + [((None,),)], "actor struct<login: string>")
    members = spark.createDataFrame([(f"u{i}",) for i in range(0, 6000, 2)], "login string")
    want = sorted(f"u{i}" for i in range(0, 3000, 2))
    for keep in (keep_members_sql_udf, keep_members_broadcast_udf):
        assert sorted(r.actor.login for r in keep(events, members).collect()) == want


def test_split_share_holds_for_every_block_of_ids(spark):
    for block in range(12):
        side = split_side(spark.range(block * 1000, block * 1000 + 1000).withColumnRenamed("id", "k"), "k")
        assert abs(side.where("side = 'train'").count() / 1000 - 0.7) < 0.02


def test_null_keys_are_a_group_of_their_own(spark):
    left = spark.createDataFrame([(None, 1), (1, 2)], "k int, a int")
    right = spark.createDataFrame([(None, "x"), (2, "y")], "k int, b string")
    got = {r.k: (r.l, r.r) for r in cogroup_by_key(left, right, "k", "a", "b", "l", "r").collect()}
    assert got == {None: ([1], ["x"]), 1: ([2], []), 2: ([], ["y"])}


def test_tiny_unit_prices_are_told_apart(spark):
    rows = [(1, q, "0.01") for q in (1_900_000_000, 2_000_000_000, 2_100_000_000)]
    txns = spark.createDataFrame(rows, "customer_id long, quantity int, amount string").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = unit_price_stats(txns).first()
    assert got.min_unit_price == pytest.approx(0.01 / 2_100_000_000) and got.max_unit_price == pytest.approx(0.01 / 1_900_000_000)


def test_no_transactions_bring_no_rewards(spark):
    empty = spark.createDataFrame([], "txn_date date, txn_time string, customer_id long, product_id long, quantity int, amount decimal(18,2)")
    assert run_promotions(empty).count() == 0


def test_stream_jobs_read_a_feed_of_several_files(spark, odd, tmp_path):
    feed = spark.read.parquet(f"{odd}/order_feed.parquet").limit(600).coalesce(1)
    feed.write.parquet(str(tmp_path / "whole"))
    spark.read.parquet(str(tmp_path / "whole")).repartition(3).write.parquet(str(tmp_path / "parts" / "order_feed.parquet"))
    want = trading.parsed_orders(spark, str(tmp_path / "parts")).count()
    slots = trading.side_counts_per_slot(spark, str(tmp_path / "parts"), str(tmp_path / "work"))
    assert slots.agg(F.sum("orders")).first()[0] == want
    folders = list((tmp_path / "work" / "batches").glob("batch_id=*/slot_start=*"))
    assert len(folders) == slots.select("slot_start").distinct().count()
    assert all(len(list(f.glob("*.parquet"))) == 1 for f in folders)
    assert trading.order_console_preview(spark, str(tmp_path / "parts")).agg(F.sum("input_rows")).first()[0] == 600
