"""Profits, sessions, similar titles, baskets, scores and tuned forests: against SQL and on hand-made rows."""

import datetime as dt
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry import tables
from quarry.operators import activity as activity_ops
from quarry.operators import ml, retail as retail_ops
from quarry.operators.forum import similar_titles
from quarry.operators.relational import totals_before
from quarry.operators.trading import realized_profit
from quarry.plans import activity, classification, forum, retail, trading
from tests.oracle import assert_same_rows

CASES = [(trading, "client_realized_profit"), (activity, "activity_sessions"), (forum, "duplicate_questions"),
         (retail, "products_bought_together"), (retail, "customer_value_scores")]


@pytest.mark.parametrize("module,name", CASES)
def test_matches_sql(spark, odd, module, name):
    assert_same_rows(getattr(module, name)(spark, odd), odd, getattr(module, name.upper() + "_SQL"))


def test_totals_before_spread_a_hot_group(spark):
    rows = spark.range(20_000).select((F.col("id") % 10 == 0).cast("int").alias("g"), F.xxhash64("id").alias("o"), (F.col("id") % 7).alias("v"))
    got = totals_before(rows, ["g"], [F.col("o")], "v", num_partitions=7)
    want = rows.selectExpr("g", "o", "v", "sum(v) over (partition by g order by o) - v as before")
    assert got.exceptAll(want).count() == 0 and got.count() == 20_000


ORDER = "client_id long, symbol string, buy boolean, amount int, price string, order_time timestamp, order_id long"


def orders(spark, rows):
    # made-up orders for the test: (client, side, amount, price), a minute apart
    start = dt.datetime(2026, 3, 2, 14)
    data = [(c, "KX", side == "B", n, p, start + dt.timedelta(minutes=i), i) for i, (c, side, n, p) in enumerate(rows)]
    return spark.createDataFrame(data, ORDER).withColumn("price", F.col("price").cast("decimal(18,2)"))


def test_profit_of_short_sales_and_open_shares(spark):
    rows = [(1, "B", 10, "5.00"), (1, "B", 10, "6.00"), (1, "S", 15, "7.00"), (2, "S", 4, "9.00"), (2, "B", 3, "8.00"), (3, "B", 0, "1.00"), (4, "S", 2, "1.50")]
    got = sorted(map(tuple, realized_profit(orders(spark, rows)).collect()))
    assert got == [(1, "KX", 15, Decimal("25.00"), 5, Decimal("30.00")), (2, "KX", 3, Decimal("3.00"), -1, Decimal("9.00")),
                   (4, "KX", 0, Decimal("0.00"), -2, Decimal("3.00"))]


def test_profit_of_a_hot_client_turns_with_the_sides(spark):
    rows = [(7, "BS"[i * i % 3 == 1], i % 50 + 1, f"{i % 90}.25") for i in range(3000)]
    longs, shorts = [], []
    for _, side, n, price in rows:
        (longs if side == "B" else shorts).extend([Decimal(price)] * n)
    matched = min(len(longs), len(shorts))
    (got,) = realized_profit(orders(spark, rows)).collect()
    assert (got.matched_shares, got.profit) == (matched, sum(shorts[:matched]) - sum(longs[:matched]))
    assert (got.open_shares, got.open_value) == (len(longs) - len(shorts), sum(longs[matched:]) + sum(shorts[matched:]))
    (turned,) = realized_profit(orders(spark, rows).withColumn("buy", ~F.col("buy"))).collect()
    assert (turned.profit, turned.open_shares, turned.open_value) == (-got.profit, -got.open_shares, got.open_value)


def test_a_pause_of_thirty_minutes_ends_a_session(spark):
    # made-up events for the test: seconds after 05:50, around the border of a block of hours
    start = dt.datetime(2026, 1, 5, 5, 50)
    seconds = [0, 1799, 1799, 3599, 7000, 7000 + 1799]
    rows = [(i, ("a",), start + dt.timedelta(seconds=s), "PushEvent" if i % 2 else None, (i % 2,)) for i, s in enumerate(seconds)]
    rows += [rows[0], (50, (None,), start, "PushEvent", (1,)), (51, None, start, "PushEvent", (1,)), (52, ("A",), start, "PushEvent", None)]
    events = spark.createDataFrame(rows, "event_id long, actor struct<login: string>, created_at timestamp, type string, repo struct<id: long>")
    for hours in (1, 6):
        got = sorted((r.login, (r.session_start - start).seconds, (r.session_end - start).seconds, r.events, r.pushes, r.repos)
                     for r in activity_ops.sessions(events, block_hours=hours).collect())
        assert got == [("A", 0, 0, 1, 1, 0), ("a", 0, 1799, 3, 1, 2), ("a", 3599, 3599, 1, 1, 1), ("a", 7000, 8799, 2, 1, 2)]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.7, 1.0])
def test_every_similar_title_is_found(spark, threshold):
    titles = [" ".join(f"W{(i * i * (k + 3) + k) % 11}" for k in range(i % 8)) for i in range(150)]
    titles += ["ÉTÉ  chaud", "chaud\tété été", "a b c d e", "A B C x y", "a b c"] + ["same words here"] * 5
    posts = spark.createDataFrame([(i, t or None, 1, i) for i, t in enumerate(titles)] + [(900, "a b c", 2, 1)], "id long, title string, post_type_id long, words int")
    words = [set(t.lower().split()) for t in titles]
    want = {(a, b): len(words[a] & words[b]) / len(words[a] | words[b]) for a, b in combinations(range(len(titles)), 2) if words[a] and words[b]}
    got = [tuple(r) for r in similar_titles(posts, threshold).collect()]
    assert sorted(got) == sorted((a, b, s) for (a, b), s in want.items() if s >= threshold)


def test_baskets_are_split_without_losing_pairs(spark):
    day = dt.date(2026, 1, 1)
    rows = [(1, day, p, 1) for p in range(40)] + [(2, day, 1, 2), (2, day, 2, 1), (2, day, 3, 0), (2, day, 4, -1), (3, day, 1, 1)]
    txns = spark.createDataFrame(rows + rows, "customer_id long, txn_date date, product_id long, quantity int")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in retail_ops.bought_together(txns, part=7).collect()}
    assert len(got) == 40 * 39 // 2 and got[1, 2] == (2, 3, 2, 1.0) and got[3, 4] == (1, 1, 1, 3.0)


def test_pairs_are_counted_where_they_are_formed(spark, capsys):
    day = dt.date(2026, 1, 1)
    rows = [(c, day, p, 1) for c in range(5) for p in range(c, 60, c + 1)]
    txns = spark.createDataFrame(rows, "customer_id long, txn_date date, product_id long, quantity int")
    found = retail_ops.bought_together(txns)
    found.explain()
    assert "hashpartitioning(product_a" not in capsys.readouterr().out
    assert sorted(found.collect()) == sorted(retail_ops.bought_together(txns, part=9, cell_pairs=50).collect())


def test_equal_customers_get_equal_scores(spark):
    rows = [(c, dt.date(2026, 1, c), "9:15 AM", 1, 1, s) for c, s in enumerate(["10.00", "20.00", "20.00", "40.00", "50.00"], 1)]
    txns = spark.createDataFrame(rows, "customer_id long, txn_date date, txn_time string, product_id long, quantity int, amount string")
    got = sorted(retail_ops.value_scores(txns.withColumn("amount", F.col("amount").cast("decimal(18,2)"))).collect())
    assert [r.money_score for r in got] == [1, 2, 2, 4, 5] and [r.recency_score for r in got] == [1, 2, 3, 4, 5]
    assert {r.frequency_score for r in got} == {1}


def test_the_tuned_forest_loads_and_scores_alike(spark, sf0001, tmp_path):
    path = str(tmp_path / "forest")
    report = classification.forest_tuning(spark, sf0001, trees=(2, 5), depths=(3,), model_path=path)
    rows = report.collect()
    assert len(rows) == 2 and sum(r.best for r in rows) == 1 and report.schema["best"].metadata["model_path"] == path
    assert max(rows, key=lambda r: r.mean_auc).best and all(0.5 < r.mean_auc <= 1 for r in rows)
    cases = ml.usable_rows(tables.load(spark, sf0001, "training_set"), classification.FEATURES)
    best = next(r for r in rows if r.best)
    again = ml.train_forest(cases, classification.FEATURES, trees=best.num_trees, depth=best.max_depth)
    loaded, trained = (ml.predict(m, cases, "sample_id") for m in (PipelineModel.load(path), again))
    assert loaded.exceptAll(trained).count() == 0
