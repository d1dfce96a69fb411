import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators import retail as ops
from quarry.plans import retail
from tests.oracle import assert_same_rows

CASES = [
    ("promotion_run", False), ("promotion_export_lines", False), ("most_frequent_customer", True),
    ("top_spender", True), ("discounted_purchases", False), ("gift_rows", False),
    ("customer_baskets", False), ("baskets_after_gifts", False), ("customer_lookup", False),
    ("distinct_customers", False), ("txns_per_customer", False), ("spend_per_customer", False),
    ("customer_price_stats", False), ("product_sales", True), ("product_sales_all", False),
    ("unsold_products", False), ("product_cogroup", False), ("zip_padded_purchases", False),
    ("purchases_compacted_write", False),
]
SQL = {"purchases_compacted_write": retail.PURCHASES_SQL}


@pytest.mark.parametrize("name,ordered", CASES)
def test_matches_sql(spark, odd, name, ordered):
    df = getattr(retail, name)(spark, odd)
    sql = SQL.get(name) or getattr(retail, name.upper() + "_SQL")
    assert_same_rows(df, odd, sql, ordered=ordered)


def test_approx_distinct_within_bound(spark, odd, sf001):
    for d in (odd, sf001):
        est = retail.distinct_customers_approx(spark, d).first()["customers"]
        exact = retail.distinct_customers(spark, d).first()["customers"]
        assert abs(est - exact) <= 0.05 * exact


def test_compacted_write_file_count(spark, odd, tmp_path):
    target = str(tmp_path / "out")
    assert retail.purchases_compacted_write(spark, odd, n_files=5, output_path=target).count() > 0
    data_files = [p for p in glob.glob(os.path.join(target, "*")) if os.path.basename(p).startswith("part-")]
    assert len(data_files) == 5


def _txns(spark, rows):
    return spark.createDataFrame(
        [(None, "9:15 AM", c, p, q, Decimal(a)) for c, p, q, a in rows],
        "txn_date date, txn_time string, customer_id bigint, product_id bigint, quantity int, amount decimal(18,2)")


def test_discount_and_gift_examples(spark):
    df = _txns(spark, [(1, 25, 1, "100.00"), (1, 25, 2, "100.00"), (2, 81, 4, "1.00"),
                       (2, 81, 5, "1.00"), (2, 81, 10, "1.00")])
    amounts = [r["amount"] for r in ops.apply_discount(df).collect()][:2]
    assert amounts == [Decimal("100.0000"), Decimal("95.0000")]
    gifts = ops.add_gift_rows(df).where(F.col("product_id") == 70).count()
    assert gifts == 2


def test_price_stats_example(spark):
    df = _txns(spark, [(7, 1, 2, "10.00"), (7, 2, 1, "8.00"), (8, 3, 0, "0.00")])
    rows = {r["customer_id"]: r for r in ops.unit_price_stats(df).collect()}
    r = rows[7]
    assert (r.min_unit_price, r.max_unit_price, r.total_quantity, r.total_amount, r.avg_unit_price) == (
        5.0, 8.0, 3, Decimal("18.00"), 6.0)
    assert rows[8].min_unit_price is None and rows[8].avg_unit_price is None


def test_ties_go_to_lowest_customer(spark):
    df = _txns(spark, [(9, 1, 1, "1.00"), (3, 1, 1, "1.00"), (9, 2, 1, "1.00"), (3, 2, 1, "1.00")])
    per = df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("txns"))
    assert ops.best_customer(per, "txns").first()["customer_id"] == 3


def test_zip_example(spark):
    # left ids 1..10 in groups 0..9; right n1..n8 in groups 1-4 and 6-9
    from quarry.operators.relational import zip_padded
    left = spark.createDataFrame([(g, str(g + 1)) for g in range(10)], "g int, v string")
    groups = [1, 2, 3, 4, 6, 7, 8, 9]
    right = spark.createDataFrame([(g, f"n{i + 1}") for i, g in enumerate(groups)], "g int, v string")
    out = zip_padded(left, right, ["g"], [F.col("v")], [F.col("v")], "v", "v", "-1", "empty")
    pairs = [r["pair"] for r in out.orderBy("g").collect()]
    assert pairs == ["1-empty", "2-n1", "3-n2", "4-n3", "5-n4", "6-empty", "7-n5", "8-n6", "9-n7", "10-n8"]
