"""Plan-level properties and equivalences between jobs."""

import contextlib
import io
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry import tables
from quarry.operators import relational as rel
from quarry.operators import retail as retail_ops
from quarry.plans import activity, classification, forum, retail, trading
from tests.oracle import spark_rows

BUILT_IN = [
    (activity, ["roster_logins", "activity_event_counts", "pushes_per_login", "top_pushers",
                "member_events", "event_type_like", "member_commit_counts"]),
    (forum, ["post_export_fields", "unanswered_questions", "view_score_ratio", "unescaped_posts",
             "post_rollup_counts", "post_cube_counts", "owner_score_gap", "owner_question_neighbors",
             "top_questions_per_owner", "question_tag_counts", "posts_with_votes", "votes_by_type_per_post"]),
    (retail, ["discounted_purchases", "gift_rows", "customer_baskets", "customer_price_stats",
              "product_sales", "unsold_products", "product_cogroup", "zip_padded_purchases",
              "most_frequent_customer", "top_spender", "customer_lookup", "daily_sales"]),
    (classification, ["training_features", "train_test_split", "prediction_accuracy"]),
    (trading, ["parsed_orders", "rejected_order_lines", "hourly_traded_value"]),
]
CASES = [(m, n) for m, names in BUILT_IN for n in names]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_no_python_and_no_global_window(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    assert "EvalPython" not in plan
    if _has_global_window(plan):
        assert "TakeOrderedAndProject" in plan or "GlobalLimit" in plan, name


def _has_global_window(plan: str) -> bool:
    """True when some window has no partition key (its spec starts with a sort order)."""
    for match in re.finditer(r"windowspecdefinition\(([^,]*)", plan):
        first = match.group(1)
        if " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe"):
            return True
    return False


def test_global_window_detection(spark, sf0001):
    assert _has_global_window(_plan(activity.top_pushers(spark, sf0001)))
    assert not _has_global_window(_plan(forum.top_questions_per_owner(spark, sf0001)))


def test_unsold_equals_null_totals(spark, odd):
    unsold = Counter(spark_rows(retail.unsold_products(spark, odd)))
    null_rows = retail.product_sales_all(spark, odd).where(F.col("total_amount").isNull()).drop("total_amount")
    assert unsold == Counter(spark_rows(null_rows)) and len(unsold) > 0


def test_member_filters_are_equal(spark, odd):
    plain = Counter(spark_rows(activity.member_events(spark, odd)))
    assert plain == Counter(spark_rows(activity.member_events_sql_udf(spark, odd)))
    assert plain == Counter(spark_rows(activity.member_events_broadcast_udf(spark, odd)))


def test_results_survive_repartition(spark, odd):
    txns = tables.load(spark, odd, "purchases")
    shuffled = txns.repartition(17, "amount")
    for op in (retail_ops.baskets, retail_ops.unit_price_stats,
               lambda t: retail_ops.add_gift_rows(retail_ops.apply_discount(t)), retail_ops.zip_months):
        assert Counter(spark_rows(op(txns))) == Counter(spark_rows(op(shuffled)))
    posts = tables.load(spark, odd, "posts")
    keys = ["owner_user_id", "tags", "post_type_id"]
    assert Counter(spark_rows(rel.grouping_counts(posts, keys, "cube"))) == Counter(
        spark_rows(rel.grouping_counts(posts.repartition(5), keys, "cube")))


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(activity.pushes_per_login(spark, sf0001))
    assert "EqualTo(type,PushEvent)" in plan
    assert "ReadSchema: struct<event_id:bigint,type:string,actor:struct<login:string>>" in plan
    plan = _plan(forum.owner_range_posts(spark, sf0001))
    assert "GreaterThanOrEqual(owner_user_id,13)" in plan and "LessThanOrEqual(owner_user_id,15)" in plan
    plan = _plan(retail.customer_lookup(spark, sf0001, customer_id=53))
    assert "EqualTo(customer_id,53)" in plan


def test_top_k_per_owner_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(forum.top_questions_per_owner(spark, sf0001))
    head = plan.split("\n\n")[0]
    assert head.count("WindowGroupLimit") == 2


def test_every_job_is_documented():
    import inspect
    for module in (activity, classification, forum, retail, trading):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                assert (fn.__doc__ or "").strip(), f"{module.__name__}.{name}"
