"""Retail operators: promotion rules, customer rewards and sales summaries.

Money stays decimal throughout; a discount keeps the four decimals that the
multiplication produces instead of rounding.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.session import materialize
from quarry.tables import PURCHASE_COLUMNS

PROMO_AMOUNT = "decimal(22,4)"


def apply_discount(txns: DataFrame, product: int = 25, min_quantity_exclusive: int = 1,
                   factor: Decimal | str = Decimal("0.95")) -> DataFrame:
    """Multiply the line amount by ``factor`` where product and quantity qualify."""
    cond = (F.col("product_id") == F.lit(product)) & (F.col("quantity") > F.lit(min_quantity_exclusive))
    discounted = (F.col("amount") * F.lit(Decimal(str(factor)))).cast(PROMO_AMOUNT)
    return txns.withColumn("amount", F.when(cond, discounted)
                           .otherwise(F.col("amount").cast(PROMO_AMOUNT)))


def add_gift_rows(txns: DataFrame, trigger_product: int = 81, min_quantity: int = 5,
                  gift_product: int = 70) -> DataFrame:
    """Keep every row and add one free gift row after each qualifying row.

    Written as a generator over a one- or two-element array, so the input is
    scanned once and no union or shuffle is needed.
    """
    cond = (F.col("product_id") == F.lit(trigger_product)) & (F.col("quantity") >= F.lit(min_quantity))
    amount_type = txns.schema["amount"].dataType
    row = F.struct(*[F.col(c) for c in PURCHASE_COLUMNS])
    gift = F.struct(F.col("txn_date"), F.col("txn_time"), F.col("customer_id"),
                    F.lit(gift_product).cast("bigint").alias("product_id"),
                    F.lit(1).cast("int").alias("quantity"),
                    F.lit(0).cast(amount_type).alias("amount"))
    return txns.select(F.inline(F.when(cond, F.array(row, gift)).otherwise(F.array(row))))


def customer_activity(txns: DataFrame) -> DataFrame:
    """Rows and summed amount per customer (one partial aggregation)."""
    return txns.groupBy("customer_id").agg(F.count(F.lit(1)).alias("txns"),
                                           F.sum("amount").alias("total"))


def best_customer(per_customer: DataFrame, measure: str) -> DataFrame:
    """The customer with the largest ``measure``; ties go to the lowest id."""
    return per_customer.orderBy(F.col(measure).desc(), F.col("customer_id").asc()).limit(1)


def reward_rows(per_customer: DataFrame, products: dict[str, int], reward_date: dt.date | str,
                reward_time: str, amount_type: str = PROMO_AMOUNT) -> DataFrame:
    """A free line for the best customer by each measure (``products``: measure to product), all from one aggregate."""
    best = per_customer.agg(*[F.max(F.struct(measure, (-F.col("customer_id")).alias("c"))).alias(f"_{measure}") for measure in products])
    lines = F.array(*[F.struct((-F.col(f"_{measure}.c")).alias("customer_id"), F.lit(product).cast("bigint").alias("product_id"))
                      for measure, product in products.items()])
    return best.select(F.inline(lines)).where("customer_id is not null").select(
        F.lit(str(reward_date)).cast("date").alias("txn_date"), F.lit(reward_time).alias("txn_time"), "customer_id", "product_id",
        F.lit(1).cast("int").alias("quantity"), F.lit(0).cast(amount_type).alias("amount"))


def run_promotions(txns: DataFrame, reward_date: dt.date | str = "2026-03-31",
                   reward_time: str = "11:59 PM", frequent_reward: int = 4,
                   spender_reward: int = 63) -> DataFrame:
    """Discount, gifts and the two customer rewards over all transactions.

    The most frequent customer is counted on the original rows; the top
    spender is summed after the discount and gifts.  Gift rows carry amount 0,
    so both winners come from one aggregation over the discounted rows.
    """
    discounted = apply_discount(txns)
    promoted = add_gift_rows(discounted)
    rewards = reward_rows(customer_activity(discounted), {"txns": frequent_reward, "total": spender_reward}, reward_date, reward_time)
    return promoted.unionByName(rewards)


def unit_price_stats(txns: DataFrame) -> DataFrame:
    """Per customer: cheapest and dearest unit price, totals and average unit price.

    A unit price is the quotient of two whole numbers, cents and quantity times 100, rounded once, so
    larger prices never compare as smaller; quantity 0 gives no unit price.
    """
    cents = (F.col("amount") * 100).cast("double")
    priced = txns.select("customer_id", "quantity", "amount",
                         F.when(F.col("quantity") != 0, F.try_divide(cents, F.col("quantity").cast("double") * 100)).alias("_unit"))
    stats = priced.groupBy("customer_id").agg(
        F.min("_unit").alias("min_unit_price"),
        F.max("_unit").alias("max_unit_price"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        F.sum("amount").alias("total_amount"))
    avg = F.try_divide(F.col("total_amount").cast("double"), F.col("total_quantity").cast("double"))
    return stats.select("customer_id", "min_unit_price", "max_unit_price", "total_quantity",
                        "total_amount",
                        F.when(F.col("total_quantity") != 0, avg).alias("avg_unit_price"))


def sales_totals(txns: DataFrame) -> DataFrame:
    return txns.groupBy("product_id").agg(F.sum("amount").alias("total_amount"))


def in_date_range(txns: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    cond: Column = F.lit(True)
    if start is not None:
        cond = cond & (F.col("txn_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("txn_date") <= F.lit(end).cast("date"))
    return txns.where(cond)


def baskets(txns: DataFrame) -> DataFrame:
    """Each customer's product ids, one entry per row, sorted ascending."""
    return rel.sorted_list_per_key(txns, "customer_id", "product_id", "product_ids")


def month_rows(txns: DataFrame, month: str) -> DataFrame:
    """Rows whose txn_date falls in the month 'yyyy-MM'."""
    start = F.lit(f"{month}-01").cast("date")
    return txns.where((F.col("txn_date") >= start) & (F.col("txn_date") < F.add_months(start, 1)))


def zip_months(txns: DataFrame, first: str = "2026-01", second: str = "2026-02") -> DataFrame:
    """Pair each customer's n-th purchase of one month with the n-th of another."""
    order = [F.col("txn_date"), F.col("txn_time"), F.col("product_id"), F.col("amount")]
    return rel.zip_padded(month_rows(txns, first), month_rows(txns, second), ["customer_id"],
                          order, order, "product_id", "product_id", "-1", "empty")


def bought_together(txns: DataFrame, part: int = 1000, cell_pairs: int = 1_000_000) -> DataFrame:
    """Products that share baskets, and how much more often than chance.

    A basket is what one customer bought on one day, each product once; returns and zero quantities put
    nothing in.  Large baskets have far more pairs than products, so products travel and pairs don't:
    products are dealt into groups, and one task forms and counts all pairs between two groups.  There are
    as many groups as keep about ``cell_pairs`` pairs between two of them, and ``part`` products of a basket in one.
    """
    basket, cell = ["customer_id", "txn_date"], ["low", "high"]
    items = materialize(txns.where("quantity > 0 and customer_id is not null and txn_date is not null")
                        .select(*basket, "product_id").distinct(), "baskets")
    n = F.col("n").cast("double")
    baskets, largest, pairs = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)), F.max("n"), F.sum(n * (n - 1) / 2)).first()
    groups = max(1, math.ceil((largest or 0) / part), math.ceil(math.sqrt(2 * (pairs or 0) / cell_pairs)))
    group = F.pmod(F.xxhash64("product_id"), F.lit(groups)).cast("int")
    alone = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # A product goes only where its basket has others for it to meet.
    others = items.groupBy(*basket).agg(F.collect_set(group).alias("groups"), F.count(F.lit(1)).alias("size")).where("size > 1")
    dealt = (items.join(alone, "product_id").join(others, basket)
             .select(*basket, F.struct("product_id", "n").alias("product"), group.alias("own"), F.explode("groups").alias("other"))
             .select(*basket, "product", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    sides = dealt.repartition(groups * (groups + 1) // 2, *cell).groupBy(*cell, *basket).agg(
        *(F.collect_list(F.when(F.col("own") == F.col(side), F.col("product"))).alias(f"{side}_products") for side in cell))
    met = (sides.select(*cell, F.explode("low_products").alias("x"), "high_products").select(*cell, "x", F.explode("high_products").alias("y"))
           .where("low < high or x.product_id < y.product_id").select(*cell, F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
    counted = met.groupBy(*cell, *(F.col(f"{side}.{name}").alias(f"{to}_{side}") for name, to in (("product_id", "product"), ("n", "baskets"))
                                   for side in ("a", "b"))).agg(F.count(F.lit(1)).alias("baskets_both"))
    lift = F.col("baskets_both").cast("double") * baskets / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return counted.select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))


def value_scores(txns: DataFrame, levels: int = 5) -> DataFrame:
    """Score every customer from 1 to ``levels`` by last purchase, number of visits and money spent.

    A score tells which part of all customers has a smaller value, so equal values score alike.  Customers
    are counted per value, and the counts are summed up over ranges of values in parallel; no task ranks all.
    """
    customers = materialize(txns.groupBy("customer_id").agg(
        F.max("txn_date").alias("last_purchase"), F.count_distinct("txn_date").alias("visits"),
        F.sum("amount").cast("decimal(28,2)").alias("spent")), "customers")
    measures = {"recency_score": F.unix_date("last_purchase"), "frequency_score": F.col("visits"), "money_score": F.col("spent")}
    values = customers.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("score"), measure.cast("decimal(28,2)").alias("value")) for name, measure in measures.items()])).alias("m"))
    counted = values.groupBy("m.score", "m.value").agg(F.count(F.lit(1)).alias("n"))
    below = materialize(rel.totals_before(counted, ["score"], [F.col("value")], "n", "below"), "below")
    total = customers.count()
    for name, measure in measures.items():
        level = (F.floor(F.col("below") * levels / F.lit(total)) + 1).cast("int")
        scored = below.where(F.col("score") == name).select(F.col("value").alias("_value"), level.alias(name))
        customers = customers.join(scored, measure.cast("decimal(28,2)") == F.col("_value")).drop("_value")
    return customers
