"""Operators over typed trade orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import totals_before


def realized_profit(orders: DataFrame) -> DataFrame:
    """What each client earned per symbol, first bought against first sold, and what is still open.

    The n-th share sold is matched with the n-th share bought, so of both sides exactly the first
    ``least(bought, sold)`` shares are matched.  The profit is what the matched sold shares brought less what
    the matched bought ones cost; no share range has to be joined with another.  How much of an order is
    matched follows from the shares that stand before it, which :func:`totals_before` finds without gathering
    a busy client in one task.  Orders of no shares or fewer are left out.
    """
    keys = ["client_id", "symbol"]
    shares = F.col("amount").cast("bigint")
    traded = orders.where("amount > 0").select(*keys, "buy", "order_time", "order_id", shares.alias("shares"), "price")
    sides = traded.groupBy(*keys).agg(F.sum(F.when(F.col("buy"), F.col("shares")).otherwise(0)).alias("bought"),
                                      F.sum(F.when(F.col("buy"), 0).otherwise(F.col("shares"))).alias("sold"))
    placed = totals_before(traded, [*keys, "buy"], [F.col("order_time"), F.col("order_id")], "shares")
    matched = F.greatest(F.lit(0), F.least("shares", F.least("bought", "sold") - F.col("before"))).cast("decimal(10,0)")
    split = placed.join(sides, keys).select(
        *keys, "bought", "sold", (matched * F.col("price") * F.when(F.col("buy"), -1).otherwise(1)).alias("gain"),
        ((F.col("shares").cast("decimal(10,0)") - matched) * F.col("price")).alias("left"))
    return split.groupBy(*keys, "bought", "sold").agg(F.sum("gain").alias("profit"), F.sum("left").alias("open_value")).select(
        *keys, F.least("bought", "sold").alias("matched_shares"), F.col("profit").cast("decimal(38,2)").alias("profit"),
        (F.col("bought") - F.col("sold")).alias("open_shares"), F.col("open_value").cast("decimal(38,2)").alias("open_value"))
