"""Validation and typing of trade order lines (batch and stream alike).

A line holds seven comma-separated fields: order_time ('yyyy-MM-dd HH:mm:ss',
24-hour, UTC), order_id, client_id, symbol, amount (shares), price and side
('B' buy or 'S' sell).  Fields past the seventh are ignored and nothing is
trimmed.  Every check is a column expression, so parsing stays inside
whole-stage code generation and works unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parse import ORDER_TIME_PATTERN, fitting_decimal
from quarry.functions.text import split_literal

ORDER_COLUMNS = ["order_time", "order_id", "client_id", "symbol", "amount", "price", "buy"]
_INTEGER = r"^[+-]?[0-9]+\z"


def _integer(field: Column, type_name: str) -> Column:
    return F.when(field.rlike(_INTEGER), field.try_cast(type_name))


def parse_orders(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the typed order fields and ``reject_reason`` (NULL for a valid line)."""
    parts = split_literal(F.col(line_col), ",")
    field = [F.get(parts, i) for i in range(7)]
    typed = {
        "order_time": F.try_to_timestamp(field[0], F.lit(ORDER_TIME_PATTERN)),
        "order_id": _integer(field[1], "bigint"),
        "client_id": _integer(field[2], "bigint"),
        "symbol": F.when(field[3] != "", field[3]),
        "amount": _integer(field[4], "int"),
        "price": fitting_decimal(field[5], 18, 2),
        "buy": F.when(field[6] == "B", True).when(field[6] == "S", False),
    }
    reason = (F.when(F.size(parts) < 7, "fewer than seven fields")
              .when(typed["order_time"].isNull(), "bad order_time")
              .when(typed["order_id"].isNull(), "bad order_id")
              .when(typed["client_id"].isNull(), "bad client_id")
              .when(typed["symbol"].isNull(), "empty symbol")
              .when(typed["amount"].isNull(), "bad amount")
              .when(typed["price"].isNull(), "bad price")
              .when(typed["buy"].isNull(), "bad side"))
    return feed.withColumns({**typed, "reject_reason": reason})


def valid_orders(parsed: DataFrame) -> DataFrame:
    """Typed valid orders with their arrival time (every delivery)."""
    return parsed.where(F.col("reject_reason").isNull()).select(*ORDER_COLUMNS, "arrived_at")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Deliveries that fail validation: arrival time, the line as received, a reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "arrived_at", "line", F.col("reject_reason").alias("reason"))


def first_arrivals(valid: DataFrame) -> DataFrame:
    """One row per order id: the delivery that arrived first (bounded-input form).

    Redeliveries repeat the line, so the earliest (arrived_at, fields) struct
    is the first delivery; ties are broken by the fields, which keeps the
    result deterministic.
    """
    first = F.min(F.struct("arrived_at", *[c for c in ORDER_COLUMNS if c != "order_id"]))
    return (valid.groupBy("order_id").agg(first.alias("_f"))
            .select(*[F.col("order_id") if c == "order_id" else F.col(f"_f.{c}").alias(c)
                      for c in ORDER_COLUMNS], F.col("_f.arrived_at").alias("arrived_at")))


def traded_value() -> Column:
    """amount x price as an exact decimal."""
    return F.col("amount").cast("decimal(10,0)") * F.col("price")
