"""Jobs over the shop's transactions and catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.operators import relational as rel
from quarry.operators import retail
from quarry.session import scratch_path
from quarry.sources import files


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "purchases")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "products")


PROMO_SCHEMA_DDL = ("txn_date DATE, txn_time STRING, customer_id BIGINT, product_id BIGINT, "
                    "quantity INT, amount DECIMAL(22,4)")


def _read_export(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    fields = files.split_fields(lines, "#", ["txn_date", "txn_time", "customer_id", "product_id",
                                             "quantity", "amount"])
    return fields.select(F.col("txn_date").cast("date"), "txn_time",
                         F.col("customer_id").cast("bigint"), F.col("product_id").cast("bigint"),
                         F.col("quantity").cast("int"), F.col("amount").cast("decimal(22,4)"))


def promotion_run(spark: SparkSession, data_dir: str, reward_date: str = "2026-03-31",
                  reward_time: str = "11:59 PM", export_path: str | None = None) -> DataFrame:
    """Apply discount, gift and the two rewards, export '#'-joined lines and return the rows.

    The export folder is overwritten; the rows returned are read back from it.
    """
    rows = retail.run_promotions(_purchases(spark, data_dir), reward_date, reward_time)
    path = export_path or scratch_path(spark, "promotion-export")
    files.write_delimited(rows, path, "#")
    return _read_export(spark, path)


# Discounted rows, gift rows and the two rewards in DuckDB.
_DISCOUNTED_SQL = """
SELECT txn_date, txn_time, customer_id, product_id, quantity,
       CASE WHEN product_id = 25 AND quantity > 1 THEN CAST(amount * 0.95 AS DECIMAL(22,4))
            ELSE CAST(amount AS DECIMAL(22,4)) END AS amount
FROM purchases
"""
_GIFTS_SQL = f"""
SELECT txn_date, txn_time, customer_id, 70::BIGINT AS product_id, 1 AS quantity,
       CAST(0 AS DECIMAL(22,4)) AS amount
FROM purchases WHERE product_id = 81 AND quantity >= 5
"""
DISCOUNTED_PURCHASES_SQL = _DISCOUNTED_SQL
_PER_CUSTOMER_SQL = f"""
SELECT customer_id, count(*) AS txns, sum(amount) AS total FROM ({_DISCOUNTED_SQL}) GROUP BY customer_id
"""
MOST_FREQUENT_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS txns FROM purchases GROUP BY customer_id
ORDER BY txns DESC, customer_id LIMIT 1
"""
TOP_SPENDER_SQL = f"""
SELECT customer_id, CAST(total AS DECIMAL(32,4)) AS total FROM ({_PER_CUSTOMER_SQL})
ORDER BY total DESC, customer_id LIMIT 1
"""
PROMOTION_RUN_SQL = f"""
{_DISCOUNTED_SQL}
UNION ALL {_GIFTS_SQL}
UNION ALL SELECT DATE '2026-03-31', '11:59 PM', customer_id, 4, 1, CAST(0 AS DECIMAL(22,4))
          FROM ({MOST_FREQUENT_CUSTOMER_SQL})
UNION ALL SELECT DATE '2026-03-31', '11:59 PM', customer_id, 63, 1, CAST(0 AS DECIMAL(22,4))
          FROM ({TOP_SPENDER_SQL})
"""
PROMOTION_EXPORT_LINES_SQL = f"""
SELECT strftime(txn_date, '%Y-%m-%d') || '#' || txn_time || '#' || customer_id || '#' || product_id
       || '#' || quantity || '#' || CAST(amount AS VARCHAR) AS line
FROM ({PROMOTION_RUN_SQL})
"""


def promotion_export_lines(spark: SparkSession, data_dir: str,
                           export_path: str | None = None) -> DataFrame:
    """The promoted transactions written as '#'-delimited text lines, read back."""
    rows = retail.run_promotions(_purchases(spark, data_dir))
    path = export_path or scratch_path(spark, "promotion-lines")
    files.write_delimited(rows, path, "#")
    return spark.read.text(path).withColumnRenamed("value", "line")


def most_frequent_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer with the most transaction rows; ties go to the lowest id."""
    per_customer = _purchases(spark, data_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txns"))
    return retail.best_customer(per_customer, "txns")


def top_spender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer with the largest total after discount and gift rules; ties go to the lowest id."""
    promoted = retail.add_gift_rows(retail.apply_discount(_purchases(spark, data_dir)))
    per_customer = promoted.groupBy("customer_id").agg(F.sum("amount").alias("total"))
    return retail.best_customer(per_customer, "total")


def discounted_purchases(spark: SparkSession, data_dir: str, product: int = 25,
                         min_quantity: int = 1, factor: str = "0.95") -> DataFrame:
    """Transactions with the percentage discount applied where product and quantity qualify."""
    return retail.apply_discount(_purchases(spark, data_dir), product, min_quantity, factor)


def gift_rows(spark: SparkSession, data_dir: str, trigger_product: int = 81,
              min_quantity: int = 5, gift_product: int = 70) -> DataFrame:
    """Transactions plus one free gift row after each bulk purchase of the trigger product."""
    return retail.add_gift_rows(_purchases(spark, data_dir), trigger_product, min_quantity,
                                gift_product)


GIFT_ROWS_SQL = """
SELECT * FROM purchases
UNION ALL
SELECT txn_date, txn_time, customer_id, 70::BIGINT, 1, CAST(0 AS DECIMAL(18,2))
FROM purchases WHERE product_id = 81 AND quantity >= 5
"""


def customer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's product ids, one entry per row, sorted."""
    return retail.baskets(_purchases(spark, data_dir))


CUSTOMER_BASKETS_SQL = """
SELECT customer_id, list(product_id ORDER BY product_id) AS product_ids FROM purchases GROUP BY customer_id
"""


def baskets_after_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's product ids after the gift rule, before rewards."""
    return retail.baskets(retail.add_gift_rows(retail.apply_discount(_purchases(spark, data_dir))))


BASKETS_AFTER_GIFTS_SQL = f"""
SELECT customer_id, list(product_id ORDER BY product_id) AS product_ids
FROM (SELECT customer_id, product_id FROM purchases
      UNION ALL SELECT customer_id, product_id FROM ({_GIFTS_SQL}))
GROUP BY customer_id
"""


def customer_lookup(spark: SparkSession, data_dir: str, customer_id: int | None = None) -> DataFrame:
    """Every transaction of one customer; by default the one with the most rows.

    A given id is a filter pushed to the scan.  The default winner is a
    one-row DataFrame (``limit(1)``), so broadcasting it is safe.
    """
    txns = _purchases(spark, data_dir)
    if customer_id is not None:
        return txns.where(F.col("customer_id") == F.lit(customer_id))
    winner = most_frequent_customer(spark, data_dir).select("customer_id")
    return txns.join(F.broadcast(winner), "customer_id", "left_semi").select(*tables.PURCHASE_COLUMNS)


CUSTOMER_LOOKUP_SQL = f"""
SELECT * FROM purchases WHERE customer_id = (SELECT customer_id FROM ({MOST_FREQUENT_CUSTOMER_SQL}))
"""


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct customers."""
    return _purchases(spark, data_dir).agg(F.count_distinct("customer_id").alias("customers"))


DISTINCT_CUSTOMERS_SQL = "SELECT count(DISTINCT customer_id) AS customers FROM purchases"


def distinct_customers_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers (relative standard deviation ``rsd``).

    Each task builds a fixed-size sketch and only sketches are shuffled, so
    memory does not grow with the number of customers.
    """
    return _purchases(spark, data_dir).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))


def txns_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows per customer."""
    return _purchases(spark, data_dir).groupBy("customer_id").agg(F.count(F.lit(1)).alias("txns"))


TXNS_PER_CUSTOMER_SQL = "SELECT customer_id, count(*) AS txns FROM purchases GROUP BY customer_id"


def spend_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total amount per customer, returns subtracting."""
    return _purchases(spark, data_dir).groupBy("customer_id").agg(F.sum("amount").alias("total_amount"))


SPEND_PER_CUSTOMER_SQL = """
SELECT customer_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM purchases GROUP BY customer_id
"""


def customer_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: cheapest and dearest unit price, total quantity and amount, average unit price."""
    return retail.unit_price_stats(_purchases(spark, data_dir))


CUSTOMER_PRICE_STATS_SQL = """
SELECT customer_id,
       arg_min(CAST(amount AS DOUBLE) / quantity, amount / quantity) FILTER (WHERE quantity <> 0)
         AS min_unit_price,
       arg_max(CAST(amount AS DOUBLE) / quantity, amount / quantity) FILTER (WHERE quantity <> 0)
         AS max_unit_price,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / CAST(NULLIF(sum(quantity), 0) AS DOUBLE) AS avg_unit_price
FROM purchases GROUP BY customer_id
"""


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales total of each sold catalogue product, largest first."""
    totals = retail.sales_totals(_purchases(spark, data_dir))
    return (_products(spark, data_dir).join(totals, "product_id", "inner")
            .select("product_id", "name", "price", "stock", "total_amount")
            .orderBy(F.col("total_amount").desc(), F.col("product_id")))


PRODUCT_SALES_SQL = """
SELECT p.product_id, p.name, p.price, p.stock, CAST(t.total_amount AS DECIMAL(28,2)) AS total_amount
FROM products p JOIN (SELECT product_id, sum(amount) AS total_amount FROM purchases GROUP BY product_id) t
  ON p.product_id = t.product_id
ORDER BY total_amount DESC, product_id
"""


def product_sales_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue product with its sales total, NULL when unsold."""
    totals = retail.sales_totals(_purchases(spark, data_dir))
    return (_products(spark, data_dir).join(totals, "product_id", "left")
            .select("product_id", "name", "price", "stock", "total_amount"))


PRODUCT_SALES_ALL_SQL = """
SELECT p.product_id, p.name, p.price, p.stock, CAST(t.total_amount AS DECIMAL(28,2)) AS total_amount
FROM products p LEFT JOIN (SELECT product_id, sum(amount) AS total_amount FROM purchases GROUP BY product_id) t
  ON p.product_id = t.product_id
"""


def unsold_products(spark: SparkSession, data_dir: str, start: str | None = None,
                    end: str | None = None) -> DataFrame:
    """Catalogue products with no purchase row in the inclusive date range."""
    sold = retail.in_date_range(_purchases(spark, data_dir), start, end).select("product_id").distinct()
    return _products(spark, data_dir).join(sold, "product_id", "left_anti")


UNSOLD_PRODUCTS_SQL = """
SELECT * FROM products p WHERE NOT EXISTS (SELECT 1 FROM purchases t WHERE t.product_id = p.product_id)
"""


def product_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product id on either side: purchase amounts and catalogue names as sorted lists."""
    return rel.cogroup_by_key(_purchases(spark, data_dir), _products(spark, data_dir), "product_id",
                              "amount", "name", "amounts", "names")


PRODUCT_COGROUP_SQL = """
WITH a AS (SELECT product_id, list(amount ORDER BY amount) AS amounts FROM purchases GROUP BY product_id),
     n AS (SELECT product_id, list(name ORDER BY name) AS names FROM products GROUP BY product_id)
SELECT coalesce(a.product_id, n.product_id) AS product_id,
       coalesce(a.amounts, []::DECIMAL(18,2)[]) AS amounts, coalesce(n.names, []::VARCHAR[]) AS names
FROM a FULL JOIN n ON a.product_id = n.product_id
"""


def zip_padded_purchases(spark: SparkSession, data_dir: str, first: str = "2026-01",
                         second: str = "2026-02") -> DataFrame:
    """Each customer's n-th purchase of one month paired with the n-th of the next, padded."""
    return retail.zip_months(_purchases(spark, data_dir), first, second)


_MONTH_POSITIONS = """
SELECT customer_id, product_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY txn_date, txn_time, product_id, amount) AS position
FROM purchases WHERE txn_date >= DATE '{start}' AND txn_date < DATE '{start}' + INTERVAL 1 MONTH
"""
ZIP_PADDED_PURCHASES_SQL = f"""
WITH l AS ({_MONTH_POSITIONS.format(start='2026-01-01')}),
     r AS ({_MONTH_POSITIONS.format(start='2026-02-01')})
SELECT coalesce(l.customer_id, r.customer_id) AS customer_id,
       CAST(coalesce(l.position, r.position) AS INTEGER) AS position,
       coalesce(CAST(l.product_id AS VARCHAR), '-1') || '-' || coalesce(CAST(r.product_id AS VARCHAR), 'empty')
         AS pair
FROM l FULL JOIN r ON l.customer_id = r.customer_id AND l.position = r.position
"""


def purchases_compacted_write(spark: SparkSession, data_dir: str, n_files: int = 8,
                              output_path: str | None = None) -> DataFrame:
    """Rewrite the transactions into exactly ``n_files`` Parquet files and read them back."""
    path = output_path or scratch_path(spark, "purchases-compacted")
    files.write_compacted(_purchases(spark, data_dir), path, n_files, shuffle=True)
    return spark.read.parquet(path)


PURCHASES_SQL = "SELECT * FROM purchases"


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction date: rows, units, revenue (returns subtract) and return rows."""
    return (_purchases(spark, data_dir).groupBy("txn_date")
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.sum(F.col("quantity").cast("bigint")).alias("units"),
                 F.sum("amount").alias("revenue"),
                 F.count_if(F.col("quantity") < 0).alias("returns"))
            .orderBy("txn_date"))


DAILY_SALES_SQL = """
SELECT txn_date, count(*) AS txns, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(*) FILTER (WHERE quantity < 0) AS returns
FROM purchases GROUP BY txn_date ORDER BY txn_date
"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sold product: rows, return rows (negative quantity), their share and the amount returned."""
    stats = _purchases(spark, data_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.count_if(F.col("quantity") < 0).alias("returns"),
        F.sum(F.when(F.col("quantity") < 0, -F.col("amount")).otherwise(F.lit(0))).alias("returned_amount"))
    return stats.select("product_id", "txns", "returns",
                        (F.col("returns") / F.col("txns")).alias("return_share"),
                        F.col("returned_amount").cast("decimal(28,2)").alias("returned_amount"))


PRODUCT_RETURN_RATES_SQL = """
SELECT product_id, count(*) AS txns, count(*) FILTER (WHERE quantity < 0) AS returns,
       CAST(count(*) FILTER (WHERE quantity < 0) AS DOUBLE) / count(*) AS return_share,
       CAST(sum(CASE WHEN quantity < 0 THEN -amount ELSE 0 END) AS DECIMAL(28,2)) AS returned_amount
FROM purchases GROUP BY product_id
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that customers buy on one day, and how much more often than chance."""
    return retail.bought_together(_purchases(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT customer_id, txn_date, product_id FROM purchases WHERE quantity > 0),
     n AS (SELECT product_id, count(*) AS n FROM i GROUP BY ALL),
     t AS (SELECT count(*) AS baskets FROM (SELECT DISTINCT customer_id, txn_date FROM i)),
     p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both
           FROM i a JOIN i b USING (customer_id, txn_date) WHERE a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, baskets_both, a.n AS baskets_a, b.n AS baskets_b, baskets_both * baskets / (a.n * b.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b, t
"""


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored from 1 to 5 on how recently, how often and for how much they buy."""
    return retail.value_scores(_purchases(spark, data_dir))


CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (SELECT customer_id, max(txn_date) AS last_purchase, count(DISTINCT txn_date) AS visits,
                  CAST(sum(amount) AS DECIMAL(28,2)) AS spent FROM purchases GROUP BY ALL)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY visits) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS money_score
FROM c
"""
