"""Generic relational operators.

Grouped work is written so that no single key has to fit in one task:
aggregates use partial (map-side) aggregation, per-group lists are built from
pre-aggregated (key, value, count) rows, and ordered positions inside a group
come from a range-partitioned sort that splits a hot group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def count_rows(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """All rows and, optionally, the rows meeting a condition, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if condition is not None:
        aggs.append(F.count_if(condition).alias("matching_rows"))
    return df.agg(*aggs)


def aggregate_by_key(df: DataFrame, keys: Sequence[str],
                     spec: Sequence[Column] | dict[str, str]) -> DataFrame:
    """Group by ``keys`` and aggregate, given column expressions or a column-to-function map.

    With a map such as ``{"score": "max"}`` the result column is named
    ``max_score``.  NULL keys form their own group.
    """
    if isinstance(spec, dict):
        exprs = [getattr(F, fn)(F.col(c)).alias(f"{fn}_{c}") for c, fn in spec.items()]
    else:
        exprs = list(spec)
    return df.groupBy(*keys).agg(*exprs)


def grouping_counts(df: DataFrame, keys: Sequence[str], kind: str,
                    count_col: str = "count") -> DataFrame:
    """Row counts over a rollup or cube of ``keys`` with a ``grouping_id`` column.

    Bit ``n-1-i`` of ``grouping_id`` is set when key ``i`` is aggregated away,
    so a subtotal row can be told from a group whose key value is NULL.
    """
    if kind == "rollup":
        grouped = df.rollup(*keys)
    elif kind == "cube":
        grouped = df.cube(*keys)
    else:
        raise ValueError("kind must be 'rollup' or 'cube'")
    return grouped.agg(F.grouping_id().cast("int").alias("grouping_id"),
                       F.count(F.lit(1)).alias(count_col))


def sorted_list_per_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per key, every value (one entry per row, repeats kept) sorted ascending.

    Rows are first collapsed to (key, value, count), so the shuffle carries one
    row per distinct pair instead of one per input row; the list is rebuilt
    with ``array_repeat`` after the shuffle.
    """
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return (pairs.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"),
                                                      F.col("_n").alias("n")))).alias("_vn"))
            .select(key, F.flatten(F.transform("_vn", lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
                    .alias(out)))


def cogroup_by_key(left: DataFrame, right: DataFrame, key: str, left_value: str,
                   right_value: str, left_out: str, right_out: str) -> DataFrame:
    """For each key on either side, both sides' values as sorted lists.

    A side without the key contributes an empty list, never NULL.  A NULL key is a key like any other.
    """
    lv = sorted_list_per_key(left, key, left_value, left_out)
    rv = sorted_list_per_key(right, key, right_value, right_out)
    rv = rv.withColumnRenamed(key, "_right_key")
    joined = lv.join(rv, lv[key].eqNullSafe(rv["_right_key"]), "full")
    return joined.select(
        F.coalesce(F.col(key), F.col("_right_key")).alias(key),
        F.coalesce(F.col(left_out), F.array().cast(lv.schema[left_out].dataType)).alias(left_out),
        F.coalesce(F.col(right_out), F.array().cast(rv.schema[right_out].dataType)).alias(right_out))


def positions_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                            position_col: str = "position",
                            num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row inside its group, by ``order``.

    Unlike ``row_number()`` over a window partitioned by the group, this never
    puts a whole group into one task: rows are range-partitioned on
    (group, order) so a hot group spans many partitions, each partition numbers
    its rows locally, and a small per-(partition, group) table of row counts
    supplies each partition's offset inside the group.  NULL group keys form
    their own group.  ``order`` should be a total order inside each group;
    rows that tie on it receive their positions in no particular order.
    Positions are ``bigint``: a single hot group may exceed 2**31 rows.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*_cols(group_cols), *order]
    # Range boundaries come from a sample, so the rows and the counts must come from one run of it.
    tagged = materialize(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()), "positions")
    spans = tagged.groupBy("_pid", *group_cols).agg(F.min("_mid").alias("_first"),
                                                     F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    t, s = tagged.alias("t"), spans.alias("s")
    cond = (F.col("t._pid") == F.col("s._pid")) & reduce(
        lambda a, b: a & b, [F.col(f"t.{g}").eqNullSafe(F.col(f"s.{g}")) for g in group_cols])
    joined = t.join(s, cond)
    position = (F.col("s._offset") + F.col("t._mid") - F.col("s._first") + 1).cast("bigint")
    return joined.select(*[F.col(f"t.{c}") for c in df.columns], position.alias(position_col))


def previous_and_next(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                      value_col: str, prev_col: str, next_col: str) -> DataFrame:
    """Value of the row just before and just after each row inside its group.

    NULL at either end.  After :func:`positions_within_groups`, every row
    sends three messages keyed by (group, position): itself, its value as the
    "previous" of position + 1 and as the "next" of position - 1.  One
    aggregation on those unique keys gathers each row with its neighbours, so
    no group has to fit in one task and no self-join is needed.
    """
    pos = positions_within_groups(df, group_cols, order, "_pos")
    row_type = pos.select(F.struct(*df.columns)).schema[0].dataType
    value_type = df.schema[value_col].dataType

    def message(offset: int, self_row: Column | None, prev: Column | None, nxt: Column | None) -> Column:
        return F.struct((F.col("_pos") + offset).alias("p"),
                        (self_row if self_row is not None else F.lit(None).cast(row_type)).alias("row"),
                        (prev if prev is not None else F.lit(None).cast(value_type)).alias("prev"),
                        (nxt if nxt is not None else F.lit(None).cast(value_type)).alias("next"))

    value = F.col(value_col)
    messages = pos.select(*group_cols, F.explode(F.array(
        message(0, F.struct(*df.columns), None, None),
        message(1, None, value, None),
        message(-1, None, None, value))).alias("_m"))
    gathered = messages.groupBy(*[F.col(g) for g in group_cols], F.col("_m.p").alias("_p")).agg(
        F.first("_m.row", ignorenulls=True).alias("_row"),
        F.first("_m.prev", ignorenulls=True).alias(prev_col),
        F.first("_m.next", ignorenulls=True).alias(next_col))
    return gathered.where(F.col("_row").isNotNull()).select(
        *[F.col(f"_row.{c}").alias(c) for c in df.columns], prev_col, next_col)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a 1-based rank.

    ``row_number() <= k`` is planned as a window group limit: every map task
    keeps at most ``k`` rows per group before the shuffle, so a hot group is
    cut down early.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order) with a 1-based rank.

    ``orderBy().limit()`` is planned as a distributed top-k; only ``k`` rows
    reach the final ranking step.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def gap_to_group_max(df: DataFrame, group_cols: Sequence[str], value: str,
                     max_col: str, gap_col: str) -> DataFrame:
    """Each row's group maximum of ``value`` and its distance to it.

    The maximum is a partial aggregation joined back on the (null-safe) group
    key rather than a window over the whole group.
    """
    maxima = df.groupBy(*group_cols).agg(F.max(value).alias(max_col))
    m = maxima.select(*[F.col(g).alias(f"_m_{g}") for g in group_cols], max_col)
    cond = reduce(lambda a, b: a & b, [df[g].eqNullSafe(m[f"_m_{g}"]) for g in group_cols])
    out = df.join(m, cond, "left")
    return out.select(*df.columns, max_col, (F.col(max_col) - F.col(value)).alias(gap_col))


def zip_padded(left: DataFrame, right: DataFrame, group_cols: Sequence[str],
               left_order: Sequence[Column], right_order: Sequence[Column],
               left_value: str, right_value: str, left_fill: str, right_fill: str,
               sep: str = "-", out: str = "pair") -> DataFrame:
    """Pair the n-th row of each group on the left with the n-th on the right.

    The shorter side is padded with the fill text; the pair is the two values
    joined by ``sep``.  One row per group and position up to the longer side.
    Both sides are numbered with :func:`positions_within_groups` and gathered
    by one aggregation on (group, position), which also keeps NULL groups.
    """
    lp = positions_within_groups(left, group_cols, left_order, "position")
    rp = positions_within_groups(right, group_cols, right_order, "position")
    sides = (lp.select(*group_cols, "position", F.col(left_value).cast("string").alias("_l"),
                       F.lit(None).cast("string").alias("_r"))
             .unionByName(rp.select(*group_cols, "position", F.lit(None).cast("string").alias("_l"),
                                    F.col(right_value).cast("string").alias("_r"))))
    gathered = sides.groupBy(*group_cols, "position").agg(F.first("_l", ignorenulls=True).alias("_l"),
                                                         F.first("_r", ignorenulls=True).alias("_r"))
    return gathered.select(*group_cols, F.col("position").cast("int").alias("position"),
                           F.concat_ws(sep, F.coalesce("_l", F.lit(left_fill)),
                                       F.coalesce("_r", F.lit(right_fill))).alias(out))


def totals_before(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], value: str,
                  out: str = "before", num_partitions: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over the rows that come before each row in its group, by ``order``.

    Like :func:`positions_within_groups`, this spreads a hot group over many tasks: rows are
    range-partitioned on (group, order), summed up inside each partition, and a small
    per-(partition, group) table supplies what earlier partitions hold.  ``value`` must be exact (a whole
    number or a decimal) and present.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries come from a sample, so the rows and the sums must come from one run of it.
    tagged = materialize(df.repartitionByRange(n, *_cols(group_cols), *order).withColumn("_pid", F.spark_partition_id()), "ranges")
    sums = tagged.groupBy("_pid", *group_cols).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(F.col("_pid").alias("_p"), *[F.col(g).alias(f"_g_{g}") for g in group_cols],
                          F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    local = Window.partitionBy("_pid", *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group_cols], F.col("_pid") == F.col("_p"))
    return tagged.withColumn("_local", F.coalesce(F.sum(value).over(local), F.lit(0))).join(carried, same).select(
        *df.columns, (F.col("_carried") + F.col("_local")).alias(out))
