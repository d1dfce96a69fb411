"""Mix sources to target weights.

Every source gets a share of the mix in words.  The mix is cut into equal blocks of words, and the
blocks go to sources, then to each source's shards, by highest quotients (Sainte-Lague: weight
divided by 1, 3, 5, ...).  A shard's documents lie in a seeded order, end to end; its quota takes
the first blocks of that order and starts again from the front when the quota exceeds the shard.
So a run takes whole documents, all but one per shard, and gives the same mix every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import materialize

WORD = r"[^\x20\x09-\x0D]+"
SHARD_WORDS = 50_000
MAX_SHARDS = 1 << 16
# What orders the documents of a shard.
PLACE = ("turn", "doc_id", "size")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _turn(seed: int, *columns: Column) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def highest_quotients(parties: DataFrame, group: list[str], weight: str, seats: str, order: list[str]) -> DataFrame:
    """Add ``blocks``: each party's seats by the method of highest quotients, within ``group``.

    The winning divisor lies within half a seat per party of total weight / seats, which fixes all
    but a few seats of each party.  Only those few (at most about three per party) are ranked.
    """
    w = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    share = F.when(F.col("_all") > 0, F.col(seats) * F.col(weight) / F.col("_all")).otherwise(0.0)
    slack = F.col("_n") / (2 * F.greatest(F.col(seats), F.lit(1)))
    bounded = (parties.withColumn("_all", F.sum(weight).over(w)).withColumn("_n", F.count(F.lit(1)).over(w))
               .withColumn("_low", F.greatest(F.lit(0), F.ceil(share * (1 - slack) - 0.5) - 1).cast("long"))
               .withColumn("_high", F.greatest(F.col("_low"), F.floor(share * (1 + slack) + 0.5) + 1).cast("long"))
               .withColumn("_open", F.col(seats) - F.sum("_low").over(w)))
    ranked = (bounded.select(*parties.columns, "_low", "_open",
                             F.explode_outer(F.when(F.col("_high") > F.col("_low"), F.sequence(F.col("_low") + 1, F.col("_high")))).alias("_seat"))
              .withColumn("_q", F.col(weight) / (2 * F.col("_seat") - 1))
              .withColumn("_rank", F.row_number().over(w.orderBy(F.desc_nulls_last("_q"), *order))))
    won = F.sum(F.when((F.col("_rank") <= F.col("_open")) & (F.col("_q") > 0), 1).otherwise(0))
    return (ranked.groupBy(*parties.columns, "_low").agg(won.alias("_won"))
            .select(*parties.columns, (F.col("_low") + F.col("_won")).alias("blocks")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeat: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources by code point, null last, take the weights in turn.  Together they get ``share`` of all
    words.  No target exceeds ``repeat`` times its source; what is cut off is shared out again by
    weight.  The common rate is found in one pass over the sources, fullest first.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    by_room = Window.partitionBy(F.lit(0)).orderBy("room", "place").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    ranked = (sizes.withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 (F.col("place") % len(weights) + 1).cast("int")))
              .withColumn("room", repeat * F.col("source_size") / F.col("weight")))
    rates = (ranked.withColumn("full", F.coalesce(F.sum(repeat * F.col("source_size")).over(by_room), F.lit(0.0)))
             .withColumn("open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(by_room), F.lit(0.0)))
             .withColumn("rate", (share * F.sum("source_size").over(every) - F.col("full")) / F.col("open")))
    # The first source, fullest first, that its rate does not fill sets the rate for itself and all after it.
    return (rates.withColumn("rate", F.min(F.when(F.col("rate") <= F.col("room"), F.struct("room", "place", "rate"))).over(every)["rate"])
            .select("source", "source_size",
                    F.least(repeat * F.col("source_size"), F.coalesce(F.col("rate") * F.col("weight"), repeat * F.col("source_size")))
                    .alias("target")))


def _placed(docs: DataFrame, weights: tuple[float, ...], share: float, repeat: int, block_words: int, seed: int,
            id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Each document's place in its shard, and what the shard's quota takes of it: ``passes`` whole copies and ``extra`` words."""
    sized = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")), "sized")
    sources = materialize(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeat)
        .withColumn("seats", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")), "sources")
    quotas = highest_quotients(sources, [], "target", "seats", [F.col("source")]).select(
        F.col("source").alias("of"), "source_size", "target", F.col("blocks").alias("source_blocks"),
        F.least(F.lit(MAX_SHARDS), F.ceil(F.col("source_size") / SHARD_WORDS) + 1).cast("long").alias("shards"))
    quotas = materialize(quotas, "quotas")
    turn = _turn(seed, F.col("doc_id"), F.col("size"))
    dealt = materialize(sized.join(quotas, F.col("source").eqNullSafe(F.col("of")))
                        .withColumn("shard", F.pmod(turn, "shards")).withColumn("turn", _turn(seed + 1, turn))
                        .drop("of"), "dealt")
    keys = ["source", "shard"]
    shards = dealt.groupBy(*keys, "source_blocks").agg(F.sum("size").alias("words"))
    shards = highest_quotients(shards, ["source"], "words", "source_blocks", [F.col("shard")]).select(
        F.col("source").alias("of"), F.col("shard").alias("in"),
        F.least(F.col("blocks") * block_words, repeat * F.col("words")).alias("quota"), "words")
    shards = materialize(shards, "shards")
    # Rows that agree in id and size share a place, so the running sum covers all of them.
    placed = (dealt.withColumn("end", F.sum("size").over(Window.partitionBy(*keys).orderBy(*PLACE)))
              .withColumn("alike", F.count(F.lit(1)).over(Window.partitionBy(*keys, *PLACE)))
              .join(shards, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("in"))))
    passes = F.when(F.col("words") > 0, F.floor(F.col("quota") / F.col("words"))).otherwise(0).cast("long")
    left = F.col("quota") - F.col("passes") * F.col("words") - (F.col("end") - F.col("alike") * F.col("size"))
    return placed.withColumn("passes", passes).withColumn(
        "extra", F.least(F.col("size"), F.greatest(F.lit(0), F.floor(left / F.col("alike")))).cast("long"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeat: int = 2,
                block_words: int = 16, seed: int = 42, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many words a mix with the given source weights takes from each document.

    Returns one row per input row: ``doc_id, source, size`` (words), ``source_size``, ``target``
    (words the mix wants of the source) and ``taken`` (words it takes, repeats counted: whole
    passes over the document, then the first words of it).

    Null texts have no words and give none.  A null source is a source of its own, listed last.
    Rows that repeat or lack an id are separate documents; those of equal id and size are taken alike.
    An empty table gives an empty result.
    """
    return _placed(docs, weights, share, repeat, block_words, seed, id_col, text_col, source_col).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("extra")).alias("taken"))


def mixed_texts(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeat: int = 2,
                block_words: int = 16, seed: int = 42, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """The documents as ``mix_sources`` takes them: whole copies, then one copy cut to the remaining words.

    The columns are those of ``docs``, with ``n_chars`` counted anew if there is one.  A document that
    gives no words is left out.

    Each shard is taken up to one place in its order.  Those places, at most 65,536 for each source, are
    joined to the documents, which tells what each gives; so the texts stay where they are as long as
    Spark finds the places small enough to broadcast.
    """
    placed = _placed(docs, weights, share, repeat, block_words, seed, id_col, text_col, source_col)
    stops = materialize(placed.groupBy("source", "shards", "shard").agg(
        F.max("passes").alias("_passes"), F.max(F.when(F.col("extra") > 0, F.struct(*PLACE, "extra"))).alias("_stop")), "stops")
    counts = stops.select(F.col("source").alias("_of"), F.col("shards").alias("_shards")).distinct()
    stops = stops.select(F.col("source").alias("_in"), F.col("shard").alias("_shard"), "_passes", "_stop")
    turn = _turn(seed, F.col(id_col), F.col("_size"))
    found = (docs.withColumn("_size", word_count(F.col(text_col))).where("_size > 0")
             .join(counts, F.col(source_col).eqNullSafe(F.col("_of")))
             .withColumn("_own", F.pmod(turn, "_shards"))
             .join(stops, F.col(source_col).eqNullSafe(F.col("_in")) & (F.col("_own") == F.col("_shard"))))
    place = F.struct(_turn(seed + 1, turn).alias("turn"), F.col(id_col).alias("doc_id"), F.col("_size").alias("size"))
    stop = F.struct(*[F.col("_stop")[name].alias(name) for name in PLACE])
    extra = F.when(F.col("_stop").isNull() | (place > stop), 0).when(place < stop, F.col("_size")).otherwise(F.col("_stop")["extra"])
    copies = (found.withColumn("_extra", extra)
              .withColumn("_whole", (F.col("_passes") + F.when(F.col("_extra") == F.col("_size"), 1).otherwise(0)).cast("int"))
              .withColumn("_words", F.explode(F.concat(
                  F.array_repeat(F.lit(-1).cast("long"), F.col("_whole")),
                  F.when((F.col("_extra") > 0) & (F.col("_extra") < F.col("_size")), F.array("_extra"))
                  .otherwise(F.array().cast("array<long>"))))))
    begin = F.regexp_substr(F.col(text_col), F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), F.col("_words"), F.lit("}+")))
    cut = copies.withColumn(text_col, F.when(F.col("_words") < 0, F.col(text_col)).otherwise(begin))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_words") < 0, F.col("n_chars")).otherwise(F.length(text_col).cast("long")))
    return cut.select(*docs.columns)
