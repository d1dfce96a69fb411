"""From raw documents to token files: filter by quality, drop near duplicates and leaked benchmark text, mix, encode.

Every stage takes ``(spark, docs, data_dir)`` and returns a frame that is written as Parquet and read
again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import materialize
from quarry.llm.decontamination import benchmark_overlap
from quarry.llm.jobs import tokenizer_json
from quarry.llm.keysets import without
from quarry.llm.mixing import mixed_texts
from quarry.llm.quality import fit_quality, quality_column
from quarry.llm.simhash import simhash_groups
from quarry.llm.token_files import read_blocks, write_token_files
from quarry.session import scratch_path
from quarry.tables import load


ROW = "_row"


def with_rows(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, from its file and place there, as ids can be missing or repeated.

    The documents must be stored for that.  Those that are not yet are written once.
    """
    if not docs.inputFiles():
        docs = materialize(docs, "rows")
    place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    files = materialize(docs.select(place[0].alias("_file")).distinct().withColumn("_n", F.row_number().over(Window.orderBy("_file"))), "files")
    # A file's name and number are all that is broadcast; Spark's driver lists the files anyway.
    numbered = docs.select(*docs.columns, place[0].alias("_file"), place[1].alias("_at")).join(F.broadcast(files), "_file")
    return numbered.select(*docs.columns, (F.col("_n").cast("long") * (1 << 40) + F.col("_at")).alias(ROW))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier finds worth keeping."""
    model = fit_quality(docs, load(spark, data_dir, "labels"))
    return docs.where(quality_column(model, F.col("text"), F.col("lang"), F.col("source"))["keep"])


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    rows = with_rows(docs)
    groups = materialize(simhash_groups(rows, id_col=ROW).select(F.col("doc_id").alias(ROW), "component_id"), "groups")
    shared = groups.join(groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "component_id")
    members = materialize(rows.select("doc_id", ROW).join(shared, ROW), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW))
    dropped = materialize(members.select(ROW).join(first, ROW, "left_anti"), "dropped")
    return without(rows, dropped, ROW).select(*docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that benchmark texts do not contaminate."""
    rows = with_rows(docs)
    leaked = benchmark_overlap(rows, load(spark, data_dir, "benchmark"), id_col=ROW).where("contaminated").select(F.col("doc_id").alias(ROW))
    return without(rows, materialize(leaked, "leaked"), ROW).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; one taken in part has its first words only."""
    return mixed_texts(docs)


def token_blocks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Compressed blocks of token ids."""
    path = scratch_path(spark, "tokens")
    write_token_files(docs, path, tokenizer_json())
    return read_blocks(spark, path)


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("mixing sources to target weights", mixed_documents),
    ("token-ID / binary output", token_blocks),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the last stage's result."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "".join(c if c.isalnum() else "-" for c in name.lower()))
    return docs
