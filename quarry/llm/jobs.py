"""The corpus jobs: each applies one operator to the whole tables of a data folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import benchmark_overlap
from quarry.llm.exact_dedup import exact_duplicates
from quarry.llm.hard_negatives import mine_hard_negatives
from quarry.llm.lm_scoring import cross_entropy_difference
from quarry.llm.mixing import mix_sources
from quarry.llm.passage_dedup import repeated_passages
from quarry.llm.phrases import collocations
from quarry.llm.pseudonyms import pseudonymise_texts
from quarry.llm.quality import fit_quality, quality_scores
from quarry.llm.secrets import find_secrets, labelled_findings, train_network
from quarry.llm.simhash import simhash_groups
from quarry.llm.token_files import token_index, write_token_files
from quarry.llm.vector_dedup import vector_groups
from quarry.session import scratch_path
from quarry.tables import load


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's text, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the documents takes from each, sources weighing 3, 1 and 2 in turn."""
    return mix_sources(load(spark, data_dir, "documents"))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and the one of each group that stays."""
    return exact_duplicates(load(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark texts."""
    return benchmark_overlap(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of the documents and the groups they form."""
    return simhash_groups(load(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as compressed token files and list where each lies in them."""
    path = scratch_path(spark, "tokens")
    write_token_files(load(spark, data_dir, "documents"), path, tokenizer_json())
    return token_index(spark, path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is worth keeping, from its text and from its page."""
    docs = load(spark, data_dir, "documents")
    return quality_scores(docs, fit_quality(docs, load(spark, data_dir, "labels")))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better a model of the documents labelled good predicts each document than one of all documents."""
    good = load(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return cross_entropy_difference(load(spark, data_dir, "documents"), good)


def private_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal values replaced by pseudonyms.

    The secret key comes from the session setting ``spark.quarry.pseudonymKey`` (hexadecimal).  Without
    it each run makes a key of its own, so values are linked within the run only.
    """
    given = spark.conf.get("spark.quarry.pseudonymKey", None)
    return pseudonymise_texts(load(spark, data_dir, "documents"), bytes.fromhex(given) if given else secrets.token_bytes(32))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens and keys in the documents."""
    docs = load(spark, data_dir, "documents")
    return find_secrets(docs, train_network(labelled_findings(docs)))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that stand in several documents, and which copy of each stays."""
    return repeated_passages(load(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than apart."""
    return collocations(load(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way."""
    return vector_groups(load(spark, data_dir, "embeddings"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For one embedding in a hundred and its nearest of the same label, the rows of other labels hardest to tell apart.

    One row in seven gets the next label first, so that labels are not all in line with the vectors.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(load(spark, data_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)
