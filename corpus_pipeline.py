"""Prepares a corpus for training, from the documents table to token IDs.

The stages run in the order of ``STAGES``. Each takes (spark, docs, tables_dir) and works on what
the stage before it kept; :func:`run` writes each result to the shared folder and reads it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.llm.jobs import toxicity_model
from crosstally.llm.line_dedup import drop_shared_lines
from crosstally.llm.mixing import take_mix, word_count
from crosstally.llm.near_dedup import group_near_copies
from crosstally.llm.pieces import MODEL_FILE, encode_documents
from crosstally.llm.shared import corpus_table, through_shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the toxicity model doesn't reject."""
    return docs.where(toxicity_model(spark, tables_dir, docs).scores(F.col("text")) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without lines that others hold too."""
    return drop_shared_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    dropped = group_near_copies(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, each as often as it takes it."""
    row = ["doc_id", "source", "size"]  # rows that agree in these are taken equally often
    taken = take_mix(docs).where("copies > 0").select(*row, "copies").distinct()
    sized = docs.withColumn("size", word_count(F.col("text"))).alias("d")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"t.{c}")) for c in row]
    repeated = sized.join(taken.alias("t"), same).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return repeated.select(*(f"d.{c}" for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' piece IDs, with an end ID each."""
    ids = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return ids.select("doc_id", "n_tokens", F.split("ids", " ").cast("array<int>").alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("piece IDs", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the last stage's result."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = through_shared_folder(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
