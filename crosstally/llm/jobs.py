"""Corpus jobs: each applies an operator to a folder of tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.llm.embedding_dedup import link_near_vectors
from crosstally.llm.exact_dedup import mark_exact_copies
from crosstally.llm.line_dedup import without_shared_lines
from crosstally.llm.main_text import extract_main_text
from crosstally.llm.mixing import take_mix
from crosstally.llm.near_dedup import group_near_copies
from crosstally.llm.packing import VOCABULARY_FILE, pack_pieces, token_pieces
from crosstally.llm.personal_data import PATTERN_KINDS, find_personal_data
from crosstally.llm.pieces import MODEL_FILE, encode_documents
from crosstally.llm.repeats import periodic_runs
from crosstally.llm.shared import corpus_table
from crosstally.llm.toxicity import ToxicityModel, fit_toxicity
from crosstally.llm.whitening import whiten

#: One of so many documents is held out from learning, by the checksum of its ID.
HELD_OUT_SHARE = 5


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the exact copy of its text that stays."""
    return mark_exact_copies(corpus_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources to their target weights takes of each document."""
    return take_mix(corpus_table(spark, tables_dir, "documents"))


def piece_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's piece IDs and of the text they decode to.

    ``tokenizer_dir`` holds the vocabulary; the environment's ``TOKENIZER_DIR`` if not given.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_documents(corpus_table(spark, tables_dir, "documents"), model_file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses because other documents hold them too."""
    docs = corpus_table(spark, tables_dir, "documents")
    breaks = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit("")))
    n_lines = F.coalesce(breaks, F.lit(0)).cast("long") + 1
    return without_shared_lines(docs.select("doc_id", "text", n_lines.alias("n_lines")), ["doc_id", "n_lines"]).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_SHARE == 0


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> ToxicityModel:
    """The model learned from the labels of all documents that aren't held out."""
    return fit_toxicity(docs, corpus_table(spark, tables_dir, "labels").where(~_held_out("doc_id")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and the label it predicts."""
    docs = corpus_table(spark, tables_dir, "documents")
    scores = toxicity_model(spark, tables_dir, docs).scores(F.col("text"))
    scored = docs.select("doc_id", F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out"), scores.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: counts and a digest of exact patterns, and all spans."""
    found = find_personal_data(corpus_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter(F.col("pattern_spans.kind"), lambda k: k == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and the one that stays of its group."""
    return link_near_vectors(corpus_table(spark, tables_dir, "embeddings"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    pages = extract_main_text(corpus_table(spark, tables_dir, "pages"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates and whether it is the one that stays."""
    return group_near_copies(corpus_table(spark, tables_dir, "documents"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.floor(F.expr("longest.length * 1000 div -longest.shorter")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of a document goes when all are packed into as few token sequences as possible.

    ``tokenizer_dir`` holds the vocabulary; the environment's ``TOKENIZER_DIR`` if not given.
    """
    vocabulary_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = token_pieces(corpus_table(spark, tables_dir, "documents"), vocabulary_file)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates on the components of greatest variance."""
    return whiten(corpus_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
