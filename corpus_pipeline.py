"""Prepare a document corpus for training, stage by stage.

Each stage takes the table its predecessor wrote and returns the next one; the
last returns token ids. Give ``run`` a folder that holds ``documents``,
``labels`` and ``benchmark``; the tokenizer file comes from TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import bpe, decontamination, jobs, line_overlap, near_duplicates
from cohortspark.sources.sinks import write_and_read
from cohortspark.sources.tables import read_table, spread


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows as a struct beside the key that decisions refer to."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))


def _same_document(decisions: DataFrame):
    return F.col("id").eqNullSafe(decisions["to_id"]) & (F.col("text_key") == decisions["to_key"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the threshold; an empty text stays."""
    scored = jobs.quality_scored(docs, read_table(spark, data_dir, "labels"), keep_text=True)
    return scored.where(F.col("score") >= jobs.HIGH_QUALITY).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that earlier documents hold, and documents left without text."""
    shorter = line_overlap.remove_repeated_lines(spread(docs), removed_col="_removed")
    shorter = shorter.where((F.col("_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return shorter.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    groups = near_duplicates.near_duplicate_groups(spread(docs)).where("component is not null")
    keys = groups.groupBy("component", "id", "text_key").agg(F.count("*").alias("copies"))
    key = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")
    keys = keys.select("component", key.alias("key"), "copies")
    chosen = keys.groupBy("component").agg(F.min("key").alias("chosen"))
    keys = write_and_read(keys.join(chosen, "component").where("key <> chosen or copies > 1").select(
        F.col("key.id").alias("to_id"), F.col("key.text_key").alias("to_key"), (F.col("key") == F.col("chosen")).alias("repeated")),
        "surplus_documents")
    kept = _keyed(docs).join(keys, _same_document(keys), "left_anti").select("row.*")
    repeated = keys.where("repeated")
    if repeated.take(1):  # rows equal in id and text: one of them stays
        copies = _keyed(docs).join(repeated, _same_document(repeated), "left_semi")
        kept = kept.union(copies.dropDuplicates(["id", "text_key"]).select("row.*"))
    return kept


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    found = decontamination.benchmark_passages(spread(docs), read_table(spark, data_dir, "benchmark"))
    found = write_and_read(found.select(F.col("id").alias("to_id"), F.col("text_key").alias("to_key")).distinct(), "leaks")
    return _keyed(docs).join(found, _same_document(found), "left_anti").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with whether they decode to the same text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    keyed = spread(docs).select("doc_id", "lang", "source", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    decoded = bpe.encode(keyed, path, decoded_into="decoded", keep_text=False, keep_words=False)
    return decoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids",
                          (F.xxhash64("decoded") == F.col("text_key")).alias("round_trip"))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
