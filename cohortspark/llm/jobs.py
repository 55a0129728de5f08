"""Ready-made corpus jobs of ``(spark, data_dir)``.

Each job runs one operator of this subpackage over a whole table of the folder
and returns a compact result: ids with scores, groups, counts or digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import (bpe, conversation_repair, decontamination, filter_audit, licences, line_overlap, near_duplicates,
                             page_text, quality, secrets, token_files, vector_duplicates)
from cohortspark.sources.sinks import write_and_read
from cohortspark.sources.tables import read_table, spread

HIGH_QUALITY = 0.3


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, never used to fit a model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scored(docs: DataFrame, labels: DataFrame, keep_text: bool = False) -> DataFrame:
    """``row`` (a document, without its text by default) and ``score``, from a model fitted on the labels."""
    with_stats = write_and_read(quality.add_statistics(spread(docs), keep_text=keep_text), "text_statistics")
    known = labels.where("quality is not null").select("doc_id", F.col("quality").alias("label")).distinct()
    train = with_stats.join(known, with_stats["row.doc_id"] == known["doc_id"]).where(~held_out(known["doc_id"]))
    return quality.score(with_stats, quality.fit(train.select("stats", "label")))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to judge it."""
    scored = quality_scored(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= HIGH_QUALITY).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    groups = near_duplicates.near_duplicate_groups(spread(read_table(spark, data_dir, "documents")), shingle_words=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def encode_round_trip(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts with digests of every document's ids and decoded text.

    ``vocabulary_path`` defaults to the 50k byte-level file in TOKENIZER_DIR.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    decoded = bpe.encode(docs, path, decoded_into="decoded", keep_text=False)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    return line_overlap.remove_repeated_lines(spread(read_table(spark, data_dir, "documents")), removed_col="removed_lines")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, in any order of its parts."""
    found = decontamination.benchmark_passages(spread(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "coverage")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, through a fresh ledger of text versions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.findings(docs, secrets.scan_new_blobs(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")
    of = lambda *rules: F.filter("secrets", lambda s: s["rule"].isin(*rules))
    base = ("assign", "access", "hex")
    return found.select("row.doc_id", *[F.size(of(r)).cast("long").alias(f"n_{r}") for r in base],
                        F.sha2(listed(of(*base)).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def group_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    groups = vector_duplicates.near_duplicate_vectors(spread(read_table(spark, data_dir, "embeddings")))
    return groups.withColumnRenamed("id", "vec_id")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = page_text.extract_text(spread(read_table(spark, data_dir, "pages")), into="text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document, by paragraph."""
    return licences.find_licences(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id").drop("text_key")


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove per source, in every order of the filters."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    failures = filter_audit.failure_counts(filter_audit.count_texts(docs), read_table(spark, data_dir, "labels"))
    return filter_audit.filter_interactions(failures)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every chat.

    ``conversations`` lists the ids to report; one without turns has no faults
    and an empty repair.
    """
    repairs = write_and_read(conversation_repair.find_repairs(turns), "chat_repairs")
    digests = conversation_repair.chat_digests(conversation_repair.apply_repairs(turns, repairs))
    counts = [c for c in repairs.columns if c not in ("conv_id", "audit")]
    same = lambda other: F.col("asked").eqNullSafe(other["conv_id"])
    return (conversations.select(F.col("conv_id").alias("asked")).join(repairs, same(repairs), "left").drop("conv_id")
            .join(digests, same(digests), "left")
            .select(F.col("asked").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")))


def store_token_ids(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files and describe what is read back.

    ``vocabulary_path`` defaults to the 50k byte-level file in TOKENIZER_DIR.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents")
    files = token_files.write_token_files(docs, path)
    stored = token_files.read_token_files(files, docs.schema["doc_id"].dataType.simpleString())
    return stored.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
