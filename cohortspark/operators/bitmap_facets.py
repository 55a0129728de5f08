"""Facets of many readers at once, from bitmaps of documents.

Documents are numbered, and each snapshot and each field value gets the bitmap
of its documents, in buckets of 32,768. A reader's documents are the union of
their snapshots' bitmaps, whatever the overlap, and a facet is the size of an
intersection. Numbering follows the facet fields, so a value's documents lie in
few buckets and most pairs of reader and value never meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.access import reader_grants
from cohortspark.operators.ranking import global_position
from cohortspark.sources.sinks import write_and_read


def document_bitmaps(docs: DataFrame, fields: list[str], ids_col: str = "snapshot_ids") -> tuple[DataFrame, DataFrame]:
    """Stored bitmaps per snapshot (``snapshot_id, bucket, bits``) and per value (``field, value, bucket, bits``).

    Null values and null snapshot ids have none. Rows that repeat a root key
    are documents of their own.
    """
    numbered = global_position(docs.select(F.col(ids_col).alias("ids"), *fields), [F.col(f) for f in fields], "number")
    placed = numbered.withColumns({"bucket": F.bitmap_bucket_number("number"), "bit": F.bitmap_bit_position("number")})
    snapshots = (placed.select("bucket", "bit", F.explode("ids").alias("snapshot_id")).where("snapshot_id is not null")
                 .groupBy("snapshot_id", "bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    held = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields]))
    values = (placed.select("bucket", "bit", held.alias("held")).select("bucket", "bit", "held.*").where("value is not null")
              .groupBy("field", "value", "bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    return write_and_read(snapshots, "snapshot_bitmaps"), write_and_read(values, "value_bitmaps")


def reader_facets(snapshot_bits: DataFrame, value_bits: DataFrame, policies: DataFrame) -> DataFrame:
    """``member, field, value, doc_count`` over the documents each reader may see."""
    seen = (reader_grants(policies).join(snapshot_bits, "snapshot_id")
            .groupBy("member", "bucket").agg(F.bitmap_or_agg("bits").alias("seen")))
    # Both bitmaps of a pair leave the join as neighbouring rows, so they are intersected before any shuffle.
    both = seen.join(value_bits, "bucket").select("member", "field", "value", "bucket", F.explode(F.array("seen", "bits")).alias("bits"))
    shared = both.groupBy("member", "field", "value", "bucket").agg(F.bitmap_count(F.bitmap_and_agg("bits")).alias("n"))
    return shared.where("n > 0").groupBy("member", "field", "value").agg(F.sum("n").alias("doc_count"))
