"""Aggregations over documents: facets, metrics and buckets.

Facets skip nulls, count a document once per value, sort by count
descending then value, and keep the top ``n``. All of them are hash
aggregations with a map-side partial step, so a value held by a third of the
documents costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cohortspark.operators.ranking import top_n


def _values(docs: DataFrame, field: str):
    c = F.col(f"`{field}`")
    if isinstance(docs.schema[field].dataType, ArrayType):
        return F.explode(F.array_distinct(c))
    return c


def terms_facet(docs: DataFrame, field: str, size: int | None = 10,
                value_name: str | None = None, count_name: str = "doc_count") -> DataFrame:
    """Document count per value of a field, ranked; ``size=None`` keeps all."""
    name = value_name or field
    counts = (docs.select(_values(docs, field).alias(name)).where(F.col(f"`{name}`").isNotNull())
              .groupBy(name).agg(F.count(F.lit(1)).cast("bigint").alias(count_name)))
    order = (F.col(count_name).desc(), F.col(f"`{name}`").asc())
    if size is None:
        from cohortspark.operators.ranking import global_position
        ranked = global_position(counts, list(order), name="rank")
        return ranked.select(F.col("rank").cast("int").alias("rank"), name, count_name)
    return top_n(counts, size, *order).select("rank", name, count_name)


def value_counts(docs: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Number of values (not distinct) per field; list fields count non-null
    elements."""
    aggs = []
    for out, f in fields.items():
        c = F.col(f"`{f}`")
        if isinstance(docs.schema[f].dataType, ArrayType):
            n = F.when(c.isNotNull(), F.size(F.array_compact(c)))
            aggs.append(F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(out))
        else:
            aggs.append(F.count(c).cast("bigint").alias(out))
    return docs.agg(*aggs)


def max_values(docs: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Largest value per field in its own order (text fields: binary order)."""
    aggs = []
    for out, f in fields.items():
        c = F.col(f"`{f}`")
        if isinstance(docs.schema[f].dataType, ArrayType):
            c = F.array_max(c)
        aggs.append(F.max(c).alias(out))
    return docs.agg(*aggs)


def filter_agg(docs: DataFrame, predicate, max_field: str) -> DataFrame:
    """Count of documents passing a filter and the largest value among them."""
    return docs.agg(F.count_if(predicate).cast("bigint").alias("doc_count"),
                    F.max(F.when(predicate, F.col(max_field))).alias(f"max_{max_field}"))


def as_number(col):
    """Text read as a decimal number; other text, such as '12d' or 'NaN', is null."""
    text = F.trim(col.cast("string"))
    x = F.when(text.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"), text).try_cast("double")
    return F.when(F.abs(x) < float("inf"), x)


def numeric_stats(docs: DataFrame, field: str) -> DataFrame:
    """Min, max, sum and mean of a field's numbers, and their distinct count
    ('6' and '6.00' are one value)."""
    x = as_number(F.col(f"`{field}`"))
    return docs.select(x.alias("_x")).agg(
        F.min("_x").cast("double").alias("min_value"), F.max("_x").cast("double").alias("max_value"),
        F.sum("_x").cast("double").alias("sum_value"), F.avg("_x").cast("double").alias("avg_value"),
        F.count_distinct("_x").cast("bigint").alias("cardinality"))


def histogram(docs: DataFrame, field: str, width: float) -> DataFrame:
    """Half-open buckets [b, b + width) holding at least one value."""
    x = as_number(F.col(f"`{field}`"))
    w = F.lit(float(width))
    at = F.rint(x / w - 0.5)
    # A division may round across a bound; the products decide.
    at = F.when(at * w > x, at - 1).when((at + 1) * w <= x, at + 1).otherwise(at)
    bucket = at * w + 0.0
    return (docs.select(bucket.alias("bucket")).where(F.col("bucket").isNotNull())
            .groupBy("bucket").agg(F.count(F.lit(1)).cast("bigint").alias("doc_count")))


def nested_terms(docs: DataFrame, parent: str, child: str, size: int = 3) -> DataFrame:
    """Child facets inside each parent bucket, the top ``size`` per parent.

    The window runs over the aggregated (parent, child) counts, not over
    documents, so a parent holding most documents is still one small group.
    """
    pairs = (docs.where(F.col(f"`{parent}`").isNotNull())
             .groupBy(parent, child).agg(F.count(F.lit(1)).alias("_n")))
    parents = pairs.groupBy(parent).agg(F.sum("_n").cast("bigint").alias("parent_count"))
    children = pairs.where(F.col(f"`{child}`").isNotNull())
    w = Window.partitionBy(parent).orderBy(F.col("_n").desc(), F.col(f"`{child}`").asc())
    ranked = children.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= size)
    return (parents.join(ranked, parent)
            .select(parent, "parent_count", "rank", child, F.col("_n").cast("bigint").alias("doc_count")))


def approx_distinct(docs: DataFrame, group: str, field: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values per group (HyperLogLog++), on request only."""
    return (docs.where(F.col(f"`{group}`").isNotNull())
            .groupBy(group)
            .agg(F.approx_count_distinct(F.col(f"`{field}`"), rsd).cast("double").alias("approx_families")))


def multi_terms_facets(docs: DataFrame, fields: list[str], size: int = 10) -> DataFrame:
    """Several facets in one aggregation: (facet, value) pairs are exploded,
    counted by one grouped aggregation and ranked per facet.

    The ranking window runs over counted values, not documents.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f"`{f}`").cast("string").alias("value"))
                                for f in fields]))
    counts = (docs.select(pairs.alias("_p")).select("_p.*").where(F.col("value").isNotNull())
              .groupBy("facet", "value").agg(F.count(F.lit(1)).cast("bigint").alias("doc_count")))
    w = Window.partitionBy("facet").orderBy(F.col("doc_count").desc(), F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= size)
            .select("facet", "rank", "value", "doc_count"))


def date_histogram(docs: DataFrame, ts: str, unit: str = "month", zone: str = "UTC") -> DataFrame:
    """Documents per calendar bucket of a timestamp in ``zone``, whatever the
    session time zone; empty buckets omitted.

    The instant is turned into ``zone``'s wall-clock time (a zone-free
    timestamp), truncated there, and turned back into an instant.
    """
    session = docs.sparkSession.conf.get("spark.sql.session.timeZone")
    wall = F.convert_timezone(F.lit(session), F.lit(zone), F.col(f"`{ts}`").cast("timestamp_ntz"))
    start = F.date_trunc(unit, wall).cast("timestamp_ntz")
    bucket = F.convert_timezone(F.lit(zone), F.lit(session), start).cast("timestamp")
    return (docs.select(bucket.alias("bucket")).where(F.col("bucket").isNotNull())
            .groupBy("bucket").agg(F.count(F.lit(1)).cast("bigint").alias("doc_count")))


def range_buckets(docs: DataFrame, field: str, ranges: list[tuple[float | None, float | None]]) -> DataFrame:
    """Documents per half-open range [from, to) of a field's numbers; an open
    end is None. Ranges may overlap; a document counts in each it falls in.
    Empty ranges are kept with a zero count."""
    x = as_number(F.col(f"`{field}`"))
    conds = []
    for lo, hi in ranges:
        c = x.isNotNull()
        if lo is not None:
            c = c & (x >= F.lit(float(lo)))
        if hi is not None:
            c = c & (x < F.lit(float(hi)))
        conds.append(c)
    counts = docs.agg(*[F.count_if(c).cast("bigint").alias(f"r{i}") for i, c in enumerate(conds)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(lo).cast("double").alias("from_value"), F.lit(hi).cast("double").alias("to_value"),
                 F.col(f"r{i}").alias("doc_count")) for i, (lo, hi) in enumerate(ranges)])).alias("r")).select("r.*")
