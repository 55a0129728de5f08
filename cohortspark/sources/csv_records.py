"""CSV records of files that many tasks read at once.

A line break inside quotes does not end a record, so a line alone does not show
whether it starts one. The number of quotes before it does: it is even outside
a quoted cell. Tasks count the quotes of the part of a file they read; running
totals over the parts then give every line its count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.sources.lims import running_sum


def csv_records(spark: SparkSession, path: str, quote: str = '"') -> DataFrame:
    """Every record of the files at ``path``: ``path, record`` (from 1) and ``text``.

    Blank lines between records are dropped, line breaks inside quotes stay. A
    quote that is never closed takes the rest of its file into one record.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")))
    quotes = F.length("line") - F.length(F.replace("line", F.lit(quote), F.lit("")))
    counted = running_sum(lines.withColumn("_quotes", quotes), "_quotes", "_after")
    outside = (F.col("_after") - F.col("_quotes")) % 2 == 0
    blank = F.rtrim("line", F.lit("\r")) == ""
    marked = counted.where(~(outside & blank)).withColumn("_start", outside.cast("int"))
    numbered = running_sum(marked, "_start", "record")
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    text = F.array_join(F.transform(in_order, lambda x: x["line"]), "\n")
    return numbered.groupBy("path", "record").agg(F.rtrim(text, F.lit("\r")).alias("text"))
