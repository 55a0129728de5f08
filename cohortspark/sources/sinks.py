"""Writing tables to fresh locations and reading them back.

A job never overwrites the path it reads. Each write goes to a new folder
under the shared working folder; readers then scan that folder, which also
cuts the lineage of long plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortspark.session import new_location


def write_table(df: DataFrame, job: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> str:
    """Write Parquet to a new location and return the path."""
    path = new_location(df.sparkSession, job)
    out = df
    if partition_by:
        # Rebalancing on the partition columns lets adaptive execution merge
        # small partitions and split hot ones, so each value gets few files
        # and a value holding a third of the rows is still written by many
        # tasks. Unpartitioned writes keep the parallelism of their input.
        out = out.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, job: str, partition_by: list[str] | None = None,
                   sort_within: list[str] | None = None) -> DataFrame:
    """Write to a new location and read it with the written types.

    Types of partition columns are not guessed, so an id such as '001' stays text.
    """
    path = write_table(df, job, partition_by, sort_within)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_ndjson(df: DataFrame, job: str) -> str:
    """Export as newline-delimited JSON to a new location; nulls are kept."""
    path = new_location(df.sparkSession, job)
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def _write_texts(root: str):
    """Write each row's text to its path below ``root``; built as a closure so it ships by value."""
    def run(batches):
        import pandas as pd
        import pyarrow.fs as pafs
        store, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            for path, text in zip(batch["path"], batch["text"]):
                target = f"{base.rstrip('/')}/{path}"
                store.create_dir(target.rpartition("/")[0])
                with store.open_output_stream(target, compression=None) as out:
                    out.write(text.encode())
            yield pd.DataFrame({"files": [len(batch)]})
    return run


def write_texts(texts: DataFrame, job: str) -> str:
    """Write rows of ``path`` and ``text`` as one file each below a new location, and return it.

    The tasks write the files in place. Spark's partitioned writers would have
    the driver move them one by one, which takes hours for a million files. A
    repeated task writes the same files again, so paths must not repeat.
    """
    root = new_location(texts.sparkSession, job)
    texts.select("path", "text").mapInPandas(_write_texts(root), "files long").agg({"files": "sum"}).collect()
    return root
