"""Complete listings of a folder, hidden names included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.sources.sinks import write_and_read

_ENTRIES = "path string, is_folder boolean, length bigint, modified timestamp"


def _entries_of(root: str, rows: int = 10_000):
    """List folders, given by their path below ``root``; built as a closure so it ships by value.

    A folder may hold millions of files, so entries are passed on ``rows`` at a
    time. Local and mounted folders are also read that way; other stores list a
    folder at once.
    """
    def run(batches):
        import os
        from itertools import islice

        import pandas as pd
        import pyarrow.fs as pafs
        store, base = pafs.FileSystem.from_uri(root)
        base = base.rstrip("/")

        def local(folder):
            with os.scandir(base + folder or "/") as entries:
                for e in entries:
                    at = e.path[len(base):]
                    try:
                        about = e.stat()
                        yield at, e.is_dir(), 0 if e.is_dir() else about.st_size, about.st_mtime_ns // 1000 * 1000
                    except FileNotFoundError:  # a link to nothing
                        yield at, False, 0, e.stat(follow_symlinks=False).st_mtime_ns // 1000 * 1000

        def remote(folder):
            for e in store.get_file_info(pafs.FileSelector(base + folder or "/")):
                yield e.path[len(base):], e.type == pafs.FileType.Directory, e.size or 0, e.mtime

        entries_of = local if isinstance(store, pafs.LocalFileSystem) else remote
        for batch in batches:
            found = (e for folder in batch["path"] for e in entries_of(folder))
            while some := list(islice(found, rows)):
                out = pd.DataFrame(some, columns=["path", "is_folder", "length", "modified"])
                yield out.assign(modified=pd.to_datetime(out["modified"], utc=True))
    return run


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: ``path`` (from ``root``, starting with '/'), ``length`` and ``modified``.

    Spark's own file sources pass over names that start with ``_`` or ``.``;
    here they count like all others. Each level of folders is listed by the
    executors at once, and its entries are written before the next one is read.
    """
    folders, files = spark.createDataFrame([("",)], "path string"), None
    while True:
        parts = spark.sparkContext.defaultParallelism
        level = write_and_read(folders.repartition(parts, "path").mapInPandas(_entries_of(root), _ENTRIES), "folder_entries")
        here = level.where(~F.col("is_folder")).drop("is_folder")
        files = here if files is None else files.union(here)
        folders = level.where("is_folder").select("path")
        if not folders.take(1):
            return files
