"""Cut an ordered list of files into load batches that fit the loader.

Where a batch starts depends on all batches before it. But a batch holds few
files, so a chunk of the list can only be entered at one of its first places.
Each chunk works out, for every such place, where it would be left and how many
batches that takes; following these few numbers from chunk to chunk gives the
real entries, and all chunks then number their batches at once.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.ranking import global_position

CHUNK_FILES = 100_000
# Tasks carry this module's functions, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def next_starts(sizes: np.ndarray, max_files: int, max_bytes: int) -> np.ndarray:
    """For a batch that starts at each file, where the next one starts."""
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    first = np.arange(len(sizes))
    fits = np.searchsorted(total, total[:-1] + max_bytes, side="right") - 1
    return np.minimum(np.clip(fits, first + 1, first + max_files), len(sizes))


def plan_batches(files: DataFrame, max_files: int, max_bytes: int, path_col: str = "path", id_col: str = "file_id",
                 size_col: str = "size", chunk_files: int = CHUNK_FILES) -> DataFrame:
    """Number the load batches of all files: ``file_id, path, size, batch, position``.

    Files are taken by path, ties by id. Each joins the current batch while that
    keeps within ``max_files`` and ``max_bytes``, else it starts the next one; a
    larger file is a batch of its own. A null size counts as 0. A batch's files
    come back from one task, in order.
    """
    if max_files < 1 or chunk_files < max_files:
        raise ValueError("a batch takes at least one file and a chunk at least one batch")
    named = files.select(F.col(id_col).alias("file_id"), F.col(path_col).alias("path"), F.col(size_col).cast("long").alias("size"))
    ordered = global_position(named, [F.col("path").asc(), F.col("file_id").asc()], "place")
    place = F.col("place") - 1
    chunk, offset = F.floor(place / chunk_files), place % chunk_files
    # The first files of a chunk are also shown to the one before, whose last batch may take them.
    shown = F.when((offset < max_files) & (chunk > 0), F.array(F.struct(chunk.alias("chunk"), offset.alias("at")),
                                                               F.struct((chunk - 1).alias("chunk"), (offset + chunk_files).alias("at"))))
    rows = ordered.withColumn("shown", F.explode(F.coalesce(shown, F.array(F.struct(chunk.alias("chunk"), offset.alias("at"))))))
    rows = rows.select("shown.*", "file_id", "path", "size")

    def starts_of(frame: pd.DataFrame) -> tuple[np.ndarray, int]:
        own = min(chunk_files, len(frame))
        return next_starts(frame["size"].fillna(0).to_numpy(np.int64), max_files, max_bytes), own

    def exits(frame: pd.DataFrame) -> pd.DataFrame:
        following, own = starts_of(frame.sort_values("at"))
        leaves, batches = np.arange(own + max_files + 1), np.zeros(own + max_files + 1, np.int64)
        for k in range(own - 1, -1, -1):
            leaves[k], batches[k] = leaves[following[k]], batches[following[k]] + 1
        entries = np.arange(min(max_files, own))
        return pd.DataFrame({"chunk": frame["chunk"].iloc[0], "entry": entries, "leaves": leaves[entries] - own, "batches": batches[entries]})

    # At most ``max_files`` small rows a chunk reach the driver.
    found = {(r.chunk, r.entry): r for r in rows.select("chunk", "at", "size").groupBy("chunk")
             .applyInPandas(exits, "chunk long, entry long, leaves long, batches long").collect()}
    entries, chunk, entry, done = [], 0, 0, 0
    while (chunk, entry) in found:
        entries.append((chunk, entry, done))
        step = found[chunk, entry]
        chunk, entry, done = chunk + 1, step.leaves, done + step.batches

    def numbered(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("at", ignore_index=True)
        following, own = starts_of(frame)
        first, before = int(frame["entry"].iloc[0]), int(frame["done"].iloc[0])
        cuts = [first]
        while cuts[-1] < own:
            cuts.append(int(following[cuts[-1]]))
        sizes = np.diff(cuts)
        out = frame.iloc[first:cuts[-1]][["file_id", "path", "size"]].copy()
        out["batch"] = before + np.repeat(np.arange(1, len(sizes) + 1), sizes)
        out["position"] = np.arange(len(out)) - np.repeat(np.array(cuts[:-1]) - first, sizes) + 1
        return out

    spark = files.sparkSession
    begun = spark.createDataFrame(entries, "chunk long, entry long, done long")
    id_type = named.schema["file_id"].dataType.simpleString()
    return (rows.join(begun, "chunk").groupBy("chunk")
            .applyInPandas(numbered, f"file_id {id_type}, path string, size long, batch long, position long"))
