"""Source files: recursive listings and registration with checksums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.sources.listing import list_tree
from cohortspark.sources.tables import spread

# Files are hashed in chunks, so none is ever held in memory whole.
CHUNK_BYTES = 8 * 1024 * 1024


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``, recursively, with its size in bytes.

    Names that start with ``_`` or ``.`` are listed too. No file is opened.
    """
    return list_tree(spark, root).select("path", "length")


def _chunked_hashes(root: str, chunk_bytes: int):
    """A partition function hashing whole files below ``root`` in chunks through Arrow's
    file systems (local, HDFS, object stores). Built as a closure so it ships
    to executors by value."""
    def hash_files(batches):
        import hashlib

        import pandas as pd
        import pyarrow.fs as pafs
        fs, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            md5s, shas = [], []
            for path in batch["path"]:
                m, s = hashlib.md5(), hashlib.sha256()
                with fs.open_input_stream(base.rstrip("/") + path, compression=None) as f:
                    while True:
                        chunk = f.read(chunk_bytes)
                        if not chunk:
                            break
                        m.update(chunk)
                        s.update(chunk)
                md5s.append(m.hexdigest())
                shas.append(s.hexdigest())
            yield pd.DataFrame({"path": batch["path"], "md5": md5s, "sha256": shas})
    return hash_files


def register_files(spark: SparkSession, root: str, load_tag: str,
                   crc32c: DataFrame | None = None) -> DataFrame:
    """Manifest rows for every file below ``root``, hashed where they lie.

    The file id is derived from the path, so registering again gives the
    same ids. MD5 and SHA-256 come from the bytes; CRC32C is carried over
    from ``crc32c`` (path, crc32c) when supplied, since Spark has no CRC32C.
    """
    listed = list_tree(spark, root)
    hashes = spread(listed.select("path")).mapInPandas(_chunked_hashes(root, CHUNK_BYTES), "path string, md5 string, sha256 string")
    digest = F.sha2("path", 256)
    file_id = F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
                          F.substring(digest, 17, 4), F.substring(digest, 21, 12))
    out = (listed.join(hashes, "path")
           .select(file_id.alias("file_id"), "path", F.col("length").alias("size"),
                   "md5", "sha256", F.col("modified").alias("created"),
                   F.lit(load_tag).alias("load_tag")))
    if crc32c is not None:
        out = out.join(crc32c.select("path", "crc32c"), "path", "left")
    else:
        out = out.withColumn("crc32c", F.lit(None).cast("string"))
    return out.select("file_id", "path", "size", "md5", "sha256", "crc32c", "created", "load_tag")
