"""Keys derived from file paths and URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """The part after the last '/'."""
    return F.substring_index(path, "/", -1)


def sample_from_path(path: Column) -> Column:
    """Sample id of a BAM path: its base name up to the first '.'."""
    return F.substring_index(base_name(path), ".", 1)


def record_id_from_path(path: Column, kind: str) -> Column:
    """Id of the LIMS record that a file's path or URI names, such as 'sequencing_lib7'."""
    return F.concat(F.lit(f"{kind}_"), sample_from_path(path))


def parent_dir(path: Column) -> Column:
    """Directory holding ``path``; '/' for top-level entries."""
    parent = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    return F.when(parent == "", F.lit("/")).otherwise(parent)


def ancestors(path: Column) -> Column:
    """'/', then every proper prefix of the path that ends before a '/'."""
    parts = F.split(path, "/")
    n = F.size(parts)
    # parts[0] is '' for absolute paths; prefix of i parts ends before slash i.
    prefixes = F.transform(
        F.sequence(F.lit(2), n - 1),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.when(n <= 2, F.array(F.lit("/"))).otherwise(
        F.concat(F.array(F.lit("/")), prefixes))


def depth(path: Column) -> Column:
    """Number of '/' in a path; '/' itself has depth 0."""
    return F.when(path == "/", F.lit(0)).otherwise(F.size(F.split(path, "/")) - 1)
