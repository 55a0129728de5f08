"""Record reshaping: nested elements to rows, documents to and from JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.functions.json import whole_json


def flatten_nested(df: DataFrame, array_column: str, drop_fields: tuple[str, ...] = (),
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of an array of structs, minus some child fields.

    Parent fields are not kept unless listed in ``keep`` (for example the
    parent's key), so each element becomes a record of its own.
    """
    element = F.explode(F.col(f"`{array_column}`")).alias("_e")
    exploded = df.select(*[F.col(f"`{k}`") for k in keep], element)
    e = F.col("_e")
    if drop_fields:
        e = e.dropFields(*drop_fields)
    return exploded.select(*[F.col(f"`{k}`") for k in keep], e.alias("_e")).select(*keep, "_e.*")


def to_json_documents(df: DataFrame, key: str = "root_id") -> DataFrame:
    """Each row's body as one JSON object text, keyed; nulls are kept."""
    body = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns if c != key]),
                     {"ignoreNullFields": "false"})
    return df.select(key, body.alias("document"))


def from_json_documents(df: DataFrame, schema: StructType | str, column: str = "document",
                        key: str = "root_id") -> DataFrame:
    """Parse document text into typed fields; invalid JSON is an error."""
    kind = F.schema_of_variant(whole_json(F.col(column)))
    bad = df.where(~F.coalesce(kind.startswith("OBJECT"), F.lit(False))).select(key).limit(5).collect()
    if bad:
        raise ValueError(f"documents are not JSON objects: {[r[0] for r in bad]}")
    return df.select(key, F.from_json(F.col(column), schema).alias("_d")).select(key, "_d.*")


def set_field(df: DataFrame, column: str, field: str, value) -> DataFrame:
    """Add or replace one field of a struct column."""
    return df.withColumn(column, F.col(f"`{column}`").withField(field, F.lit(value)))
