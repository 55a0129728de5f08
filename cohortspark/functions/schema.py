"""Declared table schemas written as 'name type' lists.

Spark's own DDL parser needs a running session; declared schemas are
module constants, so the few type names they use are mapped here directly.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)

_TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "double": DoubleType(),
    "boolean": BooleanType(), "timestamp": TimestampType(),
}


def _type(name: str) -> DataType:
    name = name.strip().lower()
    if name.startswith("array<") and name.endswith(">"):
        return ArrayType(_type(name[6:-1]))
    return _TYPES[name]


def table_schema(columns: str) -> StructType:
    """``table_schema("a string, b bigint")`` -> StructType with nullable fields."""
    fields = []
    for part in columns.split(","):
        name, dtype = part.split(None, 1)
        fields.append(StructField(name, _type(dtype), True))
    return StructType(fields)


def conform_schema(df, declared: StructType):
    """Cast to the declared types, add missing columns as null and drop
    unknown ones, in declared order. Unreadable values become null.
    Timestamps accept ISO text and a trailing ' UTC'; text without an offset
    is UTC whatever the session's time zone."""
    from pyspark.sql import functions as F

    present = set(df.columns)
    cols = []
    for f in declared.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampType) and not isinstance(df.schema[f.name].dataType, TimestampType):
            text = F.regexp_replace(F.trim(c.cast("string")), r"\s*UTC$", "")
            c = F.try_to_timestamp(F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), F.concat(text, F.lit(" 00:00:00Z")))
                                   .when(text.rlike(r":\d\d(\.\d+)?$") & ~text.rlike(r"[+-]\d\d:\d\d$"), F.concat(text, F.lit("Z")))
                                   .otherwise(text))
        else:
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
