"""Profile nested JSON objects before a table is declared for them."""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks carry this module's functions, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Fraction(float):
    """A number written with a fraction or exponent."""


def places(value: object) -> Iterator[tuple[str, str]]:
    """Path and JSON type of everything inside an object, itself left out."""
    open_parts = [("", value)]
    while open_parts:
        path, value = open_parts.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, x) for name, x in value.items()]
        else:
            inner = [(path + "[]", x) for x in value]
        for at, x in inner:
            if isinstance(x, (dict, list)):
                yield at, "object" if isinstance(x, dict) else "array"
                open_parts.append((at, x))
            else:
                yield at, ("null" if x is None else "boolean" if isinstance(x, bool) else "string" if isinstance(x, str)
                           else "float" if isinstance(x, float) else "integer")


def profile_objects(objects: DataFrame, group_col: str, text_col: str = "text") -> DataFrame:
    """Every field path with its types: ``group_col, path, json_type, objects, values``.

    A path joins field names by ``.`` and marks the elements of an array by ``[]``.
    ``objects`` counts the top-level objects that hold such a value there,
    ``values`` all such values. Text that is an array counts as its elements. Of
    a name that an object repeats, the last value counts. Null text is skipped;
    text that is no JSON, or neither object nor array, is an error. Counts are
    added up inside the tasks, so only one row per path leaves each batch.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, values = Counter(), Counter()
            for group, text in zip(batch["group"], batch["text"]):
                if text is None:
                    continue
                parsed = json.loads(text, parse_float=_Fraction, parse_constant=_Fraction)
                for item in parsed if isinstance(parsed, list) else [parsed]:
                    if not isinstance(item, dict):
                        raise ValueError(f"not a JSON object: {text[:80]}")
                    found = Counter(places(item))
                    values.update({(group, *at): n for at, n in found.items()})
                    held.update((group, *at) for at in found)
            yield pd.DataFrame([(*at, held[at], n) for at, n in values.items()], columns=["group", "path", "json_type", "objects", "values"])

    rows = objects.select(F.col(group_col).cast("string").alias("group"), F.col(text_col).alias("text"))
    counted = rows.mapInPandas(run, "group string, path string, json_type string, objects long, values long")
    return (counted.groupBy(F.col("group").alias(group_col), "path", "json_type")
            .agg(F.sum("objects").alias("objects"), F.sum("values").alias("values")))
