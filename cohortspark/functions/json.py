"""Text that must be exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column) -> Column:
    """The text as a variant, or null unless it is one JSON value and nothing else.

    The parser stops after a first value and ignores what follows. So the text
    is put in an array before a hash of itself: only a single complete value
    leaves that hash in second place.
    """
    mark = F.sha2(text.cast("binary"), 256)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    alone = F.try_variant_get(both, "$[1]", "string") == mark
    return F.when(alone, F.try_variant_get(both, "$[0]", "variant"))
