"""Tokens of text fields, computed JVM-side with built-in functions."""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits, lower-cased.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_TOKEN_RE = regex.compile(TOKEN_PATTERN)


def tokens(col: Column | str) -> Column:
    """Array of lower-cased tokens; null text gives an empty array."""
    c = F.col(col) if isinstance(col, str) else col
    found = F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(F.transform(found, F.lower), F.array().cast("array<string>"))


def query_tokens(text: str | None) -> list[str]:
    """Distinct tokens of a query string, in first-seen order."""
    seen: dict[str, None] = {}
    for tok in _TOKEN_RE.findall(text or ""):
        seen.setdefault(tok.lower(), None)
    return list(seen)


def token_sequence(text: str | None) -> list[str]:
    """All tokens of a string in order, repeats kept."""
    return [t.lower() for t in _TOKEN_RE.findall(text or "")]


def term_frequency(token_array: Column, token: str) -> Column:
    return F.size(F.filter(token_array, lambda t: t == F.lit(token)))


def contains_phrase(token_array: Column, phrase_tokens: list[str]) -> Column:
    """True when the tokens appear consecutively and in order."""
    if not phrase_tokens:
        return F.lit(False)
    padded = F.concat(F.lit(" "), F.array_join(token_array, " "), F.lit(" "))
    return F.contains(padded, F.lit(" " + " ".join(phrase_tokens) + " "))
