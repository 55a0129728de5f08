"""Creation stamps in the encodings documents use."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_STAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Largest millisecond count a Spark timestamp holds (about year 294,000).
_MAX_MILLIS = 9_223_372_036_854


def as_utc(as_of: datetime | str) -> datetime:
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def stamp_text(as_of: datetime | str) -> str:
    """The document stamp text for a point in time, in UTC."""
    return as_utc(as_of).strftime("%Y-%m-%d %H:%M:%S")


def epoch_millis(as_of: datetime | str) -> int:
    return int(as_utc(as_of).timestamp() * 1000)


def parse_stamp_utc(col: Column, fmt: str = STAMP_FORMAT) -> Column:
    """Read text of ``fmt`` as UTC whatever the session time zone."""
    return F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit(fmt + "X"))


def normalize_created(col: Column) -> Column:
    """Stamp text, or epoch-millisecond digits, as a timestamp; else null."""
    millis = col.try_cast("bigint")
    return (F.when(col.rlike(_STAMP_RE), parse_stamp_utc(col))
            .when(col.rlike(r"^[0-9]+$") & (millis <= F.lit(_MAX_MILLIS)),
                  F.timestamp_millis(millis)))
