"""Date text normalisation.

Accepted text is ``yyyy-MM-dd``, optionally followed by ``T`` and
``HH:mm:ss`` with an optional fraction of 1 to 9 digits and an optional
``Z`` or ``+hh:mm`` / ``-hh:mm`` offset. Nothing may surround it. No offset
means UTC and a date alone means midnight. The fraction is dropped, not
rounded. Every field must form a real date and time; anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:T(\d{2}):(\d{2}):(\d{2})(?:\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?\z"
)

# The text form used where a timestamp is missing or invalid.
ZERO_DATE_TEXT = "0000-00-00 00:00:00"


def _part(text: Column, group: int) -> Column:
    return F.regexp_extract(text, ISO_DATE_PATTERN, group)


def normalize_timestamp(text: Column | str) -> Column:
    """UTC timestamp in whole seconds, or NULL for NULL or rejected text."""
    raw = F.col(text) if isinstance(text, str) else text
    matches = raw.rlike(ISO_DATE_PATTERN)
    year, month, day = (_part(raw, i).try_cast("int") for i in (1, 2, 3))
    hour = F.coalesce(F.nullif(_part(raw, 4), F.lit("")).try_cast("int"), F.lit(0))
    minute = F.coalesce(F.nullif(_part(raw, 5), F.lit("")).try_cast("int"), F.lit(0))
    second = F.coalesce(F.nullif(_part(raw, 6), F.lit("")).try_cast("int"), F.lit(0))
    offset = _part(raw, 7)
    off_hours = F.substring(offset, 2, 2).try_cast("int")
    off_minutes = F.substring(offset, 5, 2).try_cast("int")
    zone = F.when((offset == "") | (offset == "Z"), F.lit("UTC")).otherwise(offset)
    valid_offset = (offset == "") | (offset == "Z") | (
        (off_hours <= 18) & (off_minutes < 60) & ((off_hours < 18) | (off_minutes == 0))
    )
    fields_ok = (
        matches
        & (hour < 24)
        & (minute < 60)
        & (second < 60)
        & valid_offset
    )
    made = F.try_make_timestamp(year, month, day, hour, minute, second.cast("decimal(8,6)"), zone)
    return F.when(fields_ok, made)


def timestamp_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp, or the zero date when NULL."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.date_format(col, "yyyy-MM-dd HH:mm:ss"), F.lit(ZERO_DATE_TEXT))
