"""Display formats of the deals report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# US month/day/year with a 12-hour clock; the session time zone is UTC.
DISPLAY_DATE_PATTERN = "M/d/yyyy, h:mm:ss a"


def format_money(price: Column | str) -> Column:
    """``$`` and two decimals without separators; NULL gives ``N/A``."""
    col = F.col(price) if isinstance(price, str) else price
    text = col.cast(T.DecimalType(38, 2)).cast("string")
    return F.coalesce(F.concat(F.lit("$"), text), F.lit("N/A"))


def format_date(ts: Column | str) -> Column:
    """``M/d/yyyy, h:mm:ss AM`` in UTC; NULL gives ``N/A``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.date_format(col, DISPLAY_DATE_PATTERN), F.lit("N/A"))
