"""Price rounding as the store keeps it.

Prices arrive as exact decimals. Whole units and cents are rounded once,
halves away from zero; a value that does not fit the stored type is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_whole_units(price: Column | str) -> Column:
    """Round to ``decimal(10,0)``: 39.99 gives 40, 12.495 gives 12."""
    return F.round(_col(price), 0).try_cast(T.DecimalType(10, 0))


def to_cents(price: Column | str) -> Column:
    """Round to ``decimal(10,2)``."""
    return F.round(_col(price), 2).try_cast(T.DecimalType(10, 2))


def expected_price(list_price: Column | str, sale_price: Column | str) -> Column:
    """The list price, or the sale price when the list price is NULL or zero."""
    lp = _col(list_price)
    return F.when(lp.isNull() | (lp == 0), _col(sale_price)).otherwise(lp)
