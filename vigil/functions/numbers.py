"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c) -> Column:
    """Round to two decimals, half away from zero, on the shortest decimal form.

    Spark's ``round`` on a double goes through the value's shortest decimal
    text, so 71.125 gives 71.13 and 12.345 gives 12.35.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2)
