"""Deterministic hashing used for sampling decisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_bucket(key) -> Column:
    """Bucket 0..9999 of a text key.

    The first 8 hex digits of the lower-case hex MD5 of the key's UTF-8 bytes,
    read as a base-16 integer, modulo 10000. The choice depends only on the
    key, so reruns, partial inputs and other engines agree.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long"), F.lit(10000))


def in_share(key, percent: float) -> Column:
    """True when the key falls in a fixed ``percent`` share of all keys."""
    return share_bucket(key) < F.lit(percent * 100)
