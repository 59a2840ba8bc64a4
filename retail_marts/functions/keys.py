"""Join keys that keep NULL keys from piling up in one task.

A NULL key never matches in an equi-join, yet a hash shuffle sends every
NULL-key row to the same partition. ``spread_null_key`` replaces a NULL key
by one of ``SPREAD`` values that no real key can equal (they start with a
character ids never hold), chosen by a hash of other columns of the row. The
choice is deterministic, so a retried task sends every row where it went the
first time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPREAD = 1024
NULL_KEY_PREFIX = "\u0000null:"


def spread_null_key(key: str, *spread_by: str) -> Column:
    """The key, or for NULL a never-matching value spread by a hash of ``spread_by``."""
    bucket = F.pmod(F.xxhash64(*spread_by), F.lit(SPREAD)).cast("string")
    return F.coalesce(F.col(key), F.concat(F.lit(NULL_KEY_PREFIX), bucket))
