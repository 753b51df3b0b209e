"""Deterministic, hash-based pseudo-random values that are unaffected by row order and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_key(id_col: str, seed: int | str) -> Column:
    """Build a pseudo-random sort key: the MD5 hex digest of '<seed>|<id>', followed by the ID as a tiebreaker."""
    return F.concat(F.md5(F.concat(F.lit(f"{seed}|"), id_col)), id_col)


def uniform(id_col: str, salt: str) -> Column:
    """Hash the ID to a uniform value in [0, 1). Different salts give independent draws."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.lit(salt)), 11) * 2.0**-53


def hash_bucket(id_col: str, salt: str, num_buckets: Column | int) -> Column:
    """Hash the ID to a uniformly distributed bucket in [0, num_buckets)."""
    return F.pmod(F.xxhash64(id_col, F.lit(salt)), F.lit(num_buckets)).cast("int")
