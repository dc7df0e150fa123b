"""Deterministic pseudo-random numbers derived by hashing column values.

Unlike ``rand()``, the results are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)


def hash_uniform(seed: int | Column, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def md5_bucket(seed: int, n_buckets: int, *columns: Column | str) -> Column:
    """Assign a bucket in ``[0, n_buckets)`` that is reproducible in any system with MD5.

    The bucket is the first 8 hex digits of the MD5 of ``seed:value:value...`` modulo ``n_buckets``.
    """
    digest = md5(concat_ws(":", lit(seed), *columns))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") % n_buckets
