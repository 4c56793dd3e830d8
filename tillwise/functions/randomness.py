"""Deterministic pseudorandom numbers derived from a seed and a row key.

Unlike `rand`, the values are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    lit,
    log,
    sha2,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)


def shuffle_key(seed: int, *keys: Column | str) -> Column:
    """Return a cheap hash for sorting rows in pseudorandom order."""
    return xxhash64(lit(seed), *keys)


def hash_uniform(seed: int | str, *keys: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1) that is unpredictable without the seed."""
    digest = sha2(to_json(struct(lit(str(seed)).alias("seed"), *keys)), 256)
    return (conv(substring(digest, 1, 13), 16, 10).cast("double") + 0.5) / float(16**13)


def laplace_noise(scale: Column, uniform: Column) -> Column:
    """Generate zero-mean Laplace noise by inverse transform sampling."""
    return scale * when(uniform < 0.5, log(2 * uniform)).otherwise(
        -log(2 - 2 * uniform)
    )
