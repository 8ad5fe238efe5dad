"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand()``, they are stable across partitioning, row order and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def keyed_hash(seed: int | str, *keys: Column | str) -> Column:
    """Return a seeded 64-bit hash of the key. Sorting by it gives a pseudorandom row order."""
    return F.xxhash64(F.lit(str(seed)), *keys)


def keyed_uniform(
    seed: int | str, *keys: Column | str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Sample a uniform value for the key, strictly between ``low`` and ``high``."""
    bits = F.shiftrightunsigned(keyed_hash(seed, *keys), 64 - _FRACTION_BITS)
    return low + (high - low) * ((bits + 0.5) / float(2**_FRACTION_BITS))


def keyed_normal_vector(
    seed: int | str, key: Column, size: int, mean: float, stddev: float
) -> Column:
    """Sample ``size`` independent normal values for the key using the Box-Muller transform."""

    def sample_normal(index: Column) -> Column:
        radius = F.sqrt(-2.0 * F.log(keyed_uniform(f"{seed}:radius", key, index)))
        angle = keyed_uniform(f"{seed}:angle", key, index, high=2 * math.pi)
        return (mean + stddev * radius * F.cos(angle)).cast("float")

    return F.transform(F.sequence(F.lit(1), F.lit(size)), sample_normal)
