"""Deterministic pseudo-random values, hashed from the data so they are stable across retries and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

MANTISSA_BITS = 53


def random_bits(seed: int, *keys: Column | str) -> Column:
    """Return a 64-bit hash that depends only on `seed` and `keys`."""
    # Codegen does not inline string literals, so a loop that varies the seed compiles only once.
    return xxhash64(lit(str(seed)), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform double in [0, 1) that depends only on `seed` and `keys`."""
    return shiftrightunsigned(random_bits(seed, *keys), 64 - MANTISSA_BITS) / float(
        1 << MANTISSA_BITS
    )
