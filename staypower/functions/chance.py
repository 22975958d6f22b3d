"""Deterministic pseudorandom column expressions.

Values are hashes of a seed, a salt and the row key. Unlike ``rand()``, they don't depend on partitioning
or row order, so reruns and task retries produce the same values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

_FRACTION_BITS = 53


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform 64-bit integer. Different salts give independent values for the same key."""
    return xxhash64(xxhash64(lit(f"{salt}:{seed}"), *keys))


def random_below(bound: int, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform integer in [0, `bound`)."""
    return pmod(random_bits(seed, salt, *keys), lit(bound))


def random_fraction(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform double in [0, 1)."""
    return (
        shiftrightunsigned(random_bits(seed, salt, *keys), 64 - _FRACTION_BITS)
        / 2.0**_FRACTION_BITS
    )
