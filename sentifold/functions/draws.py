"""Deterministic pseudorandom values derived by hashing a row's key.

Values never depend on partitioning, row order or task attempt, so reruns and task retries
produce identical results.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def random_bits(*key: Column | str | int) -> Column:
    """Hash a key of columns, column names and integer seeds to 64 pseudorandom bits."""
    return xxhash64(
        *[lit(part).cast("long") if isinstance(part, int) else part for part in key]
    )


def random_uniform(*key: Column | str | int) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return (
        shiftrightunsigned(random_bits(*key), 64 - _MANTISSA_BITS)
        * 2.0**-_MANTISSA_BITS
    )


def random_int(bound: Column | int, *key: Column | str | int) -> Column:
    """Return a uniformly distributed integer in ``[0, bound)``."""
    return pmod(random_bits(*key), lit(bound))
