"""Deterministic pseudo-random values derived by hashing a unit's id.

Unlike ``rand()``, they are stable across row order, partitioning and task retries. Each use passes its own ``salt``, so
that samples, splits and folds made with the same seed are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MANTISSA_BITS = 53


def random_bits(id_col: str, seed: int, salt: str) -> Column:
    """Return a 64-bit integer, uniformly distributed over its full range."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), id_col)


def random_group(id_col: str, seed: int, salt: str, n_groups: int) -> Column:
    """Return a uniformly distributed integer in ``[0, n_groups)``."""
    return F.pmod(random_bits(id_col, seed, salt), F.lit(n_groups))


def random_uniform(id_col: str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(
        random_bits(id_col, seed, salt), 64 - MANTISSA_BITS
    ) / float(2**MANTISSA_BITS)
