"""Deterministic Bernoulli sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = float(2**53)


def hash_uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by ``key`` and ``seed``.

    Unlike ``rand(seed)`` it does not depend on how rows are partitioned, so
    the same seed and input always give the same sample.
    """
    bits = F.xxhash64(F.lit(seed), key)
    return F.pmod(bits, F.lit(2**53)).cast("double") / F.lit(_UNIT)


def bernoulli(key: Column, fraction: float, seed: int) -> Column:
    """True for rows drawn independently with probability ``fraction``."""
    return hash_uniform(key, seed) < F.lit(fraction)
