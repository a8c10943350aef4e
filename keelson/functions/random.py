"""Random numbers made from a row's key and a seed.

They depend on nothing else, so a row has the same numbers in every run,
however the table is partitioned; ``rand(seed)`` numbers change with that.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, *key: str | Column, stream: int = 0) -> Column:
    """A number from [0, 1). Different ``stream`` values give independent numbers of one row."""
    bits = F.xxhash64(F.lit(seed), F.lit(stream), *(F.col(k) if isinstance(k, str) else k for k in key))
    return F.shiftrightunsigned(F.xxhash64(bits), 11) * 2.0 ** -53


def normal(seed: int, *key: str | Column, stream: int = 0) -> Column:
    """A number from the standard normal distribution, made of two uniform ones."""
    radius = F.sqrt(-2 * F.log(1 - uniform(seed, *key, stream=-2 * stream - 1)))
    return radius * F.cos(2 * math.pi * uniform(seed, *key, stream=-2 * stream - 2))
