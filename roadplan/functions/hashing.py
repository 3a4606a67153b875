"""Seeded, order-free pseudo-random numbers derived from row keys."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_uniform(text: Column) -> Column:
    """Uniform number in (0, 1): (v + 0.5) / 2^32 with v the unsigned integer of
    the first 8 hex digits of md5(text). Same value on any partitioning."""
    v = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (v + F.lit(0.5)) / F.lit(4294967296.0)


def keyed_standard_normal(seed: int, key: Column) -> Column:
    """Standard normal draw per key by Box-Muller over two md5 uniforms."""
    u1 = md5_uniform(F.concat(F.lit(f"{seed}:"), key, F.lit(":1")))
    u2 = md5_uniform(F.concat(F.lit(f"{seed}:"), key, F.lit(":2")))
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
