"""Keyed pseudo-random numbers.

A draw is a pure function of (seed, tag, key), so the same rows get the same
values however the table is partitioned, ordered or re-executed after an
executor loss.  Every draw in a job takes its own ``tag``; draws with
different tags are independent.

``u(seed, tag, key) = (h + 0.5) / 2**32`` where ``h`` is the integer value of
the first eight hex digits of ``md5('<seed>:<tag>:<key parts joined by :>')``.
It lies strictly inside (0, 1), so ``ln(u)`` is always defined, and it can be
reproduced outside Spark with any md5 implementation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_uniform(seed: int, tag: str, *keys) -> Column:
    """Uniform draw in (0, 1) keyed on ``keys`` (column names or Columns)."""
    if not keys:
        raise ValueError("keyed_uniform needs at least one key column")
    parts = [F.lit(str(seed)), F.lit(tag)] + [_as_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(TWO_POW_32)


def keyed_normal(seed: int, tag: str, *keys) -> Column:
    """Standard normal draw by Box-Muller over two independent keyed uniforms."""
    u1 = keyed_uniform(seed, f"{tag}:1", *keys)
    u2 = keyed_uniform(seed, f"{tag}:2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
