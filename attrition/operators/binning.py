"""Derived categories: tenure bands and crossed categories."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tenure band edges in months: 0-11, 12-23, 24-47, 48-71, 72 and more.
TENURE_SPLITS = (0.0, 12.0, 24.0, 48.0, 72.0, math.inf)


def band(x, splits: Sequence[float] = TENURE_SPLITS) -> Column:
    """Index i where splits[i] <= x < splits[i+1]; null below the first split or for null x."""
    if list(splits) != sorted(splits) or len(set(splits)) != len(splits) or len(splits) < 2:
        raise ValueError("splits must be strictly increasing with at least two points")
    xc = (F.col(x) if isinstance(x, str) else x).cast("double")
    expr = F.lit(None).cast("int")
    for i in reversed(range(len(splits) - 1)):
        lo, hi = splits[i], splits[i + 1]
        cond = xc >= F.lit(lo)
        if not math.isinf(hi):
            cond = cond & (xc < F.lit(hi))
        expr = F.when(cond, F.lit(i)).otherwise(expr)
    return expr


def cross(a, b, sep: str = "|") -> Column:
    """``a<sep>b`` with texts as stored; null when either is null."""
    ac = F.col(a) if isinstance(a, str) else a
    bc = F.col(b) if isinstance(b, str) else b
    return F.concat(ac, F.lit(sep), bc)
