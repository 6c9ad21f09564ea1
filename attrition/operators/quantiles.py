"""Order statistics with bounded memory.

``kth_smallest`` finds an exact order statistic of a numeric column by
iterative narrowing.  While the candidate segment is too large, a mergeable
quantile sketch (``percentile_approx``) proposes edges, one aggregate counts
the values on and between the edges, and only the segment holding the wanted
rank survives to the next round; each round shrinks the candidates by about
the number of edges.  Once at most ``FETCH_MAX`` values remain, they are
sorted inside one aggregate and only the chosen value reaches the driver.  No
task holds more than a sketch or that final, bounded segment.  A value shared
by a large share of rows is found as an edge and returned directly, so heavy
duplicates do not slow it down.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values sorted in one aggregate once the candidate segment is this small (8 MB of doubles).
FETCH_MAX = 1_000_000
# Edges proposed per round, and the sketch accuracy used to place them.
EDGES_PER_ROUND = 1_000
SKETCH_ACCURACY = 100_000
MAX_ROUNDS = 64


def _present(df: DataFrame, col: str) -> DataFrame:
    x = F.col(col).cast("double")
    return df.select(x.alias("x")).filter(x.isNotNull() & ~F.isnan(x))


def kth_smallest(df: DataFrame, col: str, k) -> float:
    """Exact k-th smallest (1-based) non-null, non-NaN value of ``col``.

    ``k`` may be a function of the number of present values, which the first
    round counts (so the median needs no counting pass of its own).
    """
    rank_of = k if callable(k) else (lambda n, k=k: k)
    k = None
    values = _present(df, col)
    lo = hi = None  # open bounds of the candidate segment
    x = F.col("x")
    probs = [i / EDGES_PER_ROUND for i in range(1, EDGES_PER_ROUND)]
    for _ in range(MAX_ROUNDS):
        cand = values
        if lo is not None:
            cand = cand.filter(x > F.lit(lo))
        if hi is not None:
            cand = cand.filter(x < F.lit(hi))
        n = cand.count()
        if k is None:
            k = rank_of(n)
            if k < 1:
                raise ValueError("no value at the requested rank")
        if k > n:
            raise ValueError(f"rank {k} exceeds the {n} values present")
        if n <= FETCH_MAX:
            # At most FETCH_MAX values: sort them in one aggregate, return one.
            got = cand.agg(F.element_at(F.array_sort(F.collect_list("x")), int(k)).alias("v")).first()
            return float(got["v"])
        # Only a large segment pays for the sketch that proposes edges.
        sketch = cand.agg(F.percentile_approx("x", probs, SKETCH_ACCURACY).alias("edges")).first()
        edges = sorted(set(float(e) for e in sketch["edges"]))
        splits = [-math.inf] + edges + [math.inf]
        bucketed = Bucketizer(splits=splits, inputCol="x", outputCol="b").transform(cand)
        edge_arr = F.array(*[F.lit(e) for e in edges])
        b = F.col("b").cast("int")
        on_edge = (b >= 1) & (x == F.element_at(edge_arr, F.greatest(b, F.lit(1))))
        counts = {
            (r["b"], r["on_edge"]): r["n"]
            for r in bucketed.groupBy(b.alias("b"), on_edge.alias("on_edge")).agg(F.count(F.lit(1)).alias("n")).collect()
        }
        # Walk segments in value order: (lo,e1), e1, (e1,e2), e2, ..., eE, (eE,hi).
        cum = 0
        chosen = None
        for i in range(len(edges) + 1):
            if i >= 1:
                c = counts.get((i, True), 0)
                if cum + c >= k:
                    return edges[i - 1]
                cum += c
            c = counts.get((i, False), 0)
            if cum + c >= k:
                chosen = i
                break
            cum += c
        if chosen is None:
            raise RuntimeError("rank walk did not find the segment; input changed between passes")
        k -= cum
        lo = edges[chosen - 1] if chosen >= 1 else lo
        hi = edges[chosen] if chosen < len(edges) else hi
    raise RuntimeError("exact quantile did not converge")


def lower_median(df: DataFrame, col: str) -> tuple[float, int]:
    """Smallest value with at least half of the present values at or below it.

    Returns (median, number of present values).  Fails when no value is present.
    """
    counted = {}

    def middle(n: int) -> int:
        if n == 0:
            raise ValueError(f"column {col!r} has no non-missing values to take a median of")
        counted["n"] = n
        return (n + 1) // 2

    value = kth_smallest(df, col, middle)
    return value, counted["n"]


def approx_median(df: DataFrame, col: str, relative_error: float = 0.001) -> tuple[float, int]:
    """Median within ``relative_error`` in rank, from a mergeable sketch; (value, present count)."""
    if relative_error <= 0:
        return lower_median(df, col)
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    row = _present(df, col).agg(
        F.percentile_approx("x", 0.5, accuracy).alias("m"), F.count(F.lit(1)).alias("n")
    ).first()
    if row["n"] == 0:
        raise ValueError(f"column {col!r} has no non-missing values to take a median of")
    return float(row["m"]), int(row["n"])
