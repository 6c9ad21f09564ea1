"""Seeded row selection: exactly-k blanking and class rebalancing.

Rows are ranked by a keyed uniform (then by key to break hash ties), so the
choice is a pure function of seed and key, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions.keyed import keyed_uniform
from attrition.operators.quantiles import kth_smallest

# Up to this many chosen rows are taken with a top-k and broadcast back.
TOPK_MAX = 100_000


def choose_k(df: DataFrame, key: Sequence[str], k: int, seed: int, tag: str = "missing") -> DataFrame:
    """The keys of exactly min(k, rows) distinct rows chosen at random.

    Small k uses a top-k by (draw, key), which holds at most k rows per task.
    Large k finds the k-th smallest draw exactly with bounded memory and
    filters on it, filling the tie group at the threshold by key order.
    """
    key = list(key)
    ranked = df.select(*key).withColumn("_u", keyed_uniform(seed, tag, *key))
    if k <= 0:
        return ranked.limit(0).select(*key)
    if k <= TOPK_MAX:
        return ranked.orderBy("_u", *key).limit(k).select(*key)
    n = ranked.count()
    if k >= n:
        return ranked.select(*key)
    t = kth_smallest(ranked, "_u", k)
    below = ranked.filter(F.col("_u") < F.lit(t))
    need = k - below.count()
    at = ranked.filter(F.col("_u") == F.lit(t)).orderBy(*key).limit(need)
    return below.select(*key).unionByName(at.select(*key))


def inject_missing(df: DataFrame, col: str, k: int, seed: int, key: Sequence[str] = ("id",)) -> DataFrame:
    """Null ``col`` in exactly k distinct rows (every row if k exceeds them); adds ``blanked``."""
    key = list(key)
    chosen = choose_k(df, key, k, seed).withColumn("blanked", F.lit(True))
    if k <= TOPK_MAX:
        chosen = F.broadcast(chosen)  # at most k rows
    out = df.join(chosen, key, "left").withColumn("blanked", F.coalesce(F.col("blanked"), F.lit(False)))
    dtype = dict(df.dtypes)[col]
    return out.withColumn(col, F.when(F.col("blanked"), F.lit(None).cast(dtype)).otherwise(F.col(col)))


def rebalance_copies(df: DataFrame, label: str = "label", ratio: int | None = None) -> DataFrame:
    """Add ``copies``: r for label-1 rows, 1 for others.

    r defaults to floor(label-0 rows / label-1 rows), at least 1, and is 1 for
    every row when there are no label-1 rows.
    """
    if ratio is None:
        counts = df.agg(
            F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
        ).first()
        ratio = max(1, counts["neg"] // counts["pos"]) if counts["pos"] else 1
    return df.withColumn("copies", F.when(F.col(label) == 1, F.lit(int(ratio))).otherwise(F.lit(1)).cast("int"))


def oversample(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times (a narrow explode; no shuffle)."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies)))).drop("_copy")
