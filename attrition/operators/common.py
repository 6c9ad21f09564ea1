"""Small helpers shared by operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table a join may broadcast by row count; sides above it are shuffled.
BROADCAST_MAX_ROWS = 200_000
# From this many text columns on, packing them for a shuffle is worth the work.
MANY_TEXTS = 6


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    The count runs a job, so pass small aggregated tables (vocabularies,
    manifests, per-bin totals) that are cheap to count or already cached.
    Larger sides are returned unchanged and the planner shuffles them.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def small_table(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame | None:
    """``df`` fetched once into a local table when it has at most ``max_rows`` rows, else None.

    For small derived tables (per-split offsets) that a join would otherwise
    recompute after a size check: one job computes and fetches them, and the
    local copy is broadcast.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return df.sparkSession.createDataFrame(rows, df.schema)


def packed(columns: Sequence[str]) -> Column:
    """Text columns as one text, which takes some two thirds of their room in a shuffle."""
    return F.to_json(F.array(*columns))


def unpacked(text: str, columns: Sequence[str]) -> list[Column]:
    """The columns that :func:`packed` put into ``text``, nulls and empty texts as they were."""
    values = F.from_json(text, "array<string>")
    return [values[i].alias(c) for i, c in enumerate(columns)]


def distinct_lines(df: DataFrame, key=("source_file", "line_no")) -> DataFrame:
    """One row per line key.

    Rows that share a line key are identical copies of one line, so a plain
    ``distinct`` over the projected columns keeps exactly one row per key.  It
    is a hash aggregate with map-side partial merging, so a heavily repeated
    line never gathers in one task, and no sort is needed.  ``key`` must be
    among the columns.  Where there are many other texts, they travel as one.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"distinct_lines needs the line key columns {missing}")
    texts = [c for c, kind in df.dtypes if kind == "string" and c not in key]
    if len(texts) < MANY_TEXTS:
        return df.distinct()
    others = [c for c in df.columns if c not in texts]
    lines = df.select(*others, packed(texts).alias("_texts")).distinct()
    return lines.select(*others, *unpacked("_texts", texts)).select(*df.columns)


def in_ranges(df: DataFrame, *order, partitions: int | None = None) -> DataFrame:
    """``df`` dealt by ranges of ``order`` and persisted, with the range's number in ``part``.

    Lets tasks number or sum rows in order, each within its range, and add what the ranges before it
    hold.  Spark samples the bounds of the ranges, and a plan that joins the result with a table derived
    from it may do so twice.  So fetch the sums per range first (:func:`fetched`), and join those.  The caller
    unpersists the result.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)


def fetched(sums: DataFrame) -> DataFrame:
    """A table of few rows per range as a local one, which no longer depends on where it came from."""
    return sums.sparkSession.createDataFrame(sums.collect(), sums.schema)
