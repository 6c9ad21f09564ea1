"""How far distributions lie apart, and how much groupings tell about churn, from joint counts of one pass."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.operators.common import fetched, in_ranges

NEGLIGIBLE = 1e-9


def value_counts(rows: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """(column_name, level, value, extract_month, count) of every category and number, in one pass.

    A number is in ``value``, a category in ``level``.  ``rows`` has the columns, numbers as doubles, and
    ``extract_month``, null for baseline rows.
    """
    cell = lambda c, level, value: F.struct(F.lit(c).alias("column_name"), level.alias("level"), value.alias("value"))
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    cells = [cell(c, F.col(c), no_number) for c in categorical] + [cell(c, no_text, F.nanvl(c, no_number)) for c in numeric]
    return rows.select("extract_month", F.inline(F.array(*cells))).groupBy("column_name", "level", "value", "extract_month").count()


def _category_drift(levels: DataFrame) -> DataFrame:
    """Half the summed difference of level shares between each month and the baseline, per column.

    ``levels`` are categories counted by :func:`value_counts`.  Null is a level of its own.
    """
    in_month, at_level = Window.partitionBy("column_name", "extract_month"), Window.partitionBy("column_name", "level")
    shares = levels.withColumn("lines", F.sum("count").over(in_month)).withColumn("share", F.col("count") / F.col("lines"))
    known = F.coalesce(F.max(F.when(F.col("extract_month").isNull(), F.col("share"))).over(at_level), F.lit(0.0))
    # Baseline shares add up to 1; what the month's levels leave of it is the share of levels that it lacks.
    shared = F.sum(F.abs(F.col("share") - F.col("known")) - F.col("known"))
    return shares.withColumn("known", known).filter(F.col("extract_month").isNotNull()).groupBy("extract_month", "column_name").agg(
        F.first("lines").alias("lines"), F.greatest((shared + 1) / 2, F.lit(0.0)).alias("drift"))


def drift_by_month(rows: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """(extract_month, column_name, lines, drift) of all columns; ``rows`` is as for :func:`value_counts` and read once."""
    counts = value_counts(rows, categorical, numeric).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        is_number = F.col("column_name").isin(*numeric)
        categories = _category_drift(counts.filter(~is_number))
        # Months times columns: a report, fetched so that the counts can be released.
        return fetched(categories.unionByName(_number_drift(counts.filter(is_number))))
    finally:
        counts.unpersist()


def number_drift(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """:func:`drift_by_month` of numbers alone."""
    return _number_drift(value_counts(rows, (), columns))


def _number_drift(counts: DataFrame) -> DataFrame:
    """Greatest gap between the cumulative shares of each month and of the baseline, per column.

    ``counts`` are numbers counted by :func:`value_counts`; null and NaN are left out.  The gap is
    greatest at or just before one of the month's values.  Counts are dealt by range, so that each task
    sums its own range and adds what the ranges before it hold.
    """
    spark = counts.sparkSession
    ranged = in_ranges(counts, "column_name", "value")
    try:
        # One row per range, column and month.
        present = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("count"))), F.lit(0))
        sums = fetched(ranged.groupBy("part", "column_name", "extract_month").agg(F.sum("count").alias("lines"), present.alias("n")))
        base = F.sum(F.when(F.col("extract_month").isNull(), F.col("n")).otherwise(0))
        earlier = Window.partitionBy("column_name", "extract_month").orderBy("part")
        offsets = sums.withColumns({
            "before": F.sum("n").over(earlier) - F.col("n"), "all": F.sum("n").over(Window.partitionBy("column_name", "extract_month")),
            "all_lines": F.sum("lines").over(Window.partitionBy("column_name", "extract_month"))})
        base_sums = sums.groupBy("part", "column_name").agg(base.alias("b"))
        base_offsets = base_sums.select(
            "part", "column_name", (F.sum("b").over(Window.partitionBy("column_name").orderBy("part")) - F.col("b")).alias("base_before"),
            F.sum("b").over(Window.partitionBy("column_name")).alias("base_all"))

        of_base = F.when(F.col("extract_month").isNull() & F.col("value").isNotNull(), F.col("count")).otherwise(0)
        of_value = F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)
        placed = ranged.withColumn("base_to", F.sum(of_base).over(Window.partitionBy("part", "column_name").orderBy("value")))
        placed = placed.withColumn("base_at", F.sum(of_base).over(Window.partitionBy("part", "column_name", "value")))
        placed = placed.withColumn("to", F.sum(of_value).over(Window.partitionBy("part", "column_name", "extract_month").orderBy("value")))
        placed = placed.filter(F.col("extract_month").isNotNull()).join(
            offsets.drop("lines", "n"), ["part", "column_name", "extract_month"]).join(base_offsets, ["part", "column_name"])
        to, base_to = F.col("before") + F.col("to"), F.col("base_before") + F.col("base_to")
        gap = lambda month, known: F.abs(F.try_divide(month, F.col("all")) - F.try_divide(known, F.col("base_all")))
        gaps = F.greatest(gap(to, base_to), gap(to - F.col("count"), base_to - F.col("base_at")))
        found = placed.groupBy("extract_month", "column_name").agg(
            F.first("all_lines").alias("lines"), F.max(F.when(F.col("value").isNotNull(), gaps)).alias("drift"))
        # Months times columns: a report, fetched so that the counts can be released.
        return spark.createDataFrame(found.collect(), found.schema)
    finally:
        ranged.unpersist()


def cross_information(rows: DataFrame, columns: Sequence[str], label: str = "label") -> DataFrame:
    """What each pair of columns tells about a 0/1 label, beside what each column tells alone.

    Values are mutual information in nats; null is a level of its own.  All pairs, and each column with
    itself, are counted in one pass; only one sum per pair reaches the driver.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    entry = lambda i, j: F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(columns[i]).alias("a"), F.col(columns[j]).alias("b"))
    groups = rows.select(label, F.inline(F.array(*[entry(i, j) for i, j in pairs]))).groupBy("i", "j", "a", "b").agg(
        F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("yes"))
    x_log_x = lambda x: F.when(x > 0, x * F.log(x)).otherwise(0.0)
    no = F.col("n") - F.col("yes")
    sums = groups.groupBy("i", "j").agg(F.sum("n").alias("n"), F.sum("yes").alias("yes"),
                                        F.sum(x_log_x(F.col("yes")) + x_log_x(no) - x_log_x(F.col("n"))).alias("s")).collect()

    def information(r) -> float:
        whole = sum(sign * x * math.log(x) for sign, x in ((1, r["yes"]), (1, r["n"] - r["yes"]), (-1, r["n"])) if x)
        return _shown((r["s"] - whole) / r["n"])

    known = {(r["i"], r["j"]): information(r) for r in sums}
    report = [(columns[i], columns[j], known[i, i], known[j, j], known[i, j], _shown(known[i, j] - max(known[i, i], known[j, j])))
              for i, j in known if i < j]
    return rows.sparkSession.createDataFrame(
        sorted(report, key=lambda r: -r[-1]),
        "column_a string, column_b string, information_a double, information_b double, information_cross double, gain double").coalesce(1)


def _shown(value: float) -> float:
    return value if value >= NEGLIGIBLE else 0.0
