"""Evaluation as distributed aggregates.

The confusion matrix is one aggregate of four conditional counts with
map-side partial merging; the ratios are expressions over that one row.  No
scored row is pulled to the driver.  Precision, recall and F1 are for the
positive class (1), and are 0 when their denominator is 0; accuracy is null
on an empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.operators.common import fetched, in_ranges

# Report rows, in the order each job writes them.
CSV_LAYOUT = ("Accuracy", "Precision", "Recall", "F1 Score", "TP", "TN", "FP", "FN")
GENERATED_LAYOUT = ("TP", "TN", "FP", "FN", "Precision", "Recall", "F1 Score")
LAYOUTS = {"csv": CSV_LAYOUT, "generated": GENERATED_LAYOUT}

_METRIC_COLUMNS = {
    "Accuracy": "accuracy",
    "Precision": "precision",
    "Recall": "recall",
    "F1 Score": "f1",
    "TP": "tp",
    "TN": "tn",
    "FP": "fp",
    "FN": "fn",
}


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp (bigint); all four present, zeros on an empty input."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    return df.agg(
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
    )


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and f1 to a row of confusion counts."""
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    zero = F.lit(0.0)
    return counts.select(
        "*",
        F.try_divide(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        F.coalesce(F.try_divide(tp, tp + fp), zero).alias("precision"),
        F.coalesce(F.try_divide(tp, tp + fn), zero).alias("recall"),
        F.coalesce(F.try_divide(F.lit(2.0) * tp, F.lit(2.0) * tp + fp + fn), zero).alias("f1"),
    )


def evaluate(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts and ratios in one row."""
    return with_ratios(confusion_counts(df, label, prediction))


def metrics_report(metrics: DataFrame, layout: str = "csv") -> DataFrame:
    """(Metric, Value) rows in the layout's fixed order; counts as whole doubles."""
    names = LAYOUTS[layout]
    entries = [
        F.struct(F.lit(n).alias("Metric"), F.col(_METRIC_COLUMNS[n]).cast("double").alias("Value")) for n in names
    ]
    return metrics.select(F.inline(F.array(*entries))).coalesce(1)


def score_bins(df: DataFrame, score: str, label: str, bins: int = 100) -> DataFrame:
    """ROC curve as a table: rows, positives, tpr and fpr at each bin's lower edge.

    bin = floor(bins * score), with a score of 1 in the top bin; every bin
    0 .. bins-1 appears.  Rates are cumulative from the top bin down.
    """
    s = F.col(score).cast("double")
    b = F.least(F.floor(s * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    y = F.col(label).cast("int")
    per_bin = df.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_if(y == 1).cast("bigint").alias("positives")
    )
    all_bins = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    # At most ``bins`` rows: the cumulative window runs on a bounded table.
    full = all_bins.join(per_bin, "bin", "left").select(
        "bin",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
    )
    down = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    pos_at_or_above = F.sum("positives").over(down)
    neg_at_or_above = F.sum(F.col("rows") - F.col("positives")).over(down)
    total_pos = F.sum("positives").over(everything)
    total_neg = F.sum(F.col("rows") - F.col("positives")).over(everything)
    return full.select(
        "bin",
        "rows",
        "positives",
        F.coalesce(F.try_divide(pos_at_or_above.cast("double"), total_pos.cast("double")), F.lit(0.0)).alias("tpr"),
        F.coalesce(F.try_divide(neg_at_or_above.cast("double"), total_neg.cast("double")), F.lit(0.0)).alias("fpr"),
    )


def area_under_roc(df: DataFrame, score: str, label: str, partitions: int | None = None) -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ranked correctly, ties counting half.

    Scores are first reduced to distinct values with per-value label counts
    (an aggregate with map-side merging), then range-partitioned by score.
    Each range partition takes a local running sum of negatives, and the
    offset of each partition comes from a table of per-partition totals -- a
    distributed prefix sum, so no single task sees all scores.  Output: auc
    (null if either label is absent), positives, negatives.
    """
    spark = df.sparkSession
    y = F.col(label).cast("int")
    per_score = df.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(y == 1).cast("bigint").alias("pos"), F.count_if(y != 1).cast("bigint").alias("neg")
    )
    ranged = in_ranges(per_score, "s", partitions=partitions)
    try:
        totals = fetched(ranged.groupBy("part").agg(F.sum("neg").alias("part_neg"), F.min("s").alias("part_min")))
        order = Window.orderBy("part_min").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select("part", F.coalesce(F.sum("part_neg").over(order), F.lit(0)).alias("offset"))
        local = Window.partitionBy("part").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
        below = ranged.withColumn("neg_below_local", F.coalesce(F.sum("neg").over(local), F.lit(0)))
        # One row per range partition: a bounded broadcast.
        joined = below.join(F.broadcast(offsets), "part")
        wins = F.col("pos").cast("double") * (
            (F.col("offset") + F.col("neg_below_local")).cast("double") + F.lit(0.5) * F.col("neg").cast("double")
        )
        result = joined.agg(
            F.sum(wins).alias("wins"),
            F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
            F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        ).collect()[0]
    finally:
        ranged.unpersist()
    pairs = result["positives"] * result["negatives"]
    auc = None if pairs == 0 else float(result["wins"]) / float(pairs)
    return spark.createDataFrame(
        [(auc, int(result["positives"]), int(result["negatives"]))],
        "auc double, positives bigint, negatives bigint",
    )


def area_under_roc_by(df: DataFrame, groups: list[str], margin: str, label: str, step: float = 0.001) -> DataFrame:
    """AUC of every group at once, from log-odds rounded to ``step``; equal ones count half.

    Rows are counted per group and rounded value before any shuffle, and log-odds beyond 40 count as 40.
    So a group has at most 80 / ``step`` counts, whatever its size.  ``auc`` is null where a label is absent.
    """
    level = F.round(F.greatest(F.least(F.col(margin), F.lit(40.0)), F.lit(-40.0)) / step).alias("level")
    y = F.col(label).cast("int")
    counts = df.groupBy(*groups, level).agg(F.count_if(y == 1).cast("double").alias("pos"), F.count_if(y != 1).cast("double").alias("neg"))
    lower = Window.partitionBy(*groups).orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("pos") * (F.coalesce(F.sum("neg").over(lower), F.lit(0.0)) + F.col("neg") / 2)
    return counts.withColumn("wins", wins).groupBy(*groups).agg(
        F.try_divide(F.sum("wins"), F.sum("pos") * F.sum("neg")).alias("auc"))


def risk_tenths(df: DataFrame, score: str, label: str, key: str) -> DataFrame:
    """Rows and positives in each tenth of the rows by falling score, 1 the highest.

    Row r of n is in tenth ceil(10 r / n); ties are ordered by a hash of ``key``.  Rows are numbered within
    ranges of the order, so that no task sorts them all.  ``captured`` is the share of all positives in this
    tenth and those before it, null if there are none.
    """
    spark = df.sparkSession
    rows = df.select(F.col(score).alias("s"), F.col(label).cast("long").alias("y"), F.xxhash64(key).alias("h"))
    falling = [F.desc("s"), F.asc("h")]
    ranged = in_ranges(rows, *falling)
    try:
        sizes = fetched(ranged.groupBy("part").agg(F.count("*").alias("size")))
        before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        offsets = sizes.select("part", before.alias("before"), F.sum("size").over(Window.partitionBy()).alias("n"))
        # One row per range: a bounded broadcast.
        placed = ranged.withColumn("r", F.row_number().over(Window.partitionBy("part").orderBy(*falling))).join(F.broadcast(offsets), "part")
        tenth = F.expr("cast((10 * (r + before) + n - 1) div n as int)")
        counts = placed.groupBy(tenth.alias("tenth")).agg(F.count("*").alias("examples"), F.sum("y").alias("churned")).collect()
    finally:
        ranged.unpersist()
    tenths = spark.createDataFrame(counts, "tenth int, examples bigint, churned bigint").coalesce(1)
    so_far, every = F.sum("churned").over(Window.orderBy("tenth")), F.sum("churned").over(Window.partitionBy())
    return tenths.select("tenth", "examples", "churned", (F.col("churned") / F.col("examples")).alias("churn_rate"),
                         F.try_divide(so_far.cast("double"), every).alias("captured"))
