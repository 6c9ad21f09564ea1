"""Extract hygiene and subscriber state.

The raw extract has one row per line read; a line is identified by
(source_file, line_no), and repeated reads of a line are identical copies.
Everything here is an aggregate keyed on that line key, the file, or the
subscriber.  All of them merge partially on the map side, so one huge file
(the backfill) or one very frequent subscriber is reduced before the shuffle
instead of landing whole in one task.

Newest-snapshot selection uses ``max`` over a struct ordered by
(extracted_at, received_at, source_file, line_no): an associative and
commutative choice, so the result does not depend on arrival order, file
order or how often a line was read -- the property incremental upserts rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.functions.cleaning import binary_label, is_blank, is_plain_decimal, utc_date, utc_month, hours_between
from attrition.operators.common import distinct_lines, packed, unpacked
from attrition.sources.tables import EXTRACT_COLUMNS, LINE_KEY

# Snapshot ordering: newest extraction first, then later delivery, file, line.
SNAPSHOT_ORDER = ("extracted_at", "received_at", "source_file", "line_no")

# Columns the current-state table keeps, in order.
CURRENT_STATE_COLUMNS = (
    "customerID", "source_file", "line_no", "extracted_at", "tenure", "Contract",
    "MonthlyCharges", "TotalCharges", "Churn",
)

# Quarantine reasons, checked in this order.
MISSING_ID, BAD_LABEL, BAD_TOTAL = "missing_id", "bad_label", "bad_total"


def newest_snapshot(df: DataFrame, columns=None, key: str = "customerID") -> DataFrame:
    """One row per non-null ``key``: the line that is newest by :data:`SNAPSHOT_ORDER`.

    A maximum over texts makes Spark sort its rows, and spill them where a task reads millions.  So older
    lines are dropped first, by the newest extraction time per ``key``, which needs no sort.  Other texts
    travel as one.
    """
    keep = [c for c in (columns or df.columns) if c != key and c not in SNAPSHOT_ORDER]
    types = dict(df.dtypes)
    texts = [c for c in keep if types[c] == "string"]
    others = [c for c in keep if c not in texts]
    lines = df.filter(F.col(key).isNotNull()).select(key, *SNAPSHOT_ORDER, *others, packed(texts).alias("_texts"))
    times = lines.groupBy(F.col(key).alias("_key")).agg(F.max("extracted_at").alias("_last"))
    # Keys and times compress so well that Spark would take millions of them for a table small enough to broadcast.
    last_lines = lines.join(
        times.hint("shuffle_hash"), (F.col(key) == F.col("_key")) & F.col("extracted_at").eqNullSafe(F.col("_last")), "left_semi")
    newest = last_lines.groupBy(key).agg(F.max(F.struct(*SNAPSHOT_ORDER, *others, "_texts")).alias("_s")).select(key, "_s.*")
    return newest.select(key, *SNAPSHOT_ORDER, *others, *unpacked("_texts", texts)).select(key, *SNAPSHOT_ORDER, *keep)


def current_state(df: DataFrame) -> DataFrame:
    """Each subscriber's newest snapshot, in the current-state table's columns."""
    snap = newest_snapshot(df.select(*CURRENT_STATE_COLUMNS, "received_at"))
    return snap.select(*CURRENT_STATE_COLUMNS)


def line_copies(df: DataFrame, columns=None) -> DataFrame:
    """One row per line with ``copies``, the times it was read.

    Copies of a line are identical, so grouping by the line's columns is a
    hash aggregate with map-side merging (no ``first()``, no sort).
    """
    keep = [c for c in (columns or df.columns) if c not in LINE_KEY]
    return df.groupBy(*LINE_KEY, *keep).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def quarantine_reason(customer_id: str = "customerID", churn: str = "Churn", total: str = "TotalCharges") -> Column:
    """First failing rule, or null for a valid line."""
    cid, label, tot = F.col(customer_id), F.col(churn), F.col(total)
    missing_id = cid.isNull() | (F.trim(cid) == F.lit(""))
    bad_label = label.isNull() | ~label.isin("Yes", "No")
    total_ok = tot.isNull() | (F.trim(tot) == F.lit("")) | is_plain_decimal(tot)
    return (
        F.when(missing_id, F.lit(MISSING_ID))
        .when(bad_label, F.lit(BAD_LABEL))
        .when(~total_ok, F.lit(BAD_TOTAL))
        .otherwise(F.lit(None).cast("string"))
    )


def validate_lines(df: DataFrame) -> DataFrame:
    """Distinct lines with ``status`` ('valid' / 'quarantined') and ``reason``."""
    lines = distinct_lines(df)
    reason = quarantine_reason()
    return lines.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    )


def file_summary(df: DataFrame) -> DataFrame:
    """Per file: rows, distinct lines, quarantined distinct lines, distinct subscribers.

    One scan: a hash aggregate collapses identical copies of each line (with
    their count), then one per-file aggregate counts everything.  Its
    distinct-subscriber count is planned as an aggregate by (file, subscriber)
    first, so one very large file is spread over many tasks.
    """
    per_line = df.groupBy(*LINE_KEY, "customerID", "Churn", "TotalCharges").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
        F.count_if(quarantine_reason().isNotNull()).cast("bigint").alias("quarantined"),
        F.count_distinct("customerID").cast("bigint").alias("subscribers"),
    )


def late_files(df: DataFrame, limit_hours: float = 48.0) -> DataFrame:
    """Per file: extraction and delivery times, delay in hours, late flag, distinct lines."""
    per_file = df.groupBy("source_file").agg(
        F.min("extracted_at").alias("extracted_at"),
        F.min("received_at").alias("received_at"),
        F.count_distinct("line_no").cast("bigint").alias("lines"),
    )
    delay = hours_between("received_at", "extracted_at")
    return per_file.select(
        "source_file", "extracted_at", "received_at",
        delay.alias("delay_hours"), (delay > F.lit(float(limit_hours))).alias("late"), "lines",
    )


def missing_profile(df: DataFrame, columns=EXTRACT_COLUMNS) -> DataFrame:
    """Per column: all rows, nulls (NaN counts for numbers) and blank texts, in one pass."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        x = F.col(c)
        if types[c] in ("double", "float"):
            aggs.append(F.count_if(x.isNull() | F.isnan(x)).alias(f"{c}__n"))
        else:
            aggs.append(F.count_if(x.isNull()).alias(f"{c}__n"))
        aggs.append((F.count_if(is_blank(x)) if types[c] == "string" else F.lit(0)).alias(f"{c}__b"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").cast("bigint").alias("rows"),
            F.col(f"{c}__n").cast("bigint").alias("nulls"),
            F.col(f"{c}__b").cast("bigint").alias("blanks"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*entries)))


def label_balance(df: DataFrame, churn: str = "Churn", positive: str = "Yes") -> DataFrame:
    """Per raw label text (null its own row): rows and the 0/1 label it maps to."""
    return df.groupBy(F.col(churn).alias("churn_text")).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "churn_text", "rows", binary_label("churn_text", positive).alias("label")
    )


def churn_by_extract_day(df: DataFrame) -> DataFrame:
    """Per UTC extract date: distinct lines, churn lines, distinct subscribers, in one aggregate."""
    lines = distinct_lines(df.select(*LINE_KEY, "extracted_at", "customerID", "Churn"))
    return (
        lines.groupBy(utc_date("extracted_at").alias("extract_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count_if(F.col("Churn") == F.lit("Yes")).cast("bigint").alias("churned"),
            F.count_distinct("customerID").cast("bigint").alias("subscribers"),
        )
    )


def churn_by_extract_month(df: DataFrame) -> DataFrame:
    """Per UTC extract month: distinct lines, churn lines and their ratio."""
    lines = distinct_lines(df.select(*LINE_KEY, "extracted_at", "Churn"))
    return (
        lines.groupBy(utc_month("extracted_at").alias("extract_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count_if(F.col("Churn") == F.lit("Yes")).cast("bigint").alias("churned"),
        )
        .withColumn("churn_rate", F.col("churned").cast("double") / F.col("lines").cast("double"))
    )


def subscriber_history(df: DataFrame) -> DataFrame:
    """Per subscriber: snapshot count, first/last extraction, tenure on the kept line, churned ever."""
    lines = distinct_lines(df.filter(F.col("customerID").isNotNull()))
    packed = F.struct(*[F.col(c) for c in SNAPSHOT_ORDER], F.col("tenure"))
    return lines.groupBy("customerID").agg(
        F.count(F.lit(1)).cast("bigint").alias("snapshots"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.max(packed).getField("tenure").alias("last_tenure"),
        F.bool_or(F.col("Churn") == F.lit("Yes")).alias("churned"),
    ).select(
        "customerID", "snapshots", "first_extracted_at", "last_extracted_at", "last_tenure",
        F.coalesce("churned", F.lit(False)).alias("churned"),
    )


def segment_churn(rows: DataFrame, columns) -> DataFrame:
    """Per column and level (null its own level): subscribers, churned, churn rate."""
    cols = list(columns)
    long = rows.select(*[F.col(c).cast("string").alias(c) for c in cols], F.col("Churn")).unpivot(
        ids=["Churn"], values=cols, variableColumnName="column_name", valueColumnName="level"
    )
    return (
        long.groupBy("column_name", "level")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("subscribers"),
            F.count_if(F.col("Churn") == F.lit("Yes")).cast("bigint").alias("churned"),
        )
        .withColumn("churn_rate", F.col("churned").cast("double") / F.col("subscribers").cast("double"))
    )


def churn_events(df: DataFrame) -> DataFrame:
    """One row per subscriber with a 'Yes' line: the first such snapshot and how many there are.

    The first snapshot is the smallest by (extracted_at, received_at,
    source_file, line_no) -- a min over a struct, merged map-side like the
    newest-snapshot choice.
    """
    yes = distinct_lines(
        df.select(*LINE_KEY, "customerID", "extracted_at", "received_at", "tenure", "Churn")
    ).filter(F.col("customerID").isNotNull() & (F.col("Churn") == F.lit("Yes")))
    first = F.min(F.struct(*[F.col(c) for c in SNAPSHOT_ORDER], F.col("tenure"))).alias("_s")
    return yes.groupBy("customerID").agg(first, F.count(F.lit(1)).cast("bigint").alias("yes_snapshots")).select(
        "customerID",
        utc_date(F.col("_s.extracted_at")).alias("churn_date"),
        F.col("_s.tenure").alias("tenure_at_churn"),
        F.col("_s.source_file").alias("source_file"),
        "yes_snapshots",
    )
