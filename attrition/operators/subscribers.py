"""Subscribers over time: dated versions of their state, the base month by month, and how long they stay.

Every result starts from an aggregate per subscriber, or per subscriber and extraction time, that merges on
the map side. What windows order afterwards is bounded: the extraction times of one subscriber, the calendar
months, or the tenures of a contract term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from attrition.functions.cleaning import utc_month
from attrition.operators.common import packed, unpacked
from attrition.operators.extracts import SNAPSHOT_ORDER

# Columns of a stored version besides the subscriber's state. `covered` lists its snapshots.
VERSION_COLUMNS = ("customerID", "valid_from", "valid_to", "snapshots")


def snapshots_in_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per subscriber and extraction time, with ``columns``.

    Of snapshots extracted at the same time, the one delivered last counts (ties: larger file name, then
    line).  A subscriber has at most as many rows as there are extraction times, however often lines repeat.
    """
    later = [c for c in SNAPSHOT_ORDER if c != "extracted_at"]
    newest = df.filter(F.col("customerID").isNotNull()).groupBy("customerID", "extracted_at").agg(
        F.max(F.struct(*later, *columns)).alias("s"))
    return newest.select("customerID", "extracted_at", *[F.col(f"s.{c}").alias(c) for c in (*later, *columns)])


def dated_versions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Runs of neighbouring snapshots that agree in all text ``columns``, one row each.

    ``valid_to`` is the next version's ``valid_from``, null for the newest.  Null equals null.  Lines are dealt by
    subscriber before they are sorted, as a scan task may hold more of them than fit its memory.
    """
    lines = df.filter(F.col("customerID").isNotNull()).select("customerID", *SNAPSHOT_ORDER, packed(columns).alias("state"))
    return _runs(lines.repartition("customerID"), columns)


def _runs(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Versions of lines with packed columns.  Lines already dealt by subscriber aren't shuffled again."""
    in_order = Window.partitionBy("customerID").orderBy("extracted_at")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(in_order))
    marked = snapshots_in_order(lines, ["state"]).withColumn("changed", changed.cast("int"))
    versions = marked.withColumn("run", F.sum("changed").over(in_order)).groupBy("customerID", "run").agg(
        F.min("extracted_at").alias("valid_from"), F.count("*").alias("snapshots"),
        F.min("state").alias("state"), F.collect_list(F.struct(*SNAPSHOT_ORDER)).alias("covered"))
    following = F.lead("valid_from").over(Window.partitionBy("customerID").orderBy("run"))
    dated = versions.withColumn("valid_to", following)
    return dated.select(*VERSION_COLUMNS, *unpacked("state", columns), "covered")


def merge_versions(updates: DataFrame, lines: DataFrame, columns: Sequence[str], untouched: Observation) -> DataFrame:
    """The new versions of all subscribers in ``lines``, given what earlier updates stored.

    The versions know the snapshots they cover, so a late line splits, extends or joins them without a
    look at older lines.  Lines merged before change nothing.  Stored versions, with the number of their update in
    ``version``, and lines go through one shuffle together, which all later steps keep.  Once the result has been
    written, ``untouched`` holds how many stored ``versions`` are of subscribers without a line.
    """
    new = lines.filter(F.col("customerID").isNotNull()).select(
        "customerID", packed(columns).alias("state"), F.array(F.struct(*SNAPSHOT_ORDER)).alias("covered"), F.lit(None).cast("int").alias("version"))
    stored = updates.select("customerID", packed(columns).alias("state"), "covered", "version")
    subscriber = Window.partitionBy("customerID")
    known = stored.unionByName(new).withColumns(
        {"newest": F.max("version").over(subscriber), "touched": F.bool_or(F.col("version").isNull()).over(subscriber)})
    known = known.observe(untouched, F.count_if(~F.col("touched")).alias("versions"))
    current = known.filter(F.col("touched") & (F.col("version").isNull() | (F.col("version") == F.col("newest"))))
    return _runs(current.select("customerID", "state", F.inline("covered")), columns)


def newest_versions(updates: DataFrame) -> DataFrame:
    """Each subscriber's dated versions, from the newest update that touched them."""
    columns = [c for c in updates.columns if c not in (*VERSION_COLUMNS, "covered", "version")]
    newest = F.max("version").over(Window.partitionBy("customerID"))
    rows = updates.select(*VERSION_COLUMNS, "version", packed(columns).alias("state")).withColumn("newest", newest).filter("version = newest")
    return rows.select(*VERSION_COLUMNS, *unpacked("state", columns))


def every_month(changes: DataFrame) -> DataFrame:
    """``changes``, one row per month, with a row of zeros for each month missing between the first and the last."""
    until = F.coalesce(F.add_months(F.lead("month").over(Window.orderBy("month")), -1), "month")
    names = [c for c in changes.columns if c != "month"]
    months = changes.withColumn("until", until).select(
        *names, F.posexplode(F.expr("sequence(month, until, interval 1 month)")).alias("quiet", "month"))
    return months.select("month", *[F.when(F.col("quiet") == 0, F.col(c)).otherwise(0).alias(c) for c in names])


def base_by_month(df: DataFrame) -> DataFrame:
    """Per calendar month: subscribers at its start, joined, left and at its end, and the churn rate.

    Subscribers join with their first snapshot and leave for good with their first 'Yes'.
    """
    month = utc_month("extracted_at")
    each = df.filter(F.col("customerID").isNotNull()).groupBy("customerID").agg(
        F.min(month).alias("first"), F.max(month).alias("last"), F.min(F.when(F.col("Churn") == "Yes", month)).alias("end"))
    event = lambda month, joined, left: F.struct(F.col(month).alias("month"), F.lit(joined).alias("joined"), F.lit(left).alias("left"))
    events = each.select(F.inline(F.array(event("first", 1, 0), event("end", 0, 1), event("last", 0, 0)))).filter(F.col("month").isNotNull())
    # From here on there is one row per month.
    months = every_month(events.groupBy("month").agg(F.sum("joined").alias("joined"), F.sum("left").alias("left")))
    closing = F.sum(F.col("joined") - F.col("left")).over(Window.orderBy("month"))
    return months.withColumn("closing", closing).withColumn("opening", F.col("closing") - F.col("joined") + F.col("left")).select(
        "month", "opening", "joined", "left", "closing",
        F.try_divide(F.col("left").cast("double"), F.col("opening") + F.col("joined")).alias("churn_rate"))


def charges_by_month(df: DataFrame) -> DataFrame:
    """Per calendar month: recurring charges at its start and end, and what joined, rose, fell and was lost.

    A subscriber pays the charge of their newest snapshot, also in months without one, until the month of their
    first 'Yes'.  A missing charge counts as 0.
    """
    charge = F.coalesce(F.nanvl("MonthlyCharges", F.lit(0.0)), F.lit(0.0))
    each = df.filter(F.col("customerID").isNotNull()).groupBy("customerID", utc_month("extracted_at").alias("month")).agg(
        F.max(F.struct(*SNAPSHOT_ORDER, charge.alias("charge"))).alias("newest"),
        F.coalesce(F.bool_or(F.col("Churn") == "Yes"), F.lit(False)).alias("yes"))
    in_order = Window.partitionBy("customerID").orderBy("month")
    paid = each.withColumn("gone", F.bool_or("yes").over(in_order)).select(
        "customerID", "month", "gone", F.when(F.col("gone"), 0.0).otherwise(F.col("newest.charge")).alias("charge"))
    # Once a subscriber has left, both charges are 0, and so are the changes.
    before = F.lag("charge").over(in_order)
    change = F.col("charge") - F.col("before")
    sums = {"joined": F.when(F.col("before").isNull(), F.col("charge")), "raised": F.when(~F.col("gone") & (change > 0), change),
            "lowered": F.when(~F.col("gone") & (change < 0), -change), "lost": F.when(F.col("gone"), F.col("before"))}
    changes = paid.withColumn("before", before).groupBy("month").agg(
        *[F.coalesce(F.sum(value), F.lit(0.0)).alias(name) for name, value in sums.items()])
    net = F.col("joined") + F.col("raised") - F.col("lowered") - F.col("lost")
    closing = F.sum(net).over(Window.orderBy("month"))
    opening = F.coalesce(F.lag("closing").over(Window.orderBy("month")), F.lit(0.0))
    return every_month(changes).withColumn("closing", closing).select("month", opening.alias("opening"), *sums, "closing")


def survival_curve(current: DataFrame, group: str = "Contract") -> DataFrame:
    """Kaplan-Meier estimate of the share still subscribed after each tenure, per ``group``.

    ``current`` has one row per subscriber.  Who has not churned counts as at risk up to their tenure.
    """
    tenures = current.groupBy(group, "tenure").agg(
        F.count("*").alias("subscribers"), F.count_if(F.col("Churn") == "Yes").alias("churned"))
    at_risk = F.sum("subscribers").over(Window.partitionBy(group).orderBy(F.desc("tenure")))
    staying = F.product(1 - F.col("churned") / F.col("at_risk")).over(Window.partitionBy(group).orderBy("tenure"))
    return tenures.withColumn("at_risk", at_risk).select(group, "tenure", "at_risk", "churned", staying.alias("survival"))


def silent_churn(df: DataFrame) -> DataFrame:
    """Per extract month, what became of its subscribers: churned, seen again next month or later, or vanished."""
    month = utc_month("extracted_at")
    seen = df.filter(F.col("customerID").isNotNull()).groupBy("customerID", month.alias("month")).agg(
        F.coalesce(F.bool_or(F.col("Churn") == "Yes"), F.lit(False)).alias("yes"))
    in_order = Window.partitionBy("customerID").orderBy("month")
    fate = F.when(F.bool_or("yes").over(in_order), "churned").when(F.col("next") == F.add_months("month", 1), "next_month").when(
        F.col("next").isNotNull(), "later").otherwise("vanished")
    fates = seen.withColumn("next", F.lead("month").over(in_order)).withColumn("fate", fate)
    return fates.groupBy("month").agg(F.count("*").alias("subscribers"), *[
        F.count_if(F.col("fate") == f).alias(f) for f in ("churned", "next_month", "later", "vanished")])


def month_completeness(df: DataFrame) -> DataFrame:
    """Lines and churn of each extract month as known at the end of it and of every later month."""
    lines = df.select("source_file", "line_no", "extracted_at", "received_at", "Churn").distinct()
    arrived = lines.groupBy(utc_month("extracted_at").alias("extract_month"), utc_month("received_at").alias("received")).agg(
        F.count("*").alias("lines"), F.count_if(F.col("Churn") == "Yes").alias("churned"))
    # From here on there is one row per pair of months. Lines received before their month count from its start.
    last = F.max(F.greatest("extract_month", "received")).over(Window.partitionBy())
    from_month = arrived.withColumn("last", last).withColumn("known_by", F.greatest("extract_month", "received"))
    months = from_month.groupBy("extract_month", "last").agg(F.sum("lines").alias("all_lines")).select(
        "extract_month", "all_lines", F.explode(F.expr("sequence(extract_month, last, interval 1 month)")).alias("known_by"))
    counts = from_month.groupBy("extract_month", "known_by").agg(F.sum("lines").alias("lines"), F.sum("churned").alias("churned"))
    so_far = Window.partitionBy("extract_month").orderBy("known_by")
    return months.join(counts, ["extract_month", "known_by"], "left").select(
        "extract_month", "known_by", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("lines", "churned")], "all_lines"
    ).select("extract_month", "known_by", "lines", "churned", (F.col("lines") / F.col("all_lines")).alias("complete"))
