"""Cleaning of category levels: one spelling per level, and gaps filled from the same subscriber's other snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.operators.common import small_table
from attrition.operators.extracts import SNAPSHOT_ORDER


def respellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, text, level) of texts that differ only in case from a more frequent one, ``level``.

    Ties go to the first text in code point order.  All columns are counted in one pass.
    """
    texts = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in columns])))
    counts = texts.filter(F.col("text").isNotNull()).groupBy("column_name", "text").count()
    levels = counts.groupBy("column_name", F.lower("text").alias("folded")).agg(
        F.min(F.struct(-F.col("count"), "text")).getField("text").alias("level"), F.collect_list("text").alias("texts"))
    spelt = levels.filter(F.size("texts") > 1).select("column_name", F.explode("texts").alias("text"), "level")
    return spelt.filter(F.col("text") != F.col("level"))


def unify_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with surrounding spaces removed from ``columns``, empty text as null, and one spelling per level."""
    df = df.withColumns({c: F.nullif(F.trim(c), F.lit("")) for c in columns})
    changes = respellings(df, columns)
    local = small_table(changes)
    for c in columns:
        mine = (changes if local is None else F.broadcast(local)).filter(F.col("column_name") == c)
        df = df.join(mine.select(F.col("text").alias(c), "level"), c, "left").withColumn(c, F.coalesce("level", c)).drop("level")
    return df


def fill_from_neighbours(df: DataFrame, columns: Sequence[str], key: str = "customerID") -> DataFrame:
    """Nulls take the value of the key's nearest earlier snapshot that has one, else of the nearest later one.

    Rows without a key keep their nulls and stay out of the windows, which they would fill as one group.
    """
    earlier = Window.partitionBy(key).orderBy(*SNAPSHOT_ORDER)
    later = Window.partitionBy(key).orderBy(*[F.desc(c) for c in SNAPSHOT_ORDER])
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(earlier), F.last(c, ignorenulls=True).over(later)) for c in columns}
    keyed = df.filter(F.col(key).isNotNull())
    return keyed.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns]).unionByName(df.filter(F.col(key).isNull()))
