"""Renders logged conversations as chat text, once each.

Chat services often log a conversation anew after each turn, so that most logged conversations are the
beginning of a longer one. A rolling hash names every beginning: the hashes of the turns up to there,
each taken with its turn number, combined by exclusive or. A conversation whose full hash is the
beginning of a longer one is dropped by an anti-join, and so are later copies of an equal one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.sources.tables import read_table

# Turns whose hashes are combined together.
PART_TURNS = 1024

# Chat template of one turn.
TEMPLATE = "<|{role}|>\n{text}<|end|>\n"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """`conv_id` of the conversations that don't begin a longer one; of equal ones the smallest.

    Hashes run within blocks of PART_TURNS turns, and then over the blocks, so that no task has to hold
    or order all turns of a very long conversation.
    """
    hashed = turns.select("conv_id", "turn", F.expr(f"turn div {PART_TURNS}").alias("part"),
                          F.xxhash64("turn", "role", "text").alias("a"), F.xxhash64("text", "role", "turn", F.lit(1)).alias("b"))
    blocks = hashed.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "part", *[F.coalesce(f(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                                for c, f in (("a", F.bit_xor), ("b", F.bit_xor), ("n", F.sum))])
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn")
    beginnings = hashed.withColumns({"n": F.count("*").over(so_far), "a": F.bit_xor("a").over(so_far),
                                     "b": F.bit_xor("b").over(so_far)}).join(before, ["conv_id", "part"])
    beginnings = beginnings.select(
        "conv_id", (F.col("n") + F.col("n_before")).alias("n"), F.col("a").bitwiseXOR(F.col("a_before")).alias("a"),
        F.col("b").bitwiseXOR(F.col("b_before")).alias("b"))
    whole = hashed.groupBy("conv_id").agg(F.count("*").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    distinct = whole.groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    continued = beginnings.join(whole.select("conv_id", F.col("n").alias("total")), "conv_id").filter("n < total")
    return distinct.join(continued.select("n", "a", "b").distinct(), ["n", "a", "b"], "left_anti").select("conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """The maximal conversations as chat text: conv_id, n_turns, text.

    `turns` has conv_id, turn, role and text; other columns are ignored. A conversation is one text, however
    many turns it has. Repeated rows count once. Turns that
    share a number are ordered by role and text. A null role is rendered as `unknown`, a null text as
    empty, and a null turn number as 0. Rows without a conv_id belong to no conversation and are left out.
    """
    turns = turns.filter("conv_id is not null").select(
        "conv_id", F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).distinct()
    kept = turns.join(maximal_conversations(turns), "conv_id")
    start, middle, end = TEMPLATE.replace("{text}", "{role}").split("{role}")
    rendered = F.transform(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))),
                           lambda t: F.concat(F.lit(start), t["role"], F.lit(middle), t["text"], F.lit(end)))
    return kept.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.array_join(rendered, "").alias("text"))


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as chat text."""
    return render_conversations(read_table(spark, base_dir, "conversations"))
