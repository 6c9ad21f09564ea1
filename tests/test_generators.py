"""Distributions of the generated customers, within four standard errors."""

import math

from pyspark.sql import functions as F

from attrition.plans.generated import generate_customers

N = 20_000


def test_generated_table_shape_and_shares(spark):
    df = generate_customers(spark.range(N), seed=42, missing=11).cache()
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("Contract") == "Month-to-month").cast("double")).alias("m2m"),
        F.avg((F.col("Churn") == "Yes").cast("double")).alias("yes"),
        F.avg("MonthlyCharges").alias("monthly"),
        F.avg((F.col("MonthlyCharges") == 18.25).cast("double")).alias("low"),
        F.min("tenure").alias("tmin"), F.max("tenure").alias("tmax"),
        F.count_if(F.col("TotalCharges").isNull()).alias("missing"),
        F.min("TotalCharges").alias("tot_min"),
        F.countDistinct("PaymentMethod").alias("pm"),
    ).first()
    assert row["n"] == N and row["missing"] == 11 and row["pm"] == 4
    assert (row["tmin"], row["tmax"]) == (1, 72)
    assert abs(row["m2m"] - 0.55) < 4 * math.sqrt(0.55 * 0.45 / N)
    assert abs(row["yes"] - 0.159) < 4 * math.sqrt(0.159 * 0.841 / N)
    assert abs(row["monthly"] - 65.1) < 4 * 30 / math.sqrt(N)
    assert abs(row["low"] - 0.061) < 4 * math.sqrt(0.061 * 0.939 / N)
    assert row["tot_min"] >= 18.8


def test_generation_ignores_partitioning(spark):
    a = generate_customers(spark.range(3000).coalesce(1)).orderBy("id").collect()
    b = generate_customers(spark.range(3000).repartition(7)).orderBy("id").collect()
    assert a == b
