"""Synthetic customers generated on the executors.

Every column is a keyed draw over the ``id`` column, so a table of any size
is produced in parallel from a range or an id table, and the same ids and
seed give the same rows under any partitioning.  Draws are independent: each
has its own tag.  Exactly k rows then lose their total, after the label is
drawn, as in the original generated-data job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.functions import generators as G
from attrition.functions.keyed import keyed_normal, keyed_uniform
from attrition.operators.sampling import inject_missing
from attrition.sources import tables

DEFAULT_SEED = 42
DEFAULT_MISSING = 11


def generate_customers(ids: DataFrame, seed: int = DEFAULT_SEED, missing: int = DEFAULT_MISSING, key: str = "id") -> DataFrame:
    """Six-column customer table over ``ids``: Contract, PaymentMethod, tenure, charges, Churn."""
    base = ids.select(F.col(key).cast("bigint").alias("id")).select(
        "id",
        G.draw_contract(seed, "id").alias("Contract"),
        G.draw_payment(seed, "id").alias("PaymentMethod"),
        G.draw_tenure(seed, "id").alias("tenure"),
        G.draw_monthly(seed, "id").alias("MonthlyCharges"),
    )
    full = base.select(
        "*",
        G.draw_total(seed, "id", F.col("tenure"), F.col("MonthlyCharges")).alias("TotalCharges"),
        G.draw_churn(seed, "id", F.col("Contract"), F.col("tenure"), F.col("MonthlyCharges")).alias("Churn"),
    )
    blanked = inject_missing(full, "TotalCharges", missing, seed, key=("id",))
    return blanked.select("id", "Contract", "PaymentMethod", "tenure", "MonthlyCharges", "TotalCharges", "Churn")


def _ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.generated_customers(spark, base_dir).select("id")


def gen_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return generate_customers(_ids(spark, base_dir))


def gen_weighted_category(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return _ids(spark, base_dir).select("id", G.draw_contract(seed, "id").alias("Contract"))


def gen_uniform_category(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return _ids(spark, base_dir).select("id", G.draw_payment(seed, "id").alias("PaymentMethod"))


def gen_uniform_int(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return _ids(spark, base_dir).select("id", G.draw_tenure(seed, "id", 1, 73).alias("tenure"))


def gen_clipped_normal(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return _ids(spark, base_dir).select("id", G.draw_monthly(seed, "id").alias("MonthlyCharges"))


def gen_noisy_product(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    src = tables.generated_customers(spark, base_dir)
    z = keyed_normal(seed, "total", "id")
    total = G.noisy_product(F.col("tenure"), F.col("MonthlyCharges"), z, G.TOTAL_NOISE_SD, G.TOTAL_LOW)
    return src.select("id", total.alias("total"))


def gen_logistic_label(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    src = tables.generated_customers(spark, base_dir)
    p = G.sigmoid(G.churn_logit(F.col("Contract"), F.col("tenure"), F.col("MonthlyCharges")))
    return src.select("id", p.alias("p")).select(
        "id", "p", G.logistic_label(keyed_uniform(seed, "churn", "id"), F.col("p")).alias("label")
    )


def inject_missing_totals(spark: SparkSession, base_dir: str, k: int = DEFAULT_MISSING, seed: int = DEFAULT_SEED) -> DataFrame:
    src = tables.generated_customers(spark, base_dir).select("id", "TotalCharges")
    return inject_missing(src, "TotalCharges", k, seed).select("id", "TotalCharges", "blanked")


# SQL statements of the keyed draws, for checking them with DuckDB.


def _u_sql(tag: str, seed: int = DEFAULT_SEED) -> str:
    return (
        f"(((('0x' || substr(md5('{seed}:{tag}:' || id::VARCHAR), 1, 8))::BIGINT)::DOUBLE + 0.5) / 4294967296.0)"
    )


GEN_WEIGHTED_CATEGORY_SQL = f"""
SELECT id, CASE WHEN {_u_sql('contract')} < 0.55 THEN 'Month-to-month'
                WHEN {_u_sql('contract')} < 0.76 THEN 'One year' ELSE 'Two year' END AS Contract
FROM generated_customers
"""

GEN_UNIFORM_CATEGORY_SQL = f"""
SELECT id, ['Electronic check', 'Mailed check', 'Bank transfer (automatic)', 'Credit card (automatic)']
           [least(floor({_u_sql('payment')} * 4), 3)::INTEGER + 1] AS PaymentMethod
FROM generated_customers
"""

GEN_UNIFORM_INT_SQL = f"""
SELECT id, (1 + least(floor({_u_sql('tenure')} * 72), 71))::BIGINT AS tenure FROM generated_customers
"""

INJECT_MISSING_SQL = f"""
WITH ranked AS (SELECT id, TotalCharges, {_u_sql('missing')} AS u FROM generated_customers),
chosen AS (SELECT id FROM ranked ORDER BY u, id LIMIT 11)
SELECT r.id, CASE WHEN c.id IS NULL THEN r.TotalCharges END AS TotalCharges, c.id IS NOT NULL AS blanked
FROM ranked r LEFT JOIN chosen c USING (id)
"""
