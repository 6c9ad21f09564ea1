"""Metrics of a fixed churn rule over the generated customers.

The rule (month-to-month contract and tenure under 24 months) stands in for a
model so that the metric operators can be checked on their own; any table
with a 0/1 label and prediction works the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.functions.cleaning import binary_label
from attrition.operators.metrics import confusion_counts, metrics_report, with_ratios
from attrition.sources import tables


def rule_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """label: Churn exactly 'Yes'; prediction: month-to-month and tenure < 24."""
    src = tables.generated_customers(spark, base_dir)
    rule = (F.col("Contract") == F.lit("Month-to-month")) & (F.col("tenure") < F.lit(24))
    return src.select(
        binary_label("Churn").alias("label"),
        F.when(rule, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def _metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_ratios(confusion_counts(rule_predictions(spark, base_dir)))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return confusion_counts(rule_predictions(spark, base_dir))


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return _metrics(spark, base_dir).select("accuracy")


def precision(spark: SparkSession, base_dir: str) -> DataFrame:
    return _metrics(spark, base_dir).select("precision")


def recall(spark: SparkSession, base_dir: str) -> DataFrame:
    return _metrics(spark, base_dir).select("recall")


def f1_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return _metrics(spark, base_dir).select("f1")


def metrics_report_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics_report(_metrics(spark, base_dir), "csv")


def metrics_report_generated(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics_report(_metrics(spark, base_dir), "generated")


# SQL statements of the rule's metrics, for checking them with DuckDB.

_COUNTS_SQL = """
WITH p AS (
  SELECT (CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END) AS y,
         (CASE WHEN Contract = 'Month-to-month' AND tenure < 24 THEN 1 ELSE 0 END) AS p
  FROM generated_customers),
c AS (
  SELECT (count(*) FILTER (WHERE y = 0 AND p = 0))::BIGINT AS tn,
         (count(*) FILTER (WHERE y = 0 AND p = 1))::BIGINT AS fp,
         (count(*) FILTER (WHERE y = 1 AND p = 0))::BIGINT AS fn,
         (count(*) FILTER (WHERE y = 1 AND p = 1))::BIGINT AS tp
  FROM p),
m AS (
  SELECT *,
    CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn)::DOUBLE / (tp + tn + fp + fn) END AS accuracy,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0e0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0e0 END AS recall,
    CASE WHEN 2 * tp + fp + fn > 0 THEN 2e0 * tp / (2 * tp + fp + fn) ELSE 0e0 END AS f1
  FROM c)"""

CONFUSION_MATRIX_SQL = _COUNTS_SQL + "\nSELECT tn, fp, fn, tp FROM m"
ACCURACY_SQL = _COUNTS_SQL + "\nSELECT accuracy FROM m"
PRECISION_SQL = _COUNTS_SQL + "\nSELECT precision FROM m"
RECALL_SQL = _COUNTS_SQL + "\nSELECT recall FROM m"
F1_SCORE_SQL = _COUNTS_SQL + "\nSELECT f1 FROM m"
METRICS_REPORT_SQL = _COUNTS_SQL + """
SELECT 'Accuracy' AS Metric, accuracy AS Value FROM m UNION ALL
SELECT 'Precision', precision FROM m UNION ALL
SELECT 'Recall', recall FROM m UNION ALL
SELECT 'F1 Score', f1 FROM m UNION ALL
SELECT 'TP', tp::DOUBLE FROM m UNION ALL
SELECT 'TN', tn::DOUBLE FROM m UNION ALL
SELECT 'FP', fp::DOUBLE FROM m UNION ALL
SELECT 'FN', fn::DOUBLE FROM m"""
