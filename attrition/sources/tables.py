"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; callers select the columns they need so that Spark prunes the
scan and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SUBSCRIBER_ROWS = "subscriber_rows"
GENERATED_CUSTOMERS = "generated_customers"
FEATURE_ROLES = "feature_roles"

# The columns of a subscriber extract file, in file order.
EXTRACT_COLUMNS = (
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
)

# Delivery metadata that comes with each extract file.
DELIVERY_COLUMNS = ("source_file", "line_no", "extracted_at", "received_at")

# A line of the extract is identified by its file and line number.
LINE_KEY = ("source_file", "line_no")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def subscriber_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SUBSCRIBER_ROWS)


def generated_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, GENERATED_CUSTOMERS)


def feature_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FEATURE_ROLES)

# The extract's categorical columns, in model order (as the role table lists them);
# the SQL checks spell them out because SQL needs literal column names.
EXTRACT_CATEGORICAL = (
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod",
)
