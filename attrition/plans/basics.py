"""Table basics: projection, filtering, previews, counts, ranges, local tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.sources import tables
from attrition.sources.tables import LINE_KEY

LOCAL_TABLE_MAX_ROWS = 100_000


def project_columns(spark: SparkSession, base_dir: str, columns=("customerID", "Contract", "tenure")) -> DataFrame:
    return tables.subscriber_rows(spark, base_dir).select(*columns)


def filter_rows(spark: SparkSession, base_dir: str, contract: str = "Month-to-month") -> DataFrame:
    """Lines whose Contract equals ``contract`` exactly; a null comparison drops the row."""
    return tables.subscriber_rows(spark, base_dir).select(*LINE_KEY, "customerID", "Contract").filter(
        F.col("Contract") == F.lit(contract)
    )


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The n customers with the smallest id: a top-n, repeatable whatever the layout."""
    return tables.generated_customers(spark, base_dir).orderBy("id").limit(n)


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows, exact 'Yes' rows and distinct line keys, in one aggregate."""
    rows = tables.subscriber_rows(spark, base_dir).select(*LINE_KEY, "Churn")
    per_line = rows.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Churn") == F.lit("Yes")).alias("yes")
    )
    return per_line.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("yes"), F.lit(0)).cast("bigint").alias("churn_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
    )


def range_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids 0 .. n-1 for n the number of generated customers."""
    n = tables.generated_customers(spark, base_dir).count()
    return spark.range(n)


def local_table(rows, names, schema: str | None = None, spark: SparkSession | None = None) -> DataFrame:
    """A Spark table from a small set of driver-side rows (tuples) or a pandas frame."""
    spark = spark or SparkSession.active()
    if hasattr(rows, "to_records"):
        if len(rows) > LOCAL_TABLE_MAX_ROWS:
            raise ValueError("local_table is for small driver-side tables")
        return spark.createDataFrame(rows, schema=schema)
    rows = list(rows)
    if len(rows) > LOCAL_TABLE_MAX_ROWS:
        raise ValueError("local_table is for small driver-side tables")
    return spark.createDataFrame(rows, schema=schema or list(names))


def feature_roles_local(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed role table brought to the driver as tuples and back as a Spark table."""
    cols = ("column_name", "role", "position", "positive_value", "fill_missing")
    roles = tables.feature_roles(spark, base_dir).select(*cols).limit(LOCAL_TABLE_MAX_ROWS + 1).collect()
    return local_table(
        [tuple(r) for r in roles],
        cols,
        schema="column_name string, role string, position int, positive_value string, fill_missing string",
        spark=spark,
    )


# SQL statements of what these queries return, for checking them with DuckDB.

PROJECT_COLUMNS_SQL = "SELECT customerID, Contract, tenure FROM subscriber_rows"

FILTER_ROWS_SQL = """
SELECT source_file, line_no, customerID, Contract FROM subscriber_rows WHERE Contract = 'Month-to-month'
"""

PREVIEW_ROWS_SQL = "SELECT * FROM generated_customers ORDER BY id LIMIT 5"

ROW_COUNT_SQL = """
SELECT count(*)::BIGINT AS rows,
       (count(*) FILTER (WHERE Churn = 'Yes'))::BIGINT AS churn_rows,
       (SELECT count(*) FROM (SELECT DISTINCT source_file, line_no FROM subscriber_rows))::BIGINT AS distinct_lines
FROM subscriber_rows
"""

RANGE_SCAN_SQL = "SELECT (row_number() OVER () - 1)::BIGINT AS id FROM generated_customers"

LOCAL_TABLE_SQL = "SELECT column_name, role, position, positive_value, fill_missing FROM feature_roles"
