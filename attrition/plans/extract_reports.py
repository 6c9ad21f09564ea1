"""Reports over the raw subscriber extract: hygiene, delivery and churn over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import extracts as X
from attrition.operators.binning import TENURE_SPLITS, band
from attrition.operators.common import distinct_lines
from attrition.operators.levels import fill_from_neighbours, unify_spellings
from attrition.plans.roles import spec_from_roles
from attrition.sources import tables
from attrition.sources.tables import LINE_KEY


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.subscriber_rows(spark, base_dir)


def subscriber_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.current_state(_rows(spark, base_dir))


def subscriber_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.subscriber_history(_rows(spark, base_dir).select(*LINE_KEY, "customerID", "extracted_at", "received_at", "tenure", "Churn"))


def duplicate_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.line_copies(_rows(spark, base_dir).select(*LINE_KEY, "customerID", "Churn"))


def extract_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _rows(spark, base_dir).select(*LINE_KEY, "customerID", "Churn", "TotalCharges")
    return X.validate_lines(rows).select(*LINE_KEY, "status", "reason")


def clean_categories(lines: DataFrame, roles: DataFrame) -> DataFrame:
    """Every line once, its categories with one spelling per level and gaps filled from the subscriber's other snapshots."""
    columns = spec_from_roles(roles).categorical
    rows = distinct_lines(lines.select(*X.SNAPSHOT_ORDER, "customerID", *columns))
    return fill_from_neighbours(unify_spellings(rows, columns), columns).select(*LINE_KEY, "customerID", *columns)


def extract_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.file_summary(_rows(spark, base_dir).select(*LINE_KEY, "customerID", "Churn", "TotalCharges"))


def late_file_audit(spark: SparkSession, base_dir: str, limit_hours: float = 48.0) -> DataFrame:
    return X.late_files(_rows(spark, base_dir).select("source_file", "line_no", "extracted_at", "received_at"), limit_hours)


def missing_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.missing_profile(_rows(spark, base_dir))


def label_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    positive = spec_from_roles(tables.feature_roles(spark, base_dir)).positive
    return X.label_balance(_rows(spark, base_dir).select("Churn"), positive=positive)


def churn_rate_by_extract_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.churn_by_extract_month(_rows(spark, base_dir))


def churn_counts_by_extract_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.churn_by_extract_day(_rows(spark, base_dir))


def churn_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate of current subscribers for every level of every categorical column."""
    cats = spec_from_roles(tables.feature_roles(spark, base_dir)).categorical
    current = X.newest_snapshot(_rows(spark, base_dir).select(*LINE_KEY, "extracted_at", "received_at", "customerID", *cats, "Churn"))
    return X.segment_churn(current, cats)


def churn_rate_by_tenure_band(spark: SparkSession, base_dir: str, splits=TENURE_SPLITS) -> DataFrame:
    current = X.current_state(_rows(spark, base_dir))
    return (
        current.withColumn("tenure_band", band("tenure", splits))
        .filter(F.col("tenure_band").isNotNull())
        .groupBy("tenure_band")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("subscribers"),
            F.count_if(F.col("Churn") == F.lit("Yes")).cast("bigint").alias("churned"),
        )
        .withColumn("churn_rate", F.col("churned").cast("double") / F.col("subscribers").cast("double"))
    )


# SQL statements of what these queries return, for checking them with DuckDB.

_NEWEST_SQL = """
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customerID
              ORDER BY extracted_at DESC, received_at DESC, source_file DESC, line_no DESC) AS rn
    FROM subscriber_rows WHERE customerID IS NOT NULL) WHERE rn = 1)"""

CURRENT_STATE_SQL = f"""
WITH {_NEWEST_SQL}
SELECT customerID, source_file, line_no, (extracted_at AT TIME ZONE 'UTC') AS extracted_at, tenure, Contract,
       MonthlyCharges, TotalCharges, Churn
FROM newest
"""

SUBSCRIBER_HISTORY_SQL = f"""
WITH {_NEWEST_SQL},
lines AS (SELECT DISTINCT source_file, line_no, customerID, extracted_at, Churn FROM subscriber_rows
          WHERE customerID IS NOT NULL)
SELECT l.customerID, count(*)::BIGINT AS snapshots, (min(l.extracted_at) AT TIME ZONE 'UTC') AS first_extracted_at,
       (max(l.extracted_at) AT TIME ZONE 'UTC') AS last_extracted_at, any_value(n.tenure) AS last_tenure,
       coalesce(bool_or(l.Churn = 'Yes'), false) AS churned
FROM lines l JOIN newest n USING (customerID)
GROUP BY l.customerID
"""

DUPLICATE_LINE_REMOVAL_SQL = """
SELECT source_file, line_no, any_value(customerID) AS customerID, any_value(Churn) AS Churn, count(*)::BIGINT AS copies
FROM subscriber_rows GROUP BY source_file, line_no
"""

_REASON_SQL = """
CASE WHEN customerID IS NULL OR trim(customerID, ' ') = '' THEN 'missing_id'
     WHEN Churn IS NULL OR Churn NOT IN ('Yes', 'No') THEN 'bad_label'
     WHEN NOT (TotalCharges IS NULL OR trim(TotalCharges, ' ') = ''
               OR regexp_full_match(trim(TotalCharges, ' '), '[+-]?[0-9]+(\\.[0-9]*)?')) THEN 'bad_total'
END"""

EXTRACT_QUARANTINE_SQL = f"""
SELECT source_file, line_no, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason
FROM (SELECT DISTINCT source_file, line_no, {_REASON_SQL} AS reason FROM subscriber_rows)
"""

EXTRACT_FILE_SUMMARY_SQL = f"""
WITH lines AS (SELECT DISTINCT source_file, line_no, customerID, {_REASON_SQL} AS reason FROM subscriber_rows)
SELECT f.source_file, f.rows, l.distinct_lines, l.quarantined, l.subscribers
FROM (SELECT source_file, count(*)::BIGINT AS rows FROM subscriber_rows GROUP BY ALL) f
JOIN (SELECT source_file, count(*)::BIGINT AS distinct_lines,
             (count(*) FILTER (WHERE reason IS NOT NULL))::BIGINT AS quarantined,
             count(DISTINCT customerID)::BIGINT AS subscribers
      FROM lines GROUP BY ALL) l USING (source_file)
"""

LATE_FILE_AUDIT_SQL = """
SELECT source_file, (min(extracted_at) AT TIME ZONE 'UTC') AS extracted_at,
       (min(received_at) AT TIME ZONE 'UTC') AS received_at,
       (epoch_us(min(received_at)) - epoch_us(min(extracted_at)))::DOUBLE / 3600000000.0 AS delay_hours,
       (epoch_us(min(received_at)) - epoch_us(min(extracted_at)))::DOUBLE / 3600000000.0 > 48 AS late,
       count(DISTINCT line_no)::BIGINT AS lines
FROM subscriber_rows GROUP BY source_file
"""


def _profile_sql(columns, numeric, text) -> str:
    parts = []
    for c in columns:
        nulls = f"count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if c in numeric else "") + ")"
        blanks = f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '')" if c in text else "0"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, ({nulls})::BIGINT AS nulls, "
            f"({blanks})::BIGINT AS blanks FROM subscriber_rows"
        )
    return "\nUNION ALL ".join(parts)


MISSING_VALUE_PROFILE_SQL = _profile_sql(
    tables.EXTRACT_COLUMNS,
    numeric=("MonthlyCharges",),
    text=tuple(c for c in tables.EXTRACT_COLUMNS if c not in ("SeniorCitizen", "tenure", "MonthlyCharges")),
)

LABEL_BALANCE_SQL = """
SELECT Churn AS churn_text, count(*)::BIGINT AS rows, (CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END)::INTEGER AS label
FROM subscriber_rows GROUP BY Churn
"""

CHURN_RATE_BY_EXTRACT_MONTH_SQL = """
SELECT date_trunc('month', (extracted_at AT TIME ZONE 'UTC'))::DATE AS extract_month, count(*)::BIGINT AS lines,
       (count(*) FILTER (WHERE Churn = 'Yes'))::BIGINT AS churned,
       (count(*) FILTER (WHERE Churn = 'Yes'))::DOUBLE / count(*) AS churn_rate
FROM (SELECT DISTINCT source_file, line_no, extracted_at, Churn FROM subscriber_rows)
GROUP BY ALL
"""

CHURN_COUNTS_BY_EXTRACT_DAY_SQL = """
WITH lines AS (SELECT DISTINCT source_file, line_no, (extracted_at AT TIME ZONE 'UTC')::DATE AS extract_date,
                      customerID, Churn FROM subscriber_rows)
SELECT extract_date, count(*)::BIGINT AS lines, (count(*) FILTER (WHERE Churn = 'Yes'))::BIGINT AS churned,
       count(DISTINCT customerID)::BIGINT AS subscribers
FROM lines GROUP BY extract_date
"""

CHURN_RATE_BY_CATEGORY_SQL = f"""
WITH {_NEWEST_SQL},
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS level, Churn FROM newest" for c in tables.EXTRACT_CATEGORICAL)})
SELECT column_name, level, count(*)::BIGINT AS subscribers, (count(*) FILTER (WHERE Churn = 'Yes'))::BIGINT AS churned,
       (count(*) FILTER (WHERE Churn = 'Yes'))::DOUBLE / count(*) AS churn_rate
FROM long GROUP BY ALL
"""

CHURN_RATE_BY_TENURE_BAND_SQL = f"""
WITH {_NEWEST_SQL},
b AS (SELECT (CASE WHEN tenure >= 72 THEN 4 WHEN tenure >= 48 THEN 3 WHEN tenure >= 24 THEN 2
                   WHEN tenure >= 12 THEN 1 WHEN tenure >= 0 THEN 0 END)::INTEGER AS tenure_band, Churn FROM newest)
SELECT tenure_band, count(*)::BIGINT AS subscribers, (count(*) FILTER (WHERE Churn = 'Yes'))::BIGINT AS churned,
       (count(*) FILTER (WHERE Churn = 'Yes'))::DOUBLE / count(*) AS churn_rate
FROM b WHERE tenure_band IS NOT NULL GROUP BY ALL
"""


def subscriber_churn_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churned subscribers: date and tenure of their first 'Yes' snapshot, and how many they have."""
    return X.churn_events(_rows(spark, base_dir))


SUBSCRIBER_CHURN_EVENTS_SQL = """
WITH yes AS (SELECT DISTINCT source_file, line_no, customerID, extracted_at, received_at, tenure
             FROM subscriber_rows WHERE customerID IS NOT NULL AND Churn = 'Yes'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customerID
                                        ORDER BY extracted_at, received_at, source_file, line_no) AS rn,
                  count(*) OVER (PARTITION BY customerID) AS n
           FROM yes)
SELECT customerID, (extracted_at AT TIME ZONE 'UTC')::DATE AS churn_date, tenure AS tenure_at_churn, source_file,
       n::BIGINT AS yes_snapshots
FROM ranked WHERE rn = 1
"""


def _cleanup_sql() -> str:
    cats = tables.EXTRACT_CATEGORICAL
    best = ", ".join(
        f"""l_{c} AS (SELECT lower({c}) AS folded, first({c} ORDER BY n DESC, {c}) AS level
                     FROM (SELECT {c}, count(*) AS n FROM lines WHERE {c} IS NOT NULL GROUP BY {c}) GROUP BY folded)""" for c in cats)
    order = "PARTITION BY customerID ORDER BY extracted_at, received_at, source_file, line_no ROWS BETWEEN"
    filled = ", ".join(
        f"""CASE WHEN customerID IS NULL THEN {c} ELSE coalesce(last_value({c} IGNORE NULLS) OVER ({order} UNBOUNDED PRECEDING AND CURRENT ROW),
            first_value({c} IGNORE NULLS) OVER ({order} CURRENT ROW AND UNBOUNDED FOLLOWING)) END AS {c}""" for c in cats)
    return f"""
WITH lines AS (SELECT DISTINCT source_file, line_no, extracted_at, received_at, customerID,
                      {", ".join(f"nullif(trim({c}, ' '), '') AS {c}" for c in cats)} FROM subscriber_rows),
{best},
spelt AS (SELECT source_file, line_no, extracted_at, received_at, customerID, {", ".join(f"l_{c}.level AS {c}" for c in cats)}
          FROM lines {" ".join(f"LEFT JOIN l_{c} ON l_{c}.folded = lower(lines.{c})" for c in cats)})
SELECT source_file, line_no, customerID, {filled} FROM spelt
"""


EXTRACT_CATEGORY_CLEANUP_SQL = _cleanup_sql()
