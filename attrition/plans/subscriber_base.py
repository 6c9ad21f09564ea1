"""Reports on the subscriber base over time: dated states, joiners and leavers, survival, and silent losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.operators import subscribers as S
from attrition.operators.extracts import SNAPSHOT_ORDER, current_state
from attrition.plans.roles import spec_from_roles
from attrition.sources import tables
from attrition.sources.sinks import read_versions, upsert_versions


def _rows(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return tables.subscriber_rows(spark, base_dir).select(*columns)


def update_subscriber_versions(spark: SparkSession, lines: DataFrame, roles: DataFrame, path: str) -> DataFrame:
    """Merge extract lines into the version table at ``path``; returns every subscriber's versions."""
    columns = spec_from_roles(roles).categorical
    upsert_versions(lines.select("customerID", *SNAPSHOT_ORDER, *columns), path, columns)
    return read_versions(spark, path)


def subscriber_base_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.base_by_month(_rows(spark, base_dir, "customerID", "extracted_at", "Churn"))


def recurring_charges_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.charges_by_month(_rows(spark, base_dir, "customerID", *SNAPSHOT_ORDER, "MonthlyCharges", "Churn"))


def churn_survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of current and former subscribers that stayed beyond each tenure, by contract term."""
    return S.survival_curve(current_state(tables.subscriber_rows(spark, base_dir)))


def silent_churn_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.silent_churn(_rows(spark, base_dir, "customerID", "extracted_at", "Churn"))


def extract_month_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.month_completeness(tables.subscriber_rows(spark, base_dir))


# SQL statements of what these reports return, for checking them with DuckDB.

_STATE = ", ".join(tables.EXTRACT_CATEGORICAL)

SUBSCRIBER_VERSIONS_SQL = f"""
WITH lines AS (
  SELECT *, ({_STATE}) AS state, (extracted_at AT TIME ZONE 'UTC') AS seen FROM subscriber_rows WHERE customerID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerID, extracted_at ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1),
marked AS (SELECT *, lag(seen) OVER w IS NULL OR state IS DISTINCT FROM lag(state) OVER w AS starts FROM lines
           WINDOW w AS (PARTITION BY customerID ORDER BY seen)),
runs AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY customerID ORDER BY seen) AS run FROM marked)
SELECT customerID, min(seen) AS valid_from, lead(min(seen)) OVER (PARTITION BY customerID ORDER BY run) AS valid_to,
       count(*)::BIGINT AS snapshots, {", ".join(f"first({c} ORDER BY seen) AS {c}" for c in tables.EXTRACT_CATEGORICAL)}
FROM runs GROUP BY customerID, run
"""

SUBSCRIBER_BASE_BY_MONTH_SQL = """
WITH lines AS (SELECT customerID, Churn, date_trunc('month', (extracted_at AT TIME ZONE 'UTC'))::DATE AS month
               FROM subscriber_rows WHERE customerID IS NOT NULL),
each AS (SELECT customerID, min(month) AS first, min(month) FILTER (WHERE Churn = 'Yes') AS gone FROM lines GROUP BY ALL),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM lines),
counts AS (SELECT month, (SELECT count(*) FROM each WHERE first < month) - (SELECT count(*) FROM each WHERE gone < month) AS opening,
                  (SELECT count(*) FROM each WHERE first = month) AS joined, (SELECT count(*) FROM each WHERE gone = month) AS gone
           FROM months)
SELECT month, opening, joined, gone AS "left", opening + joined - gone AS closing,
       CASE WHEN opening + joined > 0 THEN gone / (opening + joined) END AS churn_rate
FROM counts
"""

RECURRING_CHARGES_BY_MONTH_SQL = """
WITH lines AS (SELECT *, date_trunc('month', (extracted_at AT TIME ZONE 'UTC'))::DATE AS month,
                      CASE WHEN isnan(MonthlyCharges) THEN 0 ELSE coalesce(MonthlyCharges, 0) END AS charge
               FROM subscriber_rows WHERE customerID IS NOT NULL),
each AS (SELECT customerID, min(month) AS first, min(month) FILTER (WHERE Churn = 'Yes') AS gone FROM lines GROUP BY ALL),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM lines),
ends AS (SELECT m.month, customerID, first(charge ORDER BY extracted_at DESC, received_at DESC, source_file DESC, line_no DESC) AS charge
         FROM months m JOIN lines l ON l.month <= m.month GROUP BY ALL),
paid AS (SELECT month, customerID, first, gone, CASE WHEN month >= gone THEN 0 ELSE charge END AS now FROM ends JOIN each USING (customerID)),
moves AS (SELECT *, coalesce(lag(now) OVER (PARTITION BY customerID ORDER BY month), 0) AS before FROM paid)
SELECT month, sum(before) AS opening, coalesce(sum(now) FILTER (WHERE first = month), 0) AS joined,
       coalesce(sum(now - before) FILTER (WHERE first < month AND gone IS DISTINCT FROM month AND now > before), 0) AS raised,
       coalesce(sum(before - now) FILTER (WHERE first < month AND gone IS DISTINCT FROM month AND now < before), 0) AS lowered,
       coalesce(sum(before) FILTER (WHERE gone = month), 0) AS lost, sum(now) AS closing
FROM moves GROUP BY month
"""

CHURN_SURVIVAL_CURVE_SQL = """
WITH newest AS (SELECT * FROM subscriber_rows WHERE customerID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY extracted_at DESC, received_at DESC, source_file DESC, line_no DESC) = 1),
tenures AS (SELECT DISTINCT Contract, tenure FROM newest),
counts AS (SELECT t.Contract, t.tenure, count(*) AS at_risk, count(*) FILTER (WHERE n.tenure = t.tenure AND n.Churn = 'Yes') AS churned
           FROM tenures t JOIN newest n ON n.Contract IS NOT DISTINCT FROM t.Contract AND n.tenure >= t.tenure GROUP BY ALL)
SELECT c.Contract, c.tenure, c.at_risk, c.churned, product(1 - e.churned / e.at_risk) AS survival
FROM counts c JOIN counts e ON e.Contract IS NOT DISTINCT FROM c.Contract AND e.tenure <= c.tenure GROUP BY ALL
"""

SILENT_CHURN_BY_MONTH_SQL = """
WITH lines AS (SELECT DISTINCT customerID, Churn IS NOT DISTINCT FROM 'Yes' AS yes,
                      date_trunc('month', (extracted_at AT TIME ZONE 'UTC'))::DATE AS month
               FROM subscriber_rows WHERE customerID IS NOT NULL),
fates AS (SELECT a.customerID, a.month, bool_or(b.yes AND b.month <= a.month) AS churned,
                 bool_or(b.month = a.month + INTERVAL 1 MONTH) AS next_month, bool_or(b.month > a.month) AS later
          FROM (SELECT DISTINCT customerID, month FROM lines) a JOIN lines b USING (customerID) GROUP BY ALL)
SELECT month, count(*) AS subscribers, count(*) FILTER (WHERE churned) AS churned,
       count(*) FILTER (WHERE NOT churned AND next_month) AS next_month,
       count(*) FILTER (WHERE NOT churned AND NOT next_month AND later) AS later,
       count(*) FILTER (WHERE NOT churned AND NOT later) AS vanished
FROM fates GROUP BY month
"""

EXTRACT_MONTH_COMPLETENESS_SQL = """
WITH lines AS (SELECT DISTINCT source_file, line_no, Churn IS NOT DISTINCT FROM 'Yes' AS yes,
                      date_trunc('month', (extracted_at AT TIME ZONE 'UTC'))::DATE AS extract_month,
                      date_trunc('month', (received_at AT TIME ZONE 'UTC'))::DATE AS received
               FROM subscriber_rows),
known AS (SELECT extract_month, unnest(generate_series(extract_month, (SELECT max(greatest(extract_month, received)) FROM lines),
                                                       INTERVAL 1 MONTH))::DATE AS known_by
          FROM (SELECT DISTINCT extract_month FROM lines))
SELECT extract_month, known_by, count(*) FILTER (WHERE received <= known_by) AS lines,
       count(*) FILTER (WHERE received <= known_by AND yes) AS churned, count(*) FILTER (WHERE received <= known_by) / count(*) AS complete
FROM known JOIN lines USING (extract_month) GROUP BY ALL
"""
