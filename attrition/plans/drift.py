"""Which inputs of the churn model have moved since it was trained, and which crosses are worth adding."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.functions.cleaning import utc_month
from attrition.operators import drift as D
from attrition.operators.common import distinct_lines
from attrition.plans.churn_report import latest_state_rows, prepare
from attrition.plans.roles import ChurnSpec, spec_from_roles
from attrition.sources import tables
from attrition.sources.tables import LINE_KEY


def feature_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of every month's lines from the newest snapshots, which the scoring model is trained on."""
    spec = spec_from_roles(tables.feature_roles(spark, base_dir), key=("extract_month",))
    columns = [*spec.categorical, *spec.numeric, spec.target]
    lines = distinct_lines(tables.subscriber_rows(spark, base_dir).select(*LINE_KEY, "extracted_at", *columns))
    baseline = latest_state_rows(spark, base_dir, spec).withColumn("extract_month", F.lit(None).cast("date"))
    rows = prepare(lines.withColumn("extract_month", utc_month("extracted_at")), spec).unionByName(prepare(baseline, spec))
    return D.drift_by_month(rows, spec.categorical, spec.numeric).select("extract_month", "column_name", "lines", "drift")


def feature_cross_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of categories by what they tell about churn together, beyond the better of the two."""
    spec: ChurnSpec = spec_from_roles(tables.feature_roles(spark, base_dir), key=("customerID",))
    current = prepare(latest_state_rows(spark, base_dir, spec), spec)
    return D.cross_information(current.select("label", *spec.categorical), spec.categorical)


# SQL statements of what these reports return, for checking them with DuckDB.

_NEWEST = """
newest AS (SELECT * FROM subscriber_rows WHERE customerID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY extracted_at DESC, received_at DESC, source_file DESC, line_no DESC) = 1)"""

_TOTAL = """CASE WHEN trim(TotalCharges, ' ') = 'NaN' THEN NULL
  WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trim(TotalCharges, ' ')::DOUBLE END"""

_CATEGORIES = " UNION ALL ".join(f"SELECT month, '{c}' AS column_name, {c} AS level FROM lines" for c in tables.EXTRACT_CATEGORICAL)

FEATURE_DRIFT_BY_MONTH_SQL = f"""
WITH {_NEWEST},
unique_lines AS (SELECT * FROM subscriber_rows QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1),
lines AS (SELECT *, date_trunc('month', (extracted_at AT TIME ZONE 'UTC'))::DATE AS month FROM unique_lines
          UNION ALL SELECT *, NULL FROM newest),
months AS (SELECT month, count(*) AS lines FROM lines GROUP BY month),
levels AS (SELECT month, column_name, level, count(*) / any_value(lines) AS share
           FROM ({_CATEGORIES}) JOIN months m USING (month) GROUP BY ALL
           UNION ALL SELECT month, column_name, level, count(*) / (SELECT count(*) FROM newest)
           FROM ({_CATEGORIES}) WHERE month IS NULL GROUP BY ALL),
every_level AS (SELECT m.month, m.lines, l.column_name, l.level FROM (SELECT DISTINCT column_name, level FROM levels) l, months m WHERE m.month IS NOT NULL),
category AS (SELECT e.month, e.column_name, any_value(e.lines) AS lines, sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS drift
             FROM every_level e
             LEFT JOIN levels a ON a.month = e.month AND a.column_name = e.column_name AND a.level IS NOT DISTINCT FROM e.level
             LEFT JOIN levels b ON b.month IS NULL AND b.column_name = e.column_name AND b.level IS NOT DISTINCT FROM e.level
             GROUP BY ALL),
numbers AS (SELECT month, 'tenure' AS column_name, tenure::DOUBLE AS x FROM lines
            UNION ALL SELECT month, 'MonthlyCharges', CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END FROM lines
            UNION ALL SELECT month, 'TotalCharges', {_TOTAL} FROM lines),
counts AS (SELECT column_name, x, month, count(*) AS n FROM numbers WHERE x IS NOT NULL GROUP BY ALL),
grid AS (SELECT p.column_name, p.x, m.month, coalesce(c.n, 0) AS n, coalesce(b.n, 0) AS b
         FROM (SELECT DISTINCT column_name, x FROM counts) p CROSS JOIN months m
         LEFT JOIN counts c ON c.column_name = p.column_name AND c.x = p.x AND c.month = m.month
         LEFT JOIN counts b ON b.column_name = p.column_name AND b.x = p.x AND b.month IS NULL
         WHERE m.month IS NOT NULL),
curves AS (SELECT column_name, month, sum(n) OVER w AS n_to, sum(b) OVER w AS b_to, sum(n) OVER a AS n_all, sum(b) OVER a AS b_all
           FROM grid WINDOW w AS (PARTITION BY column_name, month ORDER BY x), a AS (PARTITION BY column_name, month))
SELECT month AS extract_month, column_name, lines::BIGINT AS lines, drift FROM category
UNION ALL SELECT month, column_name, any_value(lines)::BIGINT, max(abs(n_to / n_all - b_to / b_all)) FROM curves JOIN months USING (month) GROUP BY ALL
"""


def _cross_ranking_sql() -> str:
    """The definition of mutual information, written out for every column and pair."""
    def information(*columns: str) -> str:
        names = ", ".join(columns)
        return (f"(SELECT sum(p * ln(p / (g * y))) FROM (SELECT count(*) / n AS p, sum(count(*)) OVER (PARTITION BY {names}) / n AS g, "
                f"sum(count(*)) OVER (PARTITION BY label) / n AS y FROM rows GROUP BY {names}, label, n))")

    shown = "CASE WHEN {0} < 1e-9 THEN 0 ELSE {0} END"
    single = ", ".join(f"{information(c)} AS {c}" for c in tables.EXTRACT_CATEGORICAL)
    pairs = " UNION ALL ".join(f"SELECT '{a}' AS column_a, '{b}' AS column_b, {a} AS ia, {b} AS ib, {information(a, b)} AS ic FROM single"
                               for a, b in combinations(tables.EXTRACT_CATEGORICAL, 2))
    return f"""
WITH {_NEWEST},
rows AS MATERIALIZED (SELECT *, coalesce(Churn = 'Yes', false) AS label, count(*) OVER () AS n FROM newest),
single AS MATERIALIZED (SELECT {single}), pairs AS ({pairs})
SELECT column_a, column_b, {shown.format("ia")} AS information_a, {shown.format("ib")} AS information_b,
       {shown.format("ic")} AS information_cross, {shown.format("(ic - greatest(ia, ib))")} AS gain FROM pairs
"""


FEATURE_CROSS_RANKING_SQL = _cross_ranking_sql()
