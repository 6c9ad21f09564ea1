"""Per-line views of the model's feature preparation over the raw extract.

Each query answers one question about a preparation step -- what the cleaned
number is, which label a line gets, which index and one-hot slot a category
takes, what the assembled vector holds -- one row per distinct line.
Fitted state (median, vocabularies) is learned from all rows, repeats
counted, as the model would learn it from the same rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.functions.cleaning import binary_label, to_number
from attrition.operators.binning import TENURE_SPLITS, band, cross
from attrition.operators.common import distinct_lines
from attrition.operators.features import MedianImputer, one_hot_table, string_index_table
from attrition.operators.model import feature_stages
from attrition.operators.quantiles import approx_median
from attrition.operators.split import split_side
from attrition.plans.roles import spec_from_roles
from attrition.sources import tables
from attrition.sources.tables import LINE_KEY

SPLIT_SEED = 1234


def _lines(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return distinct_lines(tables.subscriber_rows(spark, base_dir).select(*LINE_KEY, *cols))


def cast_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """TotalCharges text and its parsed number, per distinct line."""
    return _lines(spark, base_dir, "TotalCharges").select(
        *LINE_KEY, "TotalCharges", to_number("TotalCharges").alias("total_charges")
    )


def binary_label_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn text and its 0/1 label (exact match to the positive value), per distinct line."""
    positive = spec_from_roles(tables.feature_roles(spark, base_dir)).positive
    return _lines(spark, base_dir, "Churn").select(*LINE_KEY, "Churn", binary_label("Churn", positive).alias("label"))


def impute_median_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """TotalCharges with missing values filled by the exact lower median of all rows."""
    rows = tables.subscriber_rows(spark, base_dir).select(*LINE_KEY, to_number("TotalCharges").alias("TotalCharges"))
    model = MedianImputer(inputCols=["TotalCharges"], outputCols=["TotalCharges_imputed"], relativeError=0.0).fit(rows)
    return model.transform(distinct_lines(rows)).select(*LINE_KEY, "TotalCharges_imputed")


def impute_median_approx(spark: SparkSession, base_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Median fill value within ``relative_error`` in rank, from a bounded-memory sketch."""
    rows = tables.subscriber_rows(spark, base_dir).select(to_number("TotalCharges").alias("t"))
    value, n = approx_median(rows, "t", relative_error)
    return spark.createDataFrame([(float(value), int(n))], "fill_value double, values bigint")


def string_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vocabulary of the 15 categorical columns with frequencies and indices."""
    cats = spec_from_roles(tables.feature_roles(spark, base_dir)).categorical
    return string_index_table(tables.subscriber_rows(spark, base_dir).select(*cats), cats)


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct line and categorical column: block width and hot slot (null: all zeros)."""
    cats = spec_from_roles(tables.feature_roles(spark, base_dir)).categorical
    raw = tables.subscriber_rows(spark, base_dir).select(*LINE_KEY, *cats)
    vocab = string_index_table(raw.select(*cats), cats)
    return one_hot_table(distinct_lines(raw), vocab, cats, LINE_KEY)


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model feature vector per distinct line: 15 one-hot blocks, tenure, charge, filled total.

    The feature stages are fitted on all rows (repeats counted), persisted for
    their passes, then applied to the distinct lines.  A null or NaN number
    fails the job at assembly.
    """
    spec = spec_from_roles(tables.feature_roles(spark, base_dir))
    raw = tables.subscriber_rows(spark, base_dir)
    types = dict(raw.dtypes)
    rows = raw.select(
        *LINE_KEY,
        *spec.categorical,
        *[(to_number(c) if types[c] == "string" else F.col(c).cast("double")).alias(c) for c in spec.numeric],
    )
    stages = Pipeline(stages=feature_stages(spec))
    cached = rows.persist()
    try:
        fitted = stages.fit(cached)
    finally:
        cached.unpersist()
    out = fitted.transform(distinct_lines(rows))
    return out.select(*LINE_KEY, vector_to_array("features").alias("features"))


def train_test_split_lines(spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """'train' or 'test' per distinct line, from a hash of (seed, line key)."""
    return _lines(spark, base_dir).select(*LINE_KEY, split_side(seed, LINE_KEY).alias("split"))


def tenure_binning(spark: SparkSession, base_dir: str, splits=TENURE_SPLITS) -> DataFrame:
    return _lines(spark, base_dir, "tenure").select(*LINE_KEY, "tenure", band("tenure", splits).alias("tenure_band"))


def feature_cross(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lines(spark, base_dir, "Contract", "PaymentMethod").select(
        *LINE_KEY, cross("Contract", "PaymentMethod").alias("cross")
    )


# SQL statements of what these queries return, for checking them with DuckDB
# over the same tables.

_NUMBER_SQL = (
    "CASE WHEN trim(TotalCharges, ' ') = 'NaN' THEN 'NaN'::DOUBLE "
    "WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim(TotalCharges, ' ') AS DOUBLE) END"
)

CAST_NUMERIC_SQL = f"""
SELECT DISTINCT source_file, line_no, TotalCharges, {_NUMBER_SQL} AS total_charges
FROM subscriber_rows
"""

BINARY_LABEL_SQL = """
SELECT DISTINCT source_file, line_no, Churn, (CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END)::INTEGER AS label
FROM subscriber_rows
"""

IMPUTE_MEDIAN_EXACT_SQL = f"""
WITH v AS (SELECT source_file, line_no, {_NUMBER_SQL} AS t FROM subscriber_rows),
m AS (SELECT quantile_disc(t, 0.5) AS med FROM v WHERE t IS NOT NULL AND NOT isnan(t))
SELECT DISTINCT source_file, line_no,
       CASE WHEN t IS NULL OR isnan(t) THEN m.med ELSE t END AS TotalCharges_imputed
FROM v, m
"""


def _long_categories_sql(columns) -> str:
    return " UNION ALL ".join(
        f"SELECT source_file, line_no, '{c}' AS column_name, {c} AS level FROM subscriber_rows" for c in columns
    )


def _vocabulary_sql(columns) -> str:
    return f"""
long AS ({_long_categories_sql(columns)}),
freq AS (SELECT column_name, level, count(*) AS frequency FROM long GROUP BY ALL),
lv AS (
  SELECT column_name, level, frequency,
         (row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, level ASC) - 1)::INTEGER AS level_index
  FROM freq WHERE level IS NOT NULL),
k AS (SELECT column_name, count(*)::INTEGER AS k FROM lv GROUP BY ALL)"""


STRING_INDEX_SQL = f"""
WITH {_vocabulary_sql(tables.EXTRACT_CATEGORICAL)}
SELECT column_name, level, frequency::BIGINT AS frequency, level_index FROM lv
UNION ALL
SELECT k.column_name, NULL AS level, coalesce(f.frequency, 0)::BIGINT AS frequency, k.k AS level_index
FROM k LEFT JOIN (SELECT column_name, frequency FROM freq WHERE level IS NULL) f USING (column_name)
"""

ONE_HOT_ENCODE_SQL = f"""
WITH {_vocabulary_sql(tables.EXTRACT_CATEGORICAL)},
lines AS (SELECT DISTINCT source_file, line_no, column_name, level FROM long)
SELECT l.source_file, l.line_no, l.column_name, k.k AS width, lv.level_index AS hot_slot
FROM lines l JOIN k USING (column_name)
LEFT JOIN lv ON lv.column_name = l.column_name AND lv.level = l.level
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT DISTINCT source_file, line_no,
  CASE WHEN ((('0x' || substr(md5('1234:split:' || source_file || ':' || line_no::VARCHAR), 1, 8))::BIGINT)::DOUBLE + 0.5)
            / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
FROM subscriber_rows
"""

TENURE_BINNING_SQL = """
SELECT DISTINCT source_file, line_no, tenure,
  (CASE WHEN tenure >= 72 THEN 4 WHEN tenure >= 48 THEN 3 WHEN tenure >= 24 THEN 2
        WHEN tenure >= 12 THEN 1 WHEN tenure >= 0 THEN 0 END)::INTEGER AS tenure_band
FROM subscriber_rows
"""

FEATURE_CROSS_SQL = """
SELECT DISTINCT source_file, line_no, Contract || '|' || PaymentMethod AS "cross"
FROM subscriber_rows
"""
