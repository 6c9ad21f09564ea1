"""The churn report jobs.

Both jobs follow one flow: clean and label the rows, persist them once,
split them on a key hash, fit the staged model on the training rows only,
score the test rows from the same persisted rows, and reduce the scores to
one confusion aggregate laid out as a (Metric, Value) report.  Only fitted
state and the report's handful of numbers ever reach the driver.

* the extract job reads a headed CSV extract (15 categories, 3 numbers) and
  writes an 8-row report;
* the generated-data job builds customers on the executors (2 categories,
  3 numbers) and writes a 7-row report.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from attrition.functions.cleaning import binary_label, to_number
from attrition.operators.extracts import newest_snapshot
from attrition.operators.metrics import evaluate, metrics_report
from attrition.operators.model import churn_pipeline, fit_persisted, fit_reported, spread_for_passes
from attrition.operators.split import train_test_split
from attrition.plans.generated import generate_customers
from attrition.plans.roles import GENERATED_SPEC, ChurnSpec, spec_from_roles
from attrition.sources import tables
from attrition.sources.csv import read_csv, write_single_csv

EXTRACT_SEED = 1234
GENERATED_SEED = 42
GENERATED_MISSING = 11
EXTRACT_REPORT_DIR = "churn_model_report"
GENERATED_REPORT_DIR = "churn_model_report_professional"


def prepare(df: DataFrame, spec: ChurnSpec) -> DataFrame:
    """Project to the model's columns: key, categories, numbers as doubles, 0/1 label.

    Text numbers (exported charges) are parsed with :func:`to_number`, so
    blanks and junk become missing instead of failing the job.
    """
    types = dict(df.dtypes)
    numeric = [
        (to_number(c) if types[c] == "string" else F.col(c).cast("double")).alias(c) for c in spec.numeric
    ]
    return df.select(
        *spec.key,
        *[F.col(c).cast("string").alias(c) for c in spec.categorical],
        *numeric,
        F.col(spec.target),
        binary_label(spec.target, spec.positive).alias("label"),
    )


@dataclass
class ChurnRun:
    model: PipelineModel
    train: DataFrame
    test: DataFrame
    scored: DataFrame
    metrics: DataFrame
    cached: DataFrame | None = None

    def release(self) -> None:
        """Drop the persisted rows (results computed afterwards re-read the source)."""
        if self.cached is not None:
            self.cached.unpersist()


def fit_and_score(df: DataFrame, spec: ChurnSpec, seed: int, classifier=None, keep_cached: bool = False,
                  scanned: bool = True) -> ChurnRun:
    """Clean, split on the key hash, fit on training rows, score test rows.

    With ``keep_cached`` the prepared rows are persisted once, spread over the
    cores, and both sides are filters of them: the fit's passes and the
    scoring pass read the cache instead of re-reading and re-parsing the
    source.  The caller then calls ``release`` once its results are computed.
    ``scanned`` tells that ``df`` comes straight from a scan, not from a shuffle.
    """
    rows = prepare(df, spec)
    cached = None
    if keep_cached:
        cached = (spread_for_passes(rows) if scanned else rows).persist(StorageLevel.MEMORY_AND_DISK)
        rows = cached
    train, test = train_test_split(rows, spec.key, seed)
    pipeline = churn_pipeline(spec, classifier=classifier)
    model = fit_reported(pipeline, train) if keep_cached else fit_persisted(pipeline, train)
    scored = model.transform(test)
    return ChurnRun(model, train, test, scored, evaluate(scored), cached)


def churn_report(
    df: DataFrame, spec: ChurnSpec, seed: int, layout: str, out_dir: str | None = None, classifier=None,
    scanned: bool = True,
) -> DataFrame:
    """Fit, score and reduce to the (Metric, Value) report; written to ``out_dir`` if given."""
    run = fit_and_score(df, spec, seed, classifier=classifier, keep_cached=True, scanned=scanned)
    try:
        numbers = run.metrics.first()
    finally:
        run.release()
    spark = df.sparkSession
    report = metrics_report(spark.createDataFrame([tuple(numbers)], run.metrics.schema), layout)
    if out_dir:
        write_single_csv(report, out_dir)
    return report


def keyed_by_text(df: DataFrame, spec: ChurnSpec) -> tuple[DataFrame, ChurnSpec]:
    """Extract rows with a digest of their own text as split key, as a CSV row has no stored key.

    The split is then the same for any file layout, and for the stored table of the same rows, and
    repeated lines fall on one side.  A CSV file can't tell empty text from null, so both are null here.
    """
    cells = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in tables.EXTRACT_COLUMNS]
    return df.withColumn("_row", F.md5(F.to_json(F.struct(*cells)))), ChurnSpec(**{**spec.__dict__, "key": ("_row",)})


def run_extract_job(spark: SparkSession, csv_path: str, roles: DataFrame, out_dir: str | None = EXTRACT_REPORT_DIR) -> DataFrame:
    """Main job: headed CSV extract -> 8-row report (written to ``out_dir`` if given)."""
    spec = spec_from_roles(roles)
    df = read_csv(spark, csv_path)
    return churn_report(*keyed_by_text(df, spec), EXTRACT_SEED, "csv", out_dir)


def run_generated_job(ids: DataFrame, out_dir: str | None = GENERATED_REPORT_DIR, seed: int = GENERATED_SEED) -> DataFrame:
    """Generated-data job over the given ids -> 7-row report."""
    customers = generate_customers(ids, seed=seed, missing=GENERATED_MISSING)
    return churn_report(customers, GENERATED_SPEC, seed, "generated", out_dir)


# Registered queries: each takes (spark, folder of stored tables).


def churn_report_extract_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main job's 8-row report over the stored raw extract table, every line counted."""
    spec = spec_from_roles(tables.feature_roles(spark, base_dir))
    return churn_report(tables.subscriber_rows(spark, base_dir), spec, EXTRACT_SEED, "csv")


def churn_report_generated(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generated-data job over the ids of the stored generated customers."""
    return run_generated_job(tables.generated_customers(spark, base_dir).select("id"), out_dir=out_dir)


def churn_report_generated_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generated-data model and 7-row report on the stored generated_customers table."""
    return churn_report(tables.generated_customers(spark, base_dir), GENERATED_SPEC, GENERATED_SEED, "generated", out_dir)


def latest_state_rows(spark: SparkSession, base_dir: str, spec: ChurnSpec) -> DataFrame:
    """Every subscriber's newest snapshot, carrying only the model's columns through the shuffle."""
    cols = ["customerID", "source_file", "line_no", "extracted_at", "received_at", *spec.raw_columns]
    return newest_snapshot(tables.subscriber_rows(spark, base_dir).select(*dict.fromkeys(cols)))


def churn_report_latest_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Main job's model and report on one row per subscriber: their newest snapshot."""
    spec = spec_from_roles(tables.feature_roles(spark, base_dir), key=("customerID",))
    return churn_report(latest_state_rows(spark, base_dir, spec), spec, EXTRACT_SEED, "csv", out_dir, scanned=False)


def churn_report_by_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-set confusion counts of the main job's model per contract term (null its own group).

    Split and model are those of :func:`run_extract_job` over the same rows, so the groups add up to
    its report.  The prepared rows stay persisted for the returned aggregate.
    """
    spec = spec_from_roles(tables.feature_roles(spark, base_dir))
    run = fit_and_score(*keyed_by_text(tables.subscriber_rows(spark, base_dir), spec), EXTRACT_SEED, keep_cached=True)
    y, p = F.col("label").cast("double"), F.col("prediction")
    return run.scored.groupBy(F.nullif("Contract", F.lit("")).alias("Contract")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
    )


def main(argv=None) -> int:
    """Command line: ``python -m attrition.plans.churn_report extract|generated ...``."""
    parser = argparse.ArgumentParser(description="Churn model report jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    ex = sub.add_parser("extract", help="headed CSV extract -> 8-row report")
    ex.add_argument("csv_path")
    ex.add_argument("roles_path", help="feature_roles table (Parquet)")
    ex.add_argument("--out", default=EXTRACT_REPORT_DIR)
    gen = sub.add_parser("generated", help="generated customers -> 7-row report")
    gen.add_argument("--rows", type=int, default=7043)
    gen.add_argument("--out", default=GENERATED_REPORT_DIR)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"churn-report-{args.job}").getOrCreate()
    try:
        if args.job == "extract":
            report = run_extract_job(spark, args.csv_path, spark.read.parquet(args.roles_path), args.out)
        else:
            report = run_generated_job(spark.range(args.rows), args.out)
        for row in report.collect():
            print(f"{row['Metric']}: {row['Value']}")
        return 0
    except AnalysisException as exc:
        print(f"cannot read input: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
