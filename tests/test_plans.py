"""Laws the jobs' results must satisfy on the stored tables."""

import math

import pytest
from pyspark.sql import functions as F

from attrition.functions.cleaning import to_number
from attrition.plans import churn_report, extract_reports, features
from attrition.plans.roles import spec_from_roles
from attrition.sources import tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_approx_median_rank_is_within_error(spark, base):
    row = features.impute_median_approx(spark, base).first()
    values = spark.read.parquet(f"{base}/subscriber_rows.parquet").select(to_number("TotalCharges").alias("t"))
    present = values.filter(F.col("t").isNotNull() & ~F.isnan("t"))
    m = present.count()
    below = present.filter(F.col("t") < row["fill_value"]).count()
    at_or_below = present.filter(F.col("t") <= row["fill_value"]).count()
    assert row["values"] == m
    assert below <= (0.5 + 0.001) * m and at_or_below >= (0.5 - 0.001) * m


def test_split_shares_within_bounds(spark, base):
    split = features.train_test_split_lines(spark, base)
    lines = spark.read.parquet(f"{base}/subscriber_rows.parquet").select("source_file", "line_no", "Churn").distinct()
    joined = split.join(lines, ["source_file", "line_no"])
    for subset in (joined, joined.filter(F.col("Churn") == "Yes")):
        n = subset.count()
        test = subset.filter(F.col("split") == "test").count()
        assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_generated_table_report_counts_sum_to_test_rows(spark, base):
    report = {r["Metric"]: r["Value"] for r in churn_report.churn_report_generated_table(spark, base).collect()}
    n = spark.read.parquet(f"{base}/generated_customers.parquet").count()
    total = report["TP"] + report["TN"] + report["FP"] + report["FN"]
    assert abs(total - n / 5) <= 4 * math.sqrt(0.16 * n)
    tp, fp, fn = report["TP"], report["FP"], report["FN"]
    assert report["Precision"] == (tp / (tp + fp) if tp + fp else 0.0)
    assert report["Recall"] == (tp / (tp + fn) if tp + fn else 0.0)


def test_feature_vectors_have_the_encoded_levels_in_order(spark, base):
    """Each categorical block is the one-hot row of the encoding report, then come the three numbers."""
    widths = {(r["source_file"], r["line_no"], r["column_name"]): r for r in features.one_hot_encode(spark, base).limit(300).collect()}
    keys = {k[:2] for k in widths}
    vectors = {(r[0], r[1]): r[2] for r in features.assemble_features(spark, base).collect() if (r[0], r[1]) in keys}
    columns = spec_from_roles(tables.feature_roles(spark, base)).categorical
    for key in keys:
        start = 0
        for name in columns:
            cell = widths.get((*key, name))
            if cell is None:
                break
            block = vectors[key][start : start + cell["width"]]
            assert block == [float(i == cell["hot_slot"]) for i in range(cell["width"])]
            start += cell["width"]
        else:
            assert len(vectors[key]) == start + 3


def test_churn_events_dates_are_yes_snapshots(spark, base):
    events = extract_reports.subscriber_churn_events(spark, base)
    assert events.filter(F.col("yes_snapshots") < 1).count() == 0
    assert events.count() == spark.read.parquet(f"{base}/subscriber_rows.parquet").filter(
        "Churn = 'Yes' AND customerID IS NOT NULL").select("customerID").distinct().count()


def test_generator_queries_meet_their_error_bounds(spark, base):
    from attrition.plans import generated

    n = spark.read.parquet(f"{base}/generated_customers.parquet").count()
    tenure = {r["tenure"]: r["count"] for r in generated.gen_uniform_int(spark, base).groupBy("tenure").count().collect()}
    assert sorted(tenure) == list(range(1, 73))
    q = 1 / 72
    assert all(abs(c - n * q) <= 4 * math.sqrt(n * q * (1 - q)) for c in tenure.values())

    m = generated.gen_clipped_normal(spark, base).agg(
        F.avg((F.col("MonthlyCharges") == 18.25).cast("double")).alias("low"),
        F.avg((F.col("MonthlyCharges") == 118.75).cast("double")).alias("high"),
        F.avg("MonthlyCharges").alias("mean"), F.min("MonthlyCharges").alias("lo"), F.max("MonthlyCharges").alias("hi"),
    ).first()
    assert abs(m["low"] - 0.061) <= 4 * math.sqrt(0.061 * 0.939 / n)
    assert abs(m["high"] - 0.036) <= 4 * math.sqrt(0.036 * 0.964 / n)
    assert abs(m["mean"] - 65.1) <= 4 * 30 / math.sqrt(n) and m["lo"] >= 18.25 and m["hi"] <= 118.75

    src = spark.read.parquet(f"{base}/generated_customers.parquet")
    resid = generated.gen_noisy_product(spark, base).join(src, "id").filter(F.col("total") > 18.8).select(
        (F.col("total") - F.col("tenure") * F.col("MonthlyCharges")).alias("r")
    ).agg(F.count(F.lit(1)).alias("m"), F.avg("r").alias("mean"), F.stddev_pop("r").alias("sd")).first()
    assert abs(resid["mean"]) <= 4 * 200 / math.sqrt(resid["m"]) and abs(resid["sd"] - 200) <= 10

    labels = generated.gen_logistic_label(spark, base).join(src.select("id", "Contract"), "id")
    for group in [labels] + [labels.filter(F.col("Contract") == c) for c in ("Month-to-month", "One year", "Two year")]:
        g = group.agg(
            F.count_if(F.col("label") == "Yes").alias("yes"), F.sum("p").alias("sp"), F.sum(F.col("p") * (1 - F.col("p"))).alias("v")
        ).first()
        assert abs(g["yes"] - g["sp"]) <= 4 * math.sqrt(g["v"])
