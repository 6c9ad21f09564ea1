"""Operator behaviour on small tables built here, odd rows included.

Every row in these tests is made up for the test; the dirty texts (junk
charges, misspelt labels, blank keys) are deliberate.
"""

import math
import os
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.sql import functions as F

from attrition.functions.cleaning import binary_label, to_number
from attrition.functions.keyed import keyed_uniform
from attrition.operators import quantiles
from attrition.operators.extracts import newest_snapshot, quarantine_reason
from attrition.operators.features import MedianImputer, string_index_table
from attrition.operators.metrics import area_under_roc, confusion_counts, metrics_report, score_bins, with_ratios
from attrition.operators.sampling import inject_missing


def test_keyed_uniform_known_value(spark):
    got = spark.range(1).select(keyed_uniform(42, "split", "id").alias("u")).first()["u"]
    assert got == pytest.approx(0.23712540918495506, abs=1e-15)


def test_to_number_edge_cases(spark):
    texts = [" ", "", " 2.5 ", "1e3", "1,000", "abc", "NaN", None, "1.5d", "-3.", ".5", "Infinity"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_number("t")).collect()]
    assert got[:4] == [None, None, 2.5, 1000.0]
    assert got[4:6] == [None, None]
    assert math.isnan(got[6])
    assert got[7:] == [None, None, -3.0, 0.5, None]


def test_binary_label_is_exact_and_never_null(spark):
    df = spark.createDataFrame([("Yes",), ("yes",), ("Yes ",), ("No",), (None,)], "c string")
    assert [r[0] for r in df.select(binary_label("c")).collect()] == [1, 0, 0, 0, 0]


def test_median_imputer_lower_median_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    model = MedianImputer(inputCols=["x"], outputCols=["y"]).fit(df)
    assert model.getMedians() == [2.0]
    assert [r[0] for r in model.transform(df).select("y").collect()] == [1.0, 2.0, 3.0, 10.0, 2.0, 2.0]


def test_median_imputer_fails_without_values(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    with pytest.raises(ValueError):
        MedianImputer(inputCols=["x"], outputCols=["y"]).fit(df)


@pytest.mark.parametrize("fetch_max", [5, 50_000])
def test_kth_smallest_matches_sorting(spark, monkeypatch, fetch_max):
    monkeypatch.setattr(quantiles, "FETCH_MAX", fetch_max)
    monkeypatch.setattr(quantiles, "EDGES_PER_ROUND", 10)
    rng = np.random.default_rng(7)
    # A third of the values sit on one number, as a heavy hitter would.
    values = list(rng.normal(size=600)) + [0.25] * 300 + list(rng.integers(0, 5, 100).astype(float))
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double").repartition(5)
    ordered = sorted(values)
    for k in (1, 2, 333, 450, 451, 700, len(values)):
        assert quantiles.kth_smallest(df, "x", k) == ordered[k - 1]


def test_string_index_order_and_null_slot(spark):
    vals = ["z"] * 3 + ["b"] * 2 + ["a"] * 2 + ["B"] * 2 + [None]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = {(r["level"], r["level_index"], r["frequency"]) for r in string_index_table(df, ["c"]).collect()}
    assert got == {("z", 0, 3), ("B", 1, 2), ("a", 2, 2), ("b", 3, 2), (None, 4, 1)}


def _metrics(spark, pairs):
    df = spark.createDataFrame(pairs, "label int, prediction double")
    return with_ratios(confusion_counts(df)).first()


def test_metrics_positive_class(spark):
    pairs = [(1, 1.0)] * 2 + [(0, 1.0)] + [(1, 0.0)] * 2 + [(0, 0.0)] * 5
    m = _metrics(spark, pairs)
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (2, 1, 2, 5)
    assert m["accuracy"] == pytest.approx(0.7)
    assert m["precision"] == pytest.approx(2 / 3)
    assert m["recall"] == pytest.approx(0.5)
    assert m["f1"] == pytest.approx(4 / 7)


def test_metrics_zero_denominators(spark):
    m = _metrics(spark, [(0, 0.0)] * 3)
    assert (m["accuracy"], m["precision"], m["recall"], m["f1"]) == (1.0, 0.0, 0.0, 0.0)
    empty = with_ratios(confusion_counts(spark.createDataFrame([], "label int, prediction double"))).first()
    assert (empty["tn"], empty["fp"], empty["fn"], empty["tp"]) == (0, 0, 0, 0)
    assert empty["accuracy"] is None and empty["f1"] == 0.0


def test_metrics_report_orders(spark):
    m = with_ratios(confusion_counts(spark.createDataFrame([(1, 1.0), (0, 0.0)], "label int, prediction double")))
    assert [r["Metric"] for r in metrics_report(m, "csv").collect()] == [
        "Accuracy", "Precision", "Recall", "F1 Score", "TP", "TN", "FP", "FN"]
    gen = metrics_report(m, "generated").collect()
    assert [r["Metric"] for r in gen] == ["TP", "TN", "FP", "FN", "Precision", "Recall", "F1 Score"]
    assert gen[0]["Value"] == 1.0


def _numpy_newton(x, y, iters=50):
    x1 = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x1.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x1 @ b))
        h = (x1 * (p * (1 - p))[:, None]).T @ x1
        b = b + np.linalg.lstsq(h, x1.T @ (y - p), rcond=None)[0]
    return 1 / (1 + np.exp(-x1 @ b))


def test_inject_missing_exact_k_and_repeatable(spark):
    df = spark.range(500).select("id", F.col("id").cast("double").alias("v"))
    one = inject_missing(df.coalesce(1), "v", 11, 42)
    two = inject_missing(df.repartition(7), "v", 11, 42)
    blanked = sorted(r["id"] for r in one.filter("blanked").collect())
    assert len(blanked) == 11
    assert blanked == sorted(r["id"] for r in two.filter("blanked").collect())
    assert one.filter("blanked AND v IS NOT NULL").count() == 0
    assert inject_missing(df.limit(5), "v", 11, 42).filter("blanked").count() == 5


def test_newest_snapshot_ignores_arrival_order_and_late_files(spark):
    t = lambda d: datetime(2025, 1, d)
    rows = [
        ("c1", "f_new.csv", 2, t(10), t(10), "new"),
        ("c1", "backfill.csv", 9, t(1), t(30), "old-but-late"),
        ("c1", "f_new.csv", 2, t(10), t(10), "new"),
        ("c2", "a.csv", 3, t(5), t(6), "a"),
        ("c2", "b.csv", 1, t(5), t(6), "b"),
        (None, "x.csv", 1, t(20), t(20), "no id"),
    ]
    schema = "customerID string, source_file string, line_no long, extracted_at timestamp, received_at timestamp, v string"
    df = spark.createDataFrame(rows, schema)
    got = {r["customerID"]: r["v"] for r in newest_snapshot(df).collect()}
    assert got == {"c1": "new", "c2": "b"}
    again = {r["customerID"]: r["v"] for r in newest_snapshot(spark.createDataFrame(rows[::-1], schema).repartition(3)).collect()}
    assert again == got


def test_newest_snapshot_sorts_no_older_lines(spark):
    # Made-up subscribers. Some lines have no extraction time, and some share the newest one.
    t = lambda d: datetime(2025, 1, d)
    rows = [("c1", "a.csv", n, t(1 + n % 9), t(10), f"line {n}") for n in range(40)]
    rows += [("c2", "a.csv", 50, None, t(2), "early"), ("c2", "b.csv", 1, None, t(3), "late")]
    schema = "customerID string, source_file string, line_no long, extracted_at timestamp, received_at timestamp, v string"
    newest = newest_snapshot(spark.createDataFrame(rows, schema))
    assert {r["customerID"]: r["v"] for r in newest.collect()} == {"c1": "line 35", "c2": "late"}
    plan = newest._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    drops_older = next((i for i, step in enumerate(plan) if "Join" in step), 0)
    assert drops_older and not any("Sort" in step for step in plan[drops_older:])


def test_quarantine_rules_in_order(spark):
    rows = [(" ", "Yes", "x"), ("c", "yes", "x"), ("c", "No", "1e3"), ("c", "No", "1,000"), ("c", "Yes", " 12.50 "), ("c", "No", " "), ("c", "No", None)]
    df = spark.createDataFrame(rows, "customerID string, Churn string, TotalCharges string")
    got = [r[0] for r in df.select(quarantine_reason()).collect()]
    assert got == ["missing_id", "bad_label", "bad_total", "bad_total", None, None, None]


def test_auc_matches_pair_count_with_ties(spark):
    rng = np.random.default_rng(5)
    scores = np.round(rng.uniform(size=300), 1)
    labels = (rng.uniform(size=300) < scores).astype(int)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "s double, y int")
    got = area_under_roc(df, "s", "y", partitions=4).first()
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    assert (got["positives"], got["negatives"]) == (len(pos), len(neg))


def test_roc_bins_are_monotone(spark):
    df = spark.createDataFrame([(0.05, 0), (0.55, 1), (1.0, 1), (0.551, 0)], "s double, y int")
    rows = {r["bin"]: r for r in score_bins(df, "s", "y").collect()}
    assert len(rows) == 100 and rows[0]["tpr"] == 1.0 and rows[0]["fpr"] == 1.0
    assert rows[99]["rows"] == 1 and rows[99]["tpr"] == 0.5
    tprs = [rows[b]["tpr"] for b in range(100)]
    assert all(a >= b for a, b in zip(tprs, tprs[1:]))


def test_large_k_selection_matches_top_k(spark, monkeypatch):
    from attrition.operators import sampling

    df = spark.range(600).select("id").repartition(5)
    small = sorted(r["id"] for r in sampling.choose_k(df, ["id"], 57, seed=7).collect())
    monkeypatch.setattr(sampling, "TOPK_MAX", 5)
    monkeypatch.setattr(quantiles, "FETCH_MAX", 40)
    monkeypatch.setattr(quantiles, "EDGES_PER_ROUND", 10)
    large = sorted(r["id"] for r in sampling.choose_k(df, ["id"], 57, seed=7).collect())
    assert large == small and len(large) == 57
    assert sampling.choose_k(df, ["id"], 1000, seed=7).count() == 600


def test_rebalance_copies_and_oversample(spark):
    from attrition.operators.sampling import oversample, rebalance_copies

    df = spark.createDataFrame([(i, 1 if i < 3 else 0) for i in range(20)], "id long, label int")
    copies = rebalance_copies(df)
    got = {r["id"]: r["copies"] for r in copies.collect()}
    assert {got[i] for i in range(3)} == {17 // 3} and {got[i] for i in range(3, 20)} == {1}
    assert oversample(copies).count() == 3 * (17 // 3) + 17
    none = rebalance_copies(spark.createDataFrame([(i, 0) for i in range(5)], "id long, label int"))
    assert {r["copies"] for r in none.collect()} == {1}


class _Steps(Estimator, HasFeaturesCol):
    """A made-up classifier that only notes how it is given its rows."""

    seen: list = []

    def _fit(self, dataset):
        self.seen.append((sorted(dataset.columns), dataset.storageLevel.useMemory))
        return SQLTransformer(statement="SELECT * FROM __THIS__")


class _Parts(Estimator, HasFeaturesCol):
    """A made-up classifier that only notes how many rows each task gives it."""

    seen: list = []

    def _fit(self, dataset):
        self.seen.append([r["count"] for r in dataset.groupBy(F.spark_partition_id()).count().collect()])
        return SQLTransformer(statement="SELECT * FROM __THIS__")


class _Counted(Estimator):
    """Made-up feature learning that counts its fits."""

    fits = 0

    def _fit(self, dataset):
        _Counted.fits += 1
        return VectorAssembler(inputCols=["x"], outputCol="features")
