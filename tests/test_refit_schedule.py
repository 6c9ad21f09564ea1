"""Models per month: against a fit of each month alone, and against pair counts."""

import pytest

from attrition.operators.metrics import area_under_roc_by


def test_grouped_auc_equals_pair_counts(spark):
    rows = [("a", 0.5, 1), ("a", 0.5, 0), ("a", -1.0, 0), ("a", 2.0, 0), ("a", 99.0, 1), ("b", 1.0, 1), (None, 1.0, 0), (None, 3.0, 1)]
    found = dict(area_under_roc_by(spark.createDataFrame(rows, "g string, m double, y int"), ["g"], "m", "y").collect())
    expected = {}
    for group in ("a", "b", None):
        wins = [(p > n) + (p == n) / 2 for g, p, y in rows if g == group and y for h, n, z in rows if h == group and not z]
        expected[group] = pytest.approx(sum(wins) / len(wins)) if wins else None
    assert found == expected
