"""The report jobs' command line."""

import os

from attrition.plans import churn_report
from tests.conftest import data_dir


def test_missing_extract_path_ends_with_status_1(spark, scratch_dir):
    roles = os.path.join(data_dir("sf0.001"), "feature_roles.parquet")
    status = churn_report.main(["extract", os.path.join(scratch_dir, "nope.csv"), roles, "--out", os.path.join(scratch_dir, "r")])
    assert status == 1


def test_generated_job_writes_one_report_file(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    assert churn_report.main(["generated", "--rows", "2000", "--out", out]) == 0
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "Metric,Value"
    assert [line.split(",")[0] for line in lines[1:]] == ["TP", "TN", "FP", "FN", "Precision", "Recall", "F1 Score"]
