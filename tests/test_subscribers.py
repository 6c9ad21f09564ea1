"""Dated versions, ranks and distances on small tables, worked out by hand or by a plain loop."""

import random
from datetime import datetime, timedelta

import pytest

from attrition.operators.common import distinct_lines
from attrition.operators.drift import drift_by_month, number_drift
from attrition.operators.metrics import area_under_roc, risk_tenths
from attrition.operators.levels import fill_from_neighbours, unify_spellings
from attrition.plans import extract_reports, subscriber_base
from attrition.sources import tables
from tests.conftest import data_dir
from tests.sqlcheck import assert_same

DAY = datetime(2025, 1, 1)
LINES = "customerID string, extracted_at timestamp, received_at timestamp, source_file string, line_no long, plan string"


def line(customer, day, plan, file="a", received=0):
    return customer, DAY + timedelta(day), DAY + timedelta(received), file, day, plan


def test_ranked_scores_equal_a_plain_loop(spark):
    """Many distinct scores over many ranges, and many ties."""
    draw = random.Random(1)
    rows = [(i, draw.choice([0.5, draw.random()]), int(draw.random() < 0.3)) for i in range(3003)]
    df = spark.createDataFrame(rows, "i long, s double, y int").repartition(6)
    tenths = {r.tenth: r for r in risk_tenths(df, "s", "y", "i").collect()}
    assert [tenths[t].examples for t in range(1, 11)] == [len([r for r in range(1, 3004) if -(-10 * r // 3003) == t]) for t in range(1, 11)]
    above = sorted(rows, key=lambda r: -r[1])
    assert tenths[1].churned == sum(y for _, _, y in above[:300])
    assert tenths[10].captured == 1
    yes, no = [[s for _, s, y in rows if y == side] for side in (1, 0)]
    expected = sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / len(yes) / len(no)
    assert abs(area_under_roc(df, "s", "y").first()["auc"] - expected) < 1e-12


def test_number_drift_is_the_greatest_gap(spark):
    draw = random.Random(2)
    months = [None, "m1", "m2", "m3"]
    rows = [(draw.choice(months), draw.choice([None, float("nan"), 7.0, draw.gauss(0, 9)]), draw.gauss(0, 1)) for _ in range(3000)]
    rows = [(m, None if m == "m3" else x, y) for m, x, y in rows]
    found = {(r.extract_month, r.column_name): r for r in number_drift(spark.createDataFrame(rows, "extract_month string, x double, y double"), ["x", "y"]).collect()}
    for column, name in ((1, "x"), (2, "y")):
        values = {m: [r[column] for r in rows if r[0] == m and r[column] is not None and r[column] == r[column]] for m in months}
        for m in months[1:]:
            row = found[m, name]
            assert row.lines == len([r for r in rows if r[0] == m])
            if not values[m]:
                assert row.drift is None
                continue
            share = lambda v, x: sum(a <= x for a in v) / len(v)
            assert abs(row.drift - max(abs(share(values[m], x) - share(values[None], x)) for x in values[m][::7] + values[None])) < 2 / len(values[m])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_charges_and_categories_match_sql(spark, scale):
    base = data_dir(scale)
    charges = subscriber_base.recurring_charges_by_month(spark, base)
    assert_same(charges, base, subscriber_base.RECURRING_CHARGES_BY_MONTH_SQL, digits=4)
    cleaned = extract_reports.clean_categories(tables.subscriber_rows(spark, base), tables.feature_roles(spark, base))
    assert_same(cleaned, base, extract_reports.EXTRACT_CATEGORY_CLEANUP_SQL)


def test_levels_get_one_spelling_and_gaps_a_neighbour(spark):
    """Spaces, case, ties, and gaps at either end; rows without a subscriber keep theirs."""
    plans = [("x", None), ("x", " fibre"), ("x", "  "), ("x", "DSL"), ("y", None), (None, None), (None, "Fibre"), (None, "Fibre "), ("z", "dsl")]
    rows = [line(customer, day, plan) for day, (customer, plan) in enumerate(plans)]
    once = fill_from_neighbours(unify_spellings(spark.createDataFrame(rows, LINES), ["plan"]), ["plan"])
    assert [r.plan for r in once.orderBy("line_no").collect()] == ["Fibre", "Fibre", "Fibre", "DSL", None, None, "Fibre", "Fibre", "DSL"]
    again = fill_from_neighbours(unify_spellings(once, ["plan"]), ["plan"])
    assert sorted(map(str, again.select(*once.columns).collect())) == sorted(map(str, once.collect()))


def test_drift_report_counts_all_columns_in_one_pass(spark):
    rows = [(None, "a", 1.0), (None, "a", 2.0), (None, None, float("nan")), ("m1", "a", 2.0), ("m1", "b", None), ("m2", "a", 1.0)]
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    df = spark.createDataFrame(rows, "extract_month string, plan string, x double").coalesce(1)
    found = drift_by_month(df.mapInArrow(counted, df.schema), ["plan"], ["x"]).collect()
    assert read.value == len(rows)
    assert {(r.extract_month, r.column_name): (r.lines, round(r.drift, 9)) for r in found} == {
        ("m1", "plan"): (2, 0.5), ("m2", "plan"): (1, round(1 / 3, 9)), ("m1", "x"): (2, 0.5), ("m2", "x"): (1, 0.5)}


def test_packed_texts_come_back_as_they_were(spark):
    texts = [None, "", " ", 'a"b', "a\\b", "[1,null]", "null", "\u0000\n\t", "é\U0001f600 ", "NaN"]
    names = [f"c{i}" for i in range(len(texts))]
    schema = "source_file string, line_no long, " + ", ".join(f"{c} string" for c in names)
    df = spark.createDataFrame([("f", 1, *texts), ("f", 1, *texts), ("f", 2, *reversed(texts))], schema)
    assert sorted(map(tuple, distinct_lines(df).collect()), key=str) == [("f", 1, *texts), ("f", 2, *reversed(texts))]
