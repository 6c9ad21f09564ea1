"""Distributions for synthetic customer tables, as column expressions.

Each generator turns keyed uniforms (see :mod:`attrition.functions.keyed`)
into a value, so a table of any size is generated by the executors from a
key column alone -- nothing is drawn on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from attrition.functions.keyed import keyed_normal, keyed_uniform

# Contract terms and their weights in the generated-data job.
CONTRACT_VALUES = ("Month-to-month", "One year", "Two year")
CONTRACT_WEIGHTS = (0.55, 0.21, 0.24)

# Payment methods, equally likely in the generated-data job.
PAYMENT_METHODS = (
    "Electronic check",
    "Mailed check",
    "Bank transfer (automatic)",
    "Credit card (automatic)",
)

# Monthly charge: normal(mean, sd) clamped to [low, high].
MONTHLY_MEAN, MONTHLY_SD, MONTHLY_LOW, MONTHLY_HIGH = 64.76, 30.09, 18.25, 118.75

# Total charge: tenure * monthly + normal(0, sd), floored at low.
TOTAL_NOISE_SD, TOTAL_LOW = 200.0, 18.8

# Planted churn logit: intercept, month-to-month bonus, tenure and monthly slopes.
CHURN_INTERCEPT, CHURN_MONTH_TO_MONTH, CHURN_TENURE, CHURN_MONTHLY = -2.0, 1.0, -0.03, 0.01


def weighted_category(u: Column, values: Sequence[str], weights: Sequence[float]) -> Column:
    """Pick ``values[i]`` with probability ``weights[i]`` (weights are normalised)."""
    if len(values) != len(weights) or not values:
        raise ValueError("values and weights must be non-empty and of equal length")
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    bounds = [c / total for c in accumulate(weights)]
    expr = F.lit(values[-1])
    for value, bound in reversed(list(zip(values[:-1], bounds[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(value)).otherwise(expr)
    return expr


def uniform_category(u: Column, values: Sequence[str]) -> Column:
    """Pick one of ``values`` with equal probability."""
    if not values:
        raise ValueError("values must be non-empty")
    k = len(values)
    idx = F.least(F.floor(u * F.lit(float(k))), F.lit(k - 1)).cast("int") + F.lit(1)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def uniform_int(u: Column, low: int, high: int) -> Column:
    """Whole number uniform on ``low .. high-1`` (``high`` excluded), as bigint."""
    if high <= low:
        raise ValueError("high must exceed low")
    span = high - low
    return (F.lit(low) + F.least(F.floor(u * F.lit(float(span))), F.lit(span - 1))).cast("bigint")


def clamp(x: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp to [low, high]; a null input stays null (``greatest`` alone would not)."""
    out = x
    if low is not None:
        out = F.greatest(out, F.lit(float(low)))
    if high is not None:
        out = F.least(out, F.lit(float(high)))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out)


def clipped_normal(z: Column, mean: float, sd: float, low: float, high: float) -> Column:
    """``mean + sd*z`` clamped to [low, high] without redrawing."""
    return clamp(F.lit(float(mean)) + F.lit(float(sd)) * z, low, high)


def noisy_product(a: Column, b: Column, z: Column, sd: float, low: float) -> Column:
    """``a*b + sd*z`` with a lower bound only; null if an input is null."""
    return clamp(a.cast("double") * b.cast("double") + F.lit(float(sd)) * z, low, None)


def churn_logit(contract: Column, tenure: Column, monthly: Column) -> Column:
    """The planted churn logit of the generated-data job."""
    m2m = F.when(contract == F.lit("Month-to-month"), F.lit(1.0)).otherwise(F.lit(0.0))
    return (
        F.lit(CHURN_INTERCEPT)
        + F.lit(CHURN_MONTH_TO_MONTH) * m2m
        + F.lit(CHURN_TENURE) * tenure.cast("double")
        + F.lit(CHURN_MONTHLY) * monthly
    )


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def logistic_label(u: Column, p: Column, yes: str = "Yes", no: str = "No") -> Column:
    """``yes`` with probability ``p``, else ``no``."""
    return F.when(u < p, F.lit(yes)).otherwise(F.lit(no))


def draw_contract(seed: int, key) -> Column:
    return weighted_category(keyed_uniform(seed, "contract", key), CONTRACT_VALUES, CONTRACT_WEIGHTS)


def draw_payment(seed: int, key) -> Column:
    return uniform_category(keyed_uniform(seed, "payment", key), PAYMENT_METHODS)


def draw_tenure(seed: int, key, low: int = 1, high: int = 73) -> Column:
    return uniform_int(keyed_uniform(seed, "tenure", key), low, high)


def draw_monthly(seed: int, key) -> Column:
    return clipped_normal(keyed_normal(seed, "monthly", key), MONTHLY_MEAN, MONTHLY_SD, MONTHLY_LOW, MONTHLY_HIGH)


def draw_total(seed: int, key, tenure: Column, monthly: Column) -> Column:
    return noisy_product(tenure, monthly, keyed_normal(seed, "total", key), TOTAL_NOISE_SD, TOTAL_LOW)


def draw_churn(seed: int, key, contract: Column, tenure: Column, monthly: Column) -> Column:
    return logistic_label(keyed_uniform(seed, "churn", key), sigmoid(churn_logit(contract, tenure, monthly)))
