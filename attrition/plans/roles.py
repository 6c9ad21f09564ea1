"""Column roles of the churn model.

A ``ChurnSpec`` says which columns are categorical, which are numeric (in
feature order), which numbers get a median fill, and what the label is.  For
the subscriber extract it is read from the ``feature_roles`` table, a fixed
21-row configuration table, so collecting it to the driver is bounded.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

FEATURE_ROLES_MAX_ROWS = 10_000


@dataclass(frozen=True)
class ChurnSpec:
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    impute: tuple[str, ...] = ()
    target: str = "Churn"
    positive: str = "Yes"
    key: tuple[str, ...] = field(default=())

    @property
    def numeric_features(self) -> tuple[str, ...]:
        """Numeric assembler inputs, with imputed columns under their ``_imputed`` names."""
        return tuple(f"{c}_imputed" if c in self.impute else c for c in self.numeric)

    @property
    def index_cols(self) -> tuple[str, ...]:
        return tuple(f"{c}_index" for c in self.categorical)

    @property
    def vector_cols(self) -> tuple[str, ...]:
        return tuple(f"{c}_vec" for c in self.categorical)

    @property
    def assembler_inputs(self) -> tuple[str, ...]:
        return self.vector_cols + self.numeric_features

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return self.categorical + self.numeric + (self.target,)


# The generated-data job: two categories, three numbers, median-filled total.
GENERATED_SPEC = ChurnSpec(
    categorical=("Contract", "PaymentMethod"),
    numeric=("tenure", "MonthlyCharges", "TotalCharges"),
    impute=("TotalCharges",),
    key=("id",),
)


def spec_from_roles(roles: DataFrame, key: tuple[str, ...] = ("source_file", "line_no")) -> ChurnSpec:
    """Build the spec from a ``feature_roles`` table (column_name, role, position, ...)."""
    rows = (
        roles.select("column_name", "role", "position", "positive_value", "fill_missing")
        .limit(FEATURE_ROLES_MAX_ROWS + 1)
        .collect()
    )
    if len(rows) > FEATURE_ROLES_MAX_ROWS:
        raise ValueError("feature_roles is a configuration table; it is unexpectedly large")

    def by_role(role: str):
        return [r for r in sorted(rows, key=lambda r: (r["position"], r["column_name"])) if r["role"] == role]

    targets = by_role("target")
    if len(targets) != 1:
        raise ValueError("feature_roles must name exactly one target column")
    numeric = by_role("numeric")
    return ChurnSpec(
        categorical=tuple(r["column_name"] for r in by_role("categorical")),
        numeric=tuple(r["column_name"] for r in numeric),
        impute=tuple(r["column_name"] for r in numeric if (r["fill_missing"] or "") == "median"),
        target=targets[0]["column_name"],
        positive=targets[0]["positive_value"] if targets[0]["positive_value"] is not None else "Yes",
        key=key,
    )


def categorical_columns(roles: DataFrame) -> list[str]:
    return list(spec_from_roles(roles).categorical)


def positive_value(roles: DataFrame) -> str:
    return spec_from_roles(roles).positive

