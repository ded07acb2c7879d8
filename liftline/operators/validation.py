"""Schema and data quality checks for an experiment."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftline.functions.values import is_binary, is_finite
from liftline.operators.joins import fill_missing_keys
from liftline.runtime import materialize
from liftline.settings import Roles

USABLE = "usable"
BAD_FLAG = "bad_flag"
BAD_FEATURE = "bad_feature"
MAX_VALUES_IN_ERROR = 20


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df`` if it has all ``columns``; otherwise raise a ``ValueError`` listing the missing ones."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
    return df


def require_binary(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ``ValueError`` unless ``columns`` contain only 0 and 1, listing the invalid values per column.

    The message shows at most the ``MAX_VALUES_IN_ERROR`` lowest invalid values per column, plus a count of the rest.
    """
    values = df.unpivot([], list(columns), "name", "value")
    invalid_values = materialize(
        values.where(F.col("value").isNull() | ~is_binary("value")).distinct()
    )
    errors = []
    for name, n_values in sorted(invalid_values.groupBy("name").count().collect()):
        examples = (
            invalid_values.where(F.col("name") == name)
            .orderBy("value")
            .take(MAX_VALUES_IN_ERROR)
        )
        detail = ", ".join(
            f"{name} = {'null' if value is None else value}" for _, value in examples
        )
        errors.append(
            detail
            if n_values == len(examples)
            else f"{detail} and {n_values - len(examples)} more values"
        )
    if errors:
        raise ValueError(f"Only 0 and 1 are allowed, but found {'; '.join(errors)}")


def unit_status(roles: Roles = Roles()) -> Column:
    """Return an expression for ``usable`` or the failure reason; a bad flag takes precedence over a bad feature."""
    feature_status = F.when(is_finite(*roles.features), USABLE).otherwise(BAD_FEATURE)
    return F.when(is_binary(*roles.flags), feature_status).otherwise(BAD_FLAG)


def usable_units(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return the units whose features are all finite and whose flags are all 0 or 1."""
    return units.where(is_binary(*roles.flags) & is_finite(*roles.features))


def unusable_units(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return the units that fail validation, each with a ``reason``."""
    return units.withColumn("reason", unit_status(roles)).where(
        F.col("reason") != USABLE
    )


def flag_counts(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return the row count ``n`` for each flag (``variable``) and ``value``, including null."""
    values = units.unpivot([], list(roles.flags), "variable", "value")
    return values.groupBy("variable", "value").agg(F.count("*").alias("n"))


def binary_report(
    units: DataFrame, roles: Roles = Roles(), strict: bool = False
) -> DataFrame:
    """Count the 0, 1, null and other values of each flag, and list the other values.

    If ``strict``, raise on any null or non-binary value.
    """
    if strict:
        require_binary(units, roles.flags)
    value = F.col("value")
    conditions = {
        "n_zero": value == 0,
        "n_one": value == 1,
        "n_null": value.isNull(),
        "n_other": ~is_binary(value),
    }
    other_values = F.sort_array(
        F.collect_list(F.when(conditions["n_other"], value))
    ).cast("array<string>")
    report = (
        flag_counts(units, roles)
        .groupBy(F.col("variable").alias("column_name"))
        .agg(
            *(
                F.sum(F.when(condition, F.col("n"))).alias(name)
                for name, condition in conditions.items()
            ),
            F.array_join(other_values, ",").alias("other_values"),
        )
    )
    return (
        fill_missing_keys(report, zero=list(conditions), column_name=roles.flags)
        .fillna("", ["other_values"])
        .withColumn("passed", F.col("n_null") + F.col("n_other") == 0)
    )


def finite_report(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Count null, NaN and infinite values per cohort and feature, and flag whether they block the skew transform."""

    def count_non_finite(feature: str) -> Column:
        return F.struct(
            F.lit(feature).alias("feature"),
            F.count("*").alias("n"),
            F.count_if(F.isnull(feature)).alias("n_null"),
            F.count_if(F.isnan(feature)).alias("n_nan"),
            F.count_if(F.abs(feature) == math.inf).alias("n_infinite"),
        )

    is_skewed = F.col("feature").isin(*roles.skewed)
    n_invalid = F.col("n_null") + F.col("n_nan") + F.col("n_infinite")
    return (
        units.groupBy(roles.cohort)
        .agg(F.array(*map(count_non_finite, roles.features)).alias("counts"))
        .select(roles.cohort, F.inline("counts"))
        .withColumns(
            {"skewed": is_skewed, "blocks_transform": is_skewed & (n_invalid > 0)}
        )
    )
