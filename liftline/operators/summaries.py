"""Sizes, rates and class imbalance of an experiment, and the model parameters derived from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftline.functions.values import ceil_div
from liftline.operators.validation import flag_counts
from liftline.settings import SPLITS, Roles, Settings


def _compute_segment_rates(
    units: DataFrame, segment_col: str, segments: Mapping[str, Column], roles: Roles
) -> DataFrame:
    """Return the row count ``n``, ``share`` of all rows and mean of each flag per segment, including empty ones."""

    def aggregate_segment(name: str, in_segment: Column) -> Column:
        return F.struct(
            F.lit(name).alias(segment_col),
            F.count_if(in_segment).alias("n"),
            F.try_divide(F.count_if(in_segment), F.count("*")).alias("share"),
            *(
                F.avg(F.when(in_segment, F.col(flag))).alias(f"{flag}_rate")
                for flag in roles.flags
            ),
        )

    return units.agg(
        F.array(*(aggregate_segment(*item) for item in segments.items())).alias("rows")
    ).select(F.inline("rows"))


def arm_summary(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return the row count and the mean of each flag, overall and for the treated and control arms."""
    treatment = F.col(roles.treatment)
    segments = {
        "overall": F.lit(True),
        "treated": treatment == 1,
        "control": treatment == 0,
    }
    return _compute_segment_rates(units, "segment", segments, roles).drop("share")


def split_rates(units: DataFrame, split_col: str, roles: Roles = Roles()) -> DataFrame:
    """Return the size, share and flag rates of train, val and test. All are 0 for an empty split."""
    return _compute_segment_rates(
        units, split_col, {name: F.col(split_col) == name for name in SPLITS}, roles
    ).fillna(0)


def class_balance(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return the count and percentage of rows for each value of each flag. Nulls count only towards the total."""
    percent = 100 * F.col("n") / F.sum("n").over(Window.partitionBy("variable"))
    return (
        flag_counts(units, roles)
        .withColumn("percent", percent)
        .where(F.col("value").isNotNull())
    )


def class_weights(train: DataFrame, outcomes: Sequence[str]) -> dict[str, float | None]:
    """Return ``n_train`` and, as ``weight_<outcome>``, the positive class weight that balances each outcome.

    A weight is None if its outcome has no positives.
    """
    weights = (
        F.try_divide(
            F.count_if(F.col(outcome) == 0), F.count_if(F.col(outcome) == 1)
        ).alias(f"weight_{outcome}")
        for outcome in outcomes
    )
    return train.agg(F.count("*").alias("n_train"), *weights).collect()[0].asDict()


def min_leaf_sizes(
    train: DataFrame, target_positives: Sequence[int], settings: Settings = Settings()
) -> DataFrame:
    """Return the minimum forest leaf size expected to contain ``target_positives`` positives, per outcome.

    Also reports the expected number of positives in a leaf of the configured size.
    """
    outcomes = settings.roles.outcomes
    leaf_size = settings.forest.min_leaf_size
    positive_counts = (
        F.count_if(F.col(outcome) == 1).alias(outcome) for outcome in outcomes
    )
    return (
        train.agg(F.count("*").alias("n"), *positive_counts)
        .unpivot("n", list(outcomes), "outcome", "n_positive")
        .select(
            "outcome",
            F.explode(F.lit(list(target_positives))).alias("target_positives"),
            "n",
            "n_positive",
        )
        .withColumn(
            "min_leaf_size",
            ceil_div(F.col("target_positives") * F.col("n"), "n_positive"),
        )
        .withColumn(
            f"expected_at_{leaf_size}",
            F.try_divide(leaf_size * F.col("n_positive"), "n"),
        )
    )
