"""Column expressions for comparing the treated and control arms.

Every observed effect is a function of four counts: the units and the positive outcomes in each arm. Counts are additive
across partitions, bins and micro-batches, so operators aggregate the counts first and compute ratios last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def arm_indicators(treatment_col: str, *outcome_cols: str) -> dict[str, Column]:
    """Return per-unit indicators for the counts that ``ArmCounts.of`` reads. The input columns must be binary."""
    arms = {
        "treated": F.col(treatment_col).cast("int"),
        "control": 1 - F.col(treatment_col).cast("int"),
    }
    indicators = {f"n_{arm}": in_arm for arm, in_arm in arms.items()}
    for outcome_col in outcome_cols:
        indicators |= {
            f"{outcome_col}_{arm}": in_arm * F.col(outcome_col).cast("int")
            for arm, in_arm in arms.items()
        }
    return indicators


def arm_counts(treatment_col: str, *outcome_cols: str) -> list[Column]:
    """Return aggregate expressions for the counts that ``ArmCounts.of`` reads."""
    return [
        F.sum(indicator).alias(name)
        for name, indicator in arm_indicators(treatment_col, *outcome_cols).items()
    ]


@dataclass(frozen=True)
class ArmCounts:
    """Per-arm unit and positive counts for one outcome. A statistic is null if an arm it depends on is empty."""

    n_treated: Column
    n_control: Column
    hits_treated: Column
    hits_control: Column

    @classmethod
    def of(cls, outcome: str) -> ArmCounts:
        return cls(
            F.col("n_treated"),
            F.col("n_control"),
            F.col(f"{outcome}_treated"),
            F.col(f"{outcome}_control"),
        )

    def summed_over(self, window: WindowSpec) -> ArmCounts:
        counts = (self.n_treated, self.n_control, self.hits_treated, self.hits_control)
        return ArmCounts(*(F.sum(count).over(window) for count in counts))

    @property
    def rate_treated(self) -> Column:
        return F.try_divide(self.hits_treated, self.n_treated)

    @property
    def rate_control(self) -> Column:
        return F.try_divide(self.hits_control, self.n_control)

    @property
    def uplift(self) -> Column:
        return self.rate_treated - self.rate_control

    @property
    def std_error(self) -> Column:
        """The standard error of ``uplift``."""
        p_treated = self.rate_treated
        p_control = self.rate_control
        return F.sqrt(
            F.try_divide(p_treated * (1 - p_treated), self.n_treated)
            + F.try_divide(p_control * (1 - p_control), self.n_control)
        )

    @property
    def gain(self) -> Column:
        """The number of incremental outcomes among the treated units."""
        return self.uplift * self.n_treated
