"""Gaussian kernel density estimation (KDE)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.functions.values import is_finite
from liftline.operators.joins import broadcast_if_small
from liftline.runtime import materialize

# Together these keep every grid point within about 0.3% of the exact density, even in the far tails.
BINS_PER_BANDWIDTH = 64
KERNEL_RADIUS = 9


def _build_grids(
    values: DataFrame, group_cols: list[str], n_points: int, margin: float
) -> DataFrame:
    """Compute ``n``, ``bandwidth`` and the evaluation grid's ``start`` and ``step`` for each non-constant group."""
    lo = F.min("value")
    hi = F.max("value")
    bandwidth = F.stddev_samp("value") * F.pow(F.count("*"), -1 / 5)
    start = lo - margin * bandwidth
    end = hi + margin * bandwidth
    grids = values.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.when(lo < hi, bandwidth).alias("bandwidth"),
        start.alias("start"),
        ((end - start) / (n_points - 1)).alias("step"),
    )
    return grids.where(F.col("bandwidth") > 0)


def _compute_kernel_sums(
    values: DataFrame, grids: DataFrame, group_cols: list[str], n_points: int
) -> DataFrame:
    """Sum the unnormalised kernels as ``mass`` for each group and grid point within the kernel radius of a value."""
    bandwidth = F.col("bandwidth")
    step = F.col("step")
    centre = F.col("centre")
    offset = F.col("value") - F.col("start")
    bins = (
        values.join(broadcast_if_small(grids), group_cols)
        .groupBy(
            *group_cols,
            bandwidth,
            step,
            F.floor(offset / bandwidth * BINS_PER_BANDWIDTH).alias("bin"),
        )
        .agg(F.count("*").alias("weight"), F.avg(offset).alias("centre"))
    )
    first_point = F.greatest(
        F.lit(0), F.ceil((centre - KERNEL_RADIUS * bandwidth) / step)
    ).cast("int")
    last_point = F.least(
        F.lit(n_points - 1), F.floor((centre + KERNEL_RADIUS * bandwidth) / step)
    ).cast("int")
    distance = (F.col("point_no") * step - centre) / bandwidth
    return (
        bins.withColumn(
            "point_no",
            F.explode(
                F.when(first_point <= last_point, F.sequence(first_point, last_point))
            ),
        )
        .groupBy(*group_cols, "point_no")
        .agg(F.sum(F.col("weight") * F.exp(-distance * distance / 2)).alias("mass"))
    )


def density_curves(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    n_points: int,
    margin: float,
) -> DataFrame:
    """Estimate the density of each group's finite values at ``n_points`` evenly spaced grid points ``x``.

    The grid extends ``margin`` bandwidths beyond the minimum and maximum, and the bandwidth follows Scott's rule.
    Groups with fewer than two distinct values are omitted. Values are first aggregated into narrow bins; each bin
    then contributes one kernel, centred on its mean, to the grid points within the kernel radius.
    """
    group_cols, values = list(group_cols), df.where(is_finite(value_col)).select(
        *group_cols, F.col(value_col).alias("value")
    )
    grids = materialize(_build_grids(values, group_cols, n_points, margin))
    x = F.col("start") + F.col("point_no") * F.col("step")
    density = F.zeroifnull("mass") / (
        F.col("n") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return (
        grids.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        )
        .join(
            _compute_kernel_sums(values, grids, group_cols, n_points),
            [*group_cols, "point_no"],
            "left",
        )
        .select(
            *group_cols,
            "point_no",
            "n",
            "bandwidth",
            x.alias("x"),
            density.alias("density"),
        )
    )


def feature_densities(values: DataFrame, treatment: str) -> DataFrame:
    """Estimate violin plot densities per feature and arm from ``distributions.unpivot_features_by_arm`` output."""
    return density_curves(
        values, "value", ["feature", treatment], n_points=100, margin=2
    )


def propensity_densities(
    units: DataFrame, propensity: str, treatment: str
) -> DataFrame:
    """Estimate the propensity score density in each arm. Under valid randomisation the two curves coincide."""
    return density_curves(
        units.where(F.col(treatment).isin(0, 1)),
        propensity,
        [treatment],
        n_points=200,
        margin=3,
    )
