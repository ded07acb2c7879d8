"""Feature distribution profiles, covariate balance and drift metrics.

Exact statistics start from a single scan that counts each distinct value. Repeated values are aggregated before
the shuffle, and every later pass reads those counts instead of the source table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftline.functions.arms import arm_counts
from liftline.functions.values import ceil_div, is_binary, is_finite
from liftline.operators.joins import fill_missing_keys
from liftline.operators.ranking import Ranking
from liftline.operators.sketches import sketch_quantiles
from liftline.operators.skew_transform import SkewTransformModel
from liftline.runtime import materialize
from liftline.settings import Roles

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Lower bound on bin fractions, so that the population stability index is defined for empty bins.
MIN_BIN_FRACTION = 0.0001


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite ``value`` of each ``feature``, so all features are processed in one pass."""
    return df.unpivot(list(id_cols), list(features), "feature", "value").where(
        is_finite("value")
    )


def unpivot_features_by_arm(
    units: DataFrame, roles: Roles, features: Sequence[str] | None = None
) -> DataFrame:
    """Apply ``unpivot_features`` to units whose treatment is 0 or 1, keeping the treatment column."""
    return unpivot_features(
        units.where(is_binary(roles.treatment)),
        features or roles.features,
        [roles.treatment],
    )


def _value_counts(values: DataFrame, roles: Roles) -> DataFrame:
    return materialize(
        values.groupBy("feature", "value").agg(*arm_counts(roles.treatment))
    )


def _unpivot_arm_counts(counts: DataFrame, roles: Roles) -> DataFrame:
    """Unpivot ``_value_counts`` to one row per value and arm with its count in ``copies``, dropping zero counts."""
    arms = (
        F.struct(F.lit(arm).alias(roles.treatment), F.col(count_col).alias("copies"))
        for arm, count_col in ((1, "n_treated"), (0, "n_control"))
    )
    return counts.select("feature", "value", F.inline(F.array(*arms))).where(
        F.col("copies") > 0
    )


def _compute_weighted_moments(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the count, mean, min, max, sample variance and skewness, using ``copies`` as frequency weights."""
    value = F.col("value")
    weight = F.col("copies")
    n = F.col("n")
    # Clamp the mean to [min, max] so that rounding error cannot give a constant feature a non-zero variance.
    mean = F.least(
        F.max(value), F.greatest(F.min(value), F.sum(weight * value) / F.sum(weight))
    )
    group_stats = counts.groupBy(*group_cols).agg(
        F.sum(weight).alias("n"),
        mean.alias("mean"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    sum_squares, sum_cubes = (
        F.sum(weight * (value - F.col("mean")) ** power) for power in (2, 3)
    )
    variance = F.try_divide(sum_squares, n - 1)
    skewness = F.try_divide(F.sqrt(n) * sum_cubes, sum_squares**1.5)
    # The broadcast size is bounded by the configured features and arms.
    joined = counts.join(F.broadcast(group_stats), list(group_cols))
    return joined.groupBy(*group_stats.columns).agg(
        variance.alias("variance"), skewness.alias("skewness")
    )


def _find_percentile_bounds(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the lower and upper values used to interpolate each percentile."""

    def get_bounding_ranks(n: Column) -> list[Column]:
        return [
            round_fn(quantile * (n - 1)) + 1
            for quantile in PERCENTILES.values()
            for round_fn in (F.floor, F.ceil)
        ]

    return Ranking(counts, "value", by=group_cols, sums=["copies"]).at(
        get_bounding_ranks, weight="copies"
    )


def _describe(
    counts: DataFrame, bounds: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    def interpolate(index: int, quantile: float) -> Column:
        lower, upper = (
            F.max(F.when(F.col("position") == 2 * index + offset, F.col("value")))
            for offset in (0, 1)
        )
        return lower + (quantile * (F.max("total_copies") - 1)) % 1 * (upper - lower)

    percentiles = (
        interpolate(i, quantile).alias(name)
        for i, (name, quantile) in enumerate(PERCENTILES.items())
    )
    return _compute_weighted_moments(counts, group_cols).join(
        bounds.groupBy(*group_cols).agg(*percentiles), list(group_cols)
    )


def distribution_profile(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of finite values by feature and arm."""
    group_cols = ["feature", roles.treatment]
    counts = _unpivot_arm_counts(
        _value_counts(unpivot_features_by_arm(units, roles), roles), roles
    )
    profile = _describe(counts, _find_percentile_bounds(counts, group_cols), group_cols)
    return profile.select(
        *group_cols,
        "n",
        "mean",
        F.sqrt("variance").alias("stddev"),
        "min_value",
        *PERCENTILES,
        "max_value",
    )


def transform_profile(
    train: DataFrame, transform: SkewTransformModel, roles: Roles = Roles()
) -> DataFrame:
    """Profile each skewed feature by arm and ``stage``: before and after a transform fitted on ``train``.

    The transform is order-preserving, so percentile bounds are computed once and reused for both stages.
    """
    group_cols = ["feature", roles.treatment]
    counts = _unpivot_arm_counts(
        _value_counts(
            unpivot_features_by_arm(train, roles, list(transform.shifts)), roles
        ),
        roles,
    )
    shift = F.create_map(
        *(F.lit(item) for pair in transform.shifts.items() for item in pair)
    )[F.col("feature")]

    def expand_stages(df: DataFrame, *id_cols: str) -> DataFrame:
        stages = df.withColumns(
            {"raw": F.col("value"), "transformed": F.log1p(F.col("value") + shift)}
        )
        return stages.unpivot(
            [*group_cols, *id_cols], ["raw", "transformed"], "stage", "value"
        )

    bounds = expand_stages(
        _find_percentile_bounds(counts, group_cols), "position", "total_copies"
    )
    profile = _describe(expand_stages(counts, "copies"), bounds, [*group_cols, "stage"])
    return profile.select(
        *group_cols,
        "stage",
        "n",
        "mean",
        "min_value",
        *PERCENTILES,
        "max_value",
        "skewness",
    )


def approximate_percentiles(
    units: DataFrame, roles: Roles = Roles(), rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles 1 to 99 per feature and arm in a single scan, each within ``rank_error`` of its rank."""
    group_cols = ["feature", roles.treatment]
    quantiles = [percent / 100 for percent in range(1, 100)]
    return (
        sketch_quantiles(
            unpivot_features_by_arm(units, roles),
            "value",
            group_cols,
            quantiles,
            rank_error,
        )
        .select(*group_cols, "n", F.posexplode("quantiles").alias("position", "value"))
        .select(*group_cols, (F.col("position") + 1).alias("percent"), "n", "value")
    )


def histograms(units: DataFrame, roles: Roles = Roles(), n_bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram per feature and arm. Both arms share bin edges, and empty bins are omitted."""
    values = unpivot_features_by_arm(units, roles)
    feature_ranges = values.groupBy("feature").agg(
        F.min("value").alias("lo"), (F.max("value") - F.min("value")).alias("span")
    )
    bin_index = F.floor(F.try_divide(n_bins * (F.col("value") - F.col("lo")), "span"))
    bin_no = F.least(F.lit(n_bins - 1), F.coalesce(bin_index, F.lit(0))).cast("int") + 1
    return (
        values.join(F.broadcast(feature_ranges), "feature")
        .groupBy(
            "feature",
            roles.treatment,
            bin_no.alias("bin"),
            "lo",
            (F.col("span") / n_bins).alias("bin_width"),
        )
        .agg(F.count("*").alias("n"))
        .withColumn(
            "share",
            F.col("n")
            / F.sum("n").over(Window.partitionBy("feature", roles.treatment)),
        )
    )


def covariate_balance(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Compare the arms per feature by standardised mean difference, variance ratio and Kolmogorov-Smirnov distance."""
    counts = _value_counts(unpivot_features_by_arm(units, roles), roles)

    def get_arm_stat(arm: int, statistic: str) -> Column:
        return F.max(F.when(F.col(roles.treatment) == arm, F.col(statistic)))

    pooled_stddev = F.sqrt(
        (get_arm_stat(1, "variance") + get_arm_stat(0, "variance")) / 2
    )
    balance_stats = (
        _compute_weighted_moments(
            _unpivot_arm_counts(counts, roles), ["feature", roles.treatment]
        )
        .groupBy("feature")
        .agg(
            get_arm_stat(1, "n").alias("n_treated"),
            get_arm_stat(0, "n").alias("n_control"),
            F.try_divide(
                get_arm_stat(1, "mean") - get_arm_stat(0, "mean"), pooled_stddev
            ).alias("std_mean_diff"),
            F.try_divide(
                get_arm_stat(1, "variance"), get_arm_stat(0, "variance")
            ).alias("variance_ratio"),
        )
    )

    cumulative_counts = Ranking(
        counts, "value", by=["feature"], sums=["n_treated", "n_control"]
    ).all()
    cdf_diff = F.try_divide("running_n_treated", "total_n_treated") - F.try_divide(
        "running_n_control", "total_n_control"
    )
    distances = cumulative_counts.groupBy("feature").agg(
        F.max(F.abs(cdf_diff)).alias("ks_distance")
    )
    return fill_missing_keys(
        balance_stats.join(distances, "feature"),
        ["n_treated", "n_control"],
        feature=roles.features,
    )


def compute_feature_drift(
    train: DataFrame, prospects: DataFrame, roles: Roles = Roles(), n_bins: int = 10
) -> DataFrame:
    """Measure the drift of each feature between the training units and the prospects.

    ``stability_index`` is the population stability index (PSI) over equal-frequency bins of the training values;
    ``n_below`` and ``n_above`` count the prospect values outside the training range.
    """
    train_features = train.select(*roles.features, F.lit(False).alias("is_new"))
    prospect_features = prospects.select(*roles.features, F.lit(True).alias("is_new"))
    counts = materialize(
        unpivot_features(
            train_features.unionByName(prospect_features), roles.features, ["is_new"]
        )
        .groupBy("feature", "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("n_train"),
            F.count_if("is_new").alias("n_prospects"),
        )
    )
    # Bin edges per feature (training minimum, interior edges, training maximum), with cumulative counts at each.
    edges = Ranking(
        counts, "value", by=["feature"], sums=["n_train", "n_prospects"]
    ).at(
        lambda n: [
            F.lit(1),
            *(ceil_div(step * n, n_bins) for step in range(1, n_bins + 1)),
        ],
        weight="n_train",
    )
    position = F.col("position")
    window = Window.partitionBy("feature").orderBy("position")

    def compute_bin_fraction(count_col: str) -> Column:
        """Return the fraction of values in the bin ending at this edge. The first and last bins are open-ended."""
        running = F.col(f"running_{count_col}")
        total = F.col(f"total_{count_col}")
        cumulative = (
            F.when(position == 0, 0).when(position == n_bins, total).otherwise(running)
        )
        return F.greatest(
            F.try_divide(cumulative - F.lag(cumulative).over(window), total),
            F.lit(MIN_BIN_FRACTION),
        )

    expected, actual = F.col("before"), F.col("after")
    return (
        edges.withColumns(
            {
                "before": compute_bin_fraction("n_train"),
                "after": compute_bin_fraction("n_prospects"),
            }
        )
        .groupBy("feature")
        .agg(
            F.max("total_n_train").alias("n_train"),
            F.max("total_n_prospects").alias("n_prospects"),
            F.sum((actual - expected) * F.log(actual / expected)).alias(
                "stability_index"
            ),
            F.min(F.col("running_n_prospects") - F.col("n_prospects")).alias("n_below"),
            F.min(F.col("total_n_prospects") - F.col("running_n_prospects")).alias(
                "n_above"
            ),
        )
        .where(F.col("n_prospects") > 0)
    )
