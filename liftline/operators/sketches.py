"""Approximate quantiles in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftline.runtime import parallelism

# Multiplier on the required sketch accuracy, because merging sketches adds error.
ACCURACY_MARGIN = 4
SKETCHES_PER_TASK_SLOT = 4
SKETCHES_PER_BUNDLE = 256


def _double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal that is sent to the JVM in a single call."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<double>")


def sketch_quantiles(
    rows: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return each group's exact count ``n``, minimum ``lowest`` and approximate ``quantiles`` at ``probabilities``.

    Each quantile is a value from the group whose relative rank is within ``rank_error`` of its probability. The number
    of sketches scales with the cluster size, and each task merges only one bundle of them. Each bundle emits evenly
    spaced quantile points in proportion to its row count, and the final quantiles are computed from those points.
    """
    accuracy = round(ACCURACY_MARGIN / rank_error)
    grid = F.percentile_approx(
        value_col,
        _double_array_literal((step + 0.5) / accuracy for step in range(accuracy)),
        accuracy,
    )
    bundles = (
        rows.coalesce(SKETCHES_PER_TASK_SLOT * parallelism(rows.sparkSession))
        .withColumn("_bundle", F.floor(F.spark_partition_id() / SKETCHES_PER_BUNDLE))
        .groupBy(*by, "_bundle")
        .agg(
            F.count("*").alias("size"),
            F.min(value_col).alias("lowest"),
            grid.alias("grid"),
        )
    )

    window = Window.partitionBy(*by)
    n_points = F.greatest(
        F.round(accuracy * F.col("size") / F.avg("size").over(window)).cast("int"),
        F.lit(1),
    )
    weighted_bundles = bundles.withColumns(
        {"n": F.sum("size").over(window), "n_points": n_points}
    )
    points = F.transform(
        F.sequence(F.lit(1), "n_points"),
        lambda index: F.get(
            "grid", ((index - 0.5) * accuracy / F.col("n_points")).cast("int")
        ),
    )
    quantiles = F.percentile_approx(
        "point", _double_array_literal(probabilities), ACCURACY_MARGIN * accuracy
    )
    return (
        weighted_bundles.select(*by, "n", "lowest", F.explode(points).alias("point"))
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.max("n")).alias("n"),
            F.min("lowest").alias("lowest"),
            quantiles.alias("quantiles"),
        )
    )
