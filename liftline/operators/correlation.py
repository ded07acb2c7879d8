"""Pairwise Pearson correlations between features, computed over the rows where both values are finite."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftline.operators.joins import fill_missing_keys

STRONG_CORRELATION = 0.5
# Prevents floating-point error from excluding a correlation that is exactly at the threshold.
NUMERICAL_TOLERANCE = 1e-12
_MOMENT_COLUMNS = (
    "n",
    "mean_a",
    "mean_b",
    "aa",
    "bb",
    "ab",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)

Pair = tuple[int, int]
Moments = tuple[float, ...]


def _compute_pair_moments(
    values: np.ndarray, pairs: Sequence[Pair]
) -> Iterator[Moments]:
    """Yield the moments of the given feature pairs from a (features, units) matrix of finite values."""
    n = values.shape[1]
    means = values.mean(axis=1)
    mins = values.min(axis=1)
    maxs = values.max(axis=1)
    centred = values - means[:, None]
    scatter = centred @ centred.T
    for a, b in pairs:
        yield n, means[a], means[b], scatter[a, a], scatter[b, b], scatter[a, b], mins[
            a
        ], maxs[a], mins[b], maxs[b]


def _compute_batch_moments(values: np.ndarray) -> Iterator[tuple[Pair, Moments]]:
    """Yield a batch's partial moments, using one matrix product for complete cases and a per-pair pass for the rest."""
    pairs = list(itertools.combinations_with_replacement(range(len(values)), 2))
    is_complete = np.isfinite(values).all(axis=0)
    if is_complete.any():
        yield from zip(
            pairs,
            _compute_pair_moments(values.compress(is_complete, axis=1), pairs),
            strict=True,
        )
    incomplete_cases = values.compress(~is_complete, axis=1)
    finite_mask = np.isfinite(incomplete_cases)
    for a, b in pairs:
        pair_values = incomplete_cases[[a, b]].compress(
            finite_mask[a] & finite_mask[b], axis=1
        )
        if pair_values.size:
            yield (a, b), next(_compute_pair_moments(pair_values, [(0, 1)]))


def _merge_moments(partials: Sequence[Moments]) -> Moments:
    """Merge partial moments by recentring them on the pooled means (Chan, Golub and LeVeque 1979)."""
    n, means_x, means_y, xx, yy, xy, min_x, max_x, min_y, max_y = np.array(partials).T
    mean_x = np.average(means_x, weights=n)
    mean_y = np.average(means_y, weights=n)
    dx, dy = means_x - mean_x, means_y - mean_y
    products = (
        (xx + n * dx * dx).sum(),
        (yy + n * dy * dy).sum(),
        (xy + n * dx * dy).sum(),
    )
    return (
        n.sum(),
        mean_x,
        mean_y,
        *products,
        min_x.min(),
        max_x.max(),
        min_y.min(),
        max_y.max(),
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into the centred moments of each pair of columns.

    This is an order of magnitude faster than one ``corr`` aggregate per pair, which is too wide for code generation.
    """
    moments_by_pair = defaultdict(list)
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        for pair, moments in _compute_batch_moments(values):
            moments_by_pair[pair].append(moments)
    if moments_by_pair:
        records = [
            (*pair, *_merge_moments(partials))
            for pair, partials in moments_by_pair.items()
        ]
        yield pa.record_batch(
            list(zip(*records, strict=True)), names=["a", "b", *_MOMENT_COLUMNS]
        )


def _compute_pairwise_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    schema = ", ".join(
        ["a long", "b long", *(f"{name} double" for name in _MOMENT_COLUMNS)]
    )
    partials = df.select(*(F.col(name).cast("double") for name in features)).mapInArrow(
        _compute_partition_moments, schema
    )

    # Merge the partitions' moments as in _merge_moments. Each window holds one row per input partition.
    n = F.col("n")
    window = Window.partitionBy("a", "b")
    means = {side: F.col(f"mean_{side}") for side in "ab"}
    offsets = {
        f"d{side}": mean - F.sum(n * mean).over(window) / F.sum(n).over(window)
        for side, mean in means.items()
    }
    aa, bb, ab = (
        F.sum(F.col(x + y) + n * F.col(f"d{x}") * F.col(f"d{y}"))
        for x, y in ("aa", "bb", "ab")
    )
    both_nonconstant = (F.min("min_a") < F.max("max_a")) & (
        F.min("min_b") < F.max("max_b")
    )
    r = F.when(F.col("a") == F.col("b"), 1.0).otherwise(
        F.try_divide(ab, F.sqrt(aa) * F.sqrt(bb))
    )
    clipped = F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    feature_names = F.lit(list(features))
    return (
        partials.withColumns(offsets)
        .groupBy("a", "b")
        .agg(
            F.sum(n).cast("long").alias("n"),
            F.when(both_nonconstant, clipped).alias("r"),
        )
        .select(
            *(
                feature_names[F.col(side).cast("int")].alias(f"feature_{side}")
                for side in "ab"
            ),
            "n",
            "r",
        )
    )


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``r`` for every ordered pair of features; ``r`` is null if either feature is constant."""
    a, b = F.col("feature_a"), F.col("feature_b")
    symmetric_pairs = F.array_distinct(
        F.array(F.struct(a, b), F.struct(b.alias("feature_a"), a.alias("feature_b")))
    )
    matrix = _compute_pairwise_correlations(df, features).select(
        F.inline(symmetric_pairs), "n", "r"
    )
    return fill_missing_keys(matrix, ["n"], feature_a=features, feature_b=features)


def correlated_pairs(
    df: DataFrame, features: Sequence[str], threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Return pairs of distinct features with ``abs(r) >= threshold``, along with the correlation's ``direction``."""
    return filter_correlated_pairs(
        _compute_pairwise_correlations(df, features), features, threshold
    )


def filter_correlated_pairs(
    matrix: DataFrame, features: Sequence[str], threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Return ``correlated_pairs`` from a precomputed matrix. Each pair appears once, in feature order."""
    position_a, position_b = (
        F.array_position(F.lit(list(features)), F.col(f"feature_{side}"))
        for side in "ab"
    )
    direction = (
        F.when(F.col("r") > 0, "positive").otherwise("negative").alias("direction")
    )
    strong_pairs = matrix.where(
        (position_a < position_b) & (F.abs("r") >= threshold - NUMERICAL_TOLERANCE)
    )
    return strong_pairs.select("feature_a", "feature_b", "r", direction)
