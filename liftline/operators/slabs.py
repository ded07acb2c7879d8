"""Partition a sort order into contiguous range buckets (slabs) of roughly equal size, without sorting the table."""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from liftline.functions.values import to_column

MIN_SLABS, MAX_SLABS = 16, 2**18
SAMPLED_ROWS_PER_BUCKET = 8
# Small enough that a group code and two bucket indices fit in one double without loss of precision.
GROUP_CODES = 2**14


class RangeBuckets:
    """Numeric range buckets defined by inclusive ``upper_bounds``.

    Buckets are indexed in ascending order, and the last one is reserved for NaN.
    """

    def __init__(self, upper_bounds: ArrayLike) -> None:
        # A Bucketizer needs at least one finite split.
        upper_bounds = np.append(upper_bounds, 0.0)
        self._starts = np.nextafter(
            np.unique(upper_bounds[upper_bounds < sys.float_info.max]), math.inf
        )

    def of(self, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, values, side="right") + np.isnan(values)

    def label(self, df: DataFrame, output_col: str, value: Column | str) -> DataFrame:
        """Add ``output_col`` with the bucket index of ``value``, which must not be null."""
        bucketizer = Bucketizer(
            inputCol="_input", outputCol="_output", handleInvalid="keep"
        )
        # Send the splits as JSON in a single JVM call; a Python list would take one call per element.
        java_bucketizer = bucketizer._java_obj
        java_bucketizer.setSplits(
            java_bucketizer.splits().jsonDecode(
                json.dumps(["-Inf", *self._starts.tolist(), "Inf"])
            )
        )
        bucketed = bucketizer.transform(df.withColumn("_input", to_column(value)))
        # Make the index non-nullable; otherwise a join on it would add a null check that repeats the bucket search.
        bucket_index = F.coalesce(F.col("_output").cast("long"), F.lit(0))
        return bucketed.withColumn(output_col, bucket_index).drop("_input", "_output")

    def is_among(self, bounds: np.ndarray, value: Column, bucket_col: str) -> Column:
        """Check whether ``value``, bucketed in ``bucket_col``, is one of ``bounds`` (at most one bound per bucket)."""
        bound_strings = np.full(len(self._starts) + 2, "", object)
        bound_strings[self.of(bounds)] = list(map(repr, bounds.tolist()))
        bound_by_bucket = F.split(F.lit(",".join(bound_strings)), ",").try_cast(
            "array<double>"
        )
        return value == F.get(bound_by_bucket, F.col(bucket_col).cast("int"))


class PilotSample(NamedTuple):
    """A random sample of the rows to rank, cheaper to read than the full input. ``share`` is the sampling fraction."""

    rows: DataFrame
    share: float


def with_range_buckets(
    df: DataFrame,
    key: Column,
    tie_breaker: str | None,
    by: Sequence[str],
    pilot: PilotSample | None = None,
) -> DataFrame:
    """Add the bucket index ``slab``, non-decreasing in the double ``key`` and then ``tie_breaker`` per ``by`` group.

    Groups are concatenated into one sort order, and bucket boundaries are estimated from a sample. A large group or run
    of tied keys therefore gets proportionally more buckets. The sample affects only bucket balance, never the order.
    """
    if tie_breaker and not isinstance(df.schema[tie_breaker].dataType, NumericType):
        raise TypeError(f"Ids must be numbers, but {tie_breaker} is not")
    # Adding 0.0 normalizes -0.0 to 0.0, since the two must tie.
    group_code = F.pmod(F.xxhash64(F.lit(0), *by), GROUP_CODES)
    value = key + 0.0
    id_col = to_column(tie_breaker or 0)
    source, source_fraction = pilot or PilotSample(df, 1.0)
    groups, values, ids = _sample_bucket_bounds(
        source.select(group_code, value, id_col), source_fraction
    )

    # Split a value that bounds several buckets by id. This preserves order, as the value is its bucket's maximum.
    distinct, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_hot_key = (counts > 1) & (distinct != sys.float_info.max)
    value_buckets = RangeBuckets(values)
    id_buckets = RangeBuckets(ids[is_hot_key[inverse]])
    df = id_buckets.label(value_buckets.label(df, "_by_value", value), "_by_id", id_col)
    id_digit = F.when(
        value_buckets.is_among(distinct[is_hot_key], value, "_by_value"),
        F.col("_by_id"),
    ).otherwise(0)

    # Encode group, value and id as the digits of a composite key, then bucket that key at the sampled boundaries.
    base = len(values) + 3
    upper_bounds = (groups * base + value_buckets.of(values)) * base + id_buckets.of(
        ids
    ) * is_hot_key[inverse]
    composite_key = (group_code * base + F.col("_by_value")) * base + id_digit
    return (
        RangeBuckets(upper_bounds)
        .label(df, "slab", composite_key)
        .drop("_by_value", "_by_id")
    )


def _sample_bucket_bounds(keys: DataFrame, source_fraction: float) -> np.ndarray:
    """Return bucket boundaries, one array per column, from evenly spaced rows of a sorted sample of ``keys``.

    ``keys`` holds ``source_fraction`` of the full table. Bucket count and bucket size both grow with the square root
    of the table's row count, up to ``MAX_SLABS`` buckets.
    """
    n_rows = keys.count()
    n_buckets = min(
        MAX_SLABS, max(MIN_SLABS, math.isqrt(int(n_rows / source_fraction)) // 2)
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_BUCKET * n_buckets / max(n_rows, 1))
    sample = np.array(
        [
            column.to_numpy()
            for column in keys.sample(fraction, seed=0).toArrow().columns
        ],
        dtype=float,
    )
    sort_indices = np.lexsort(sample[::-1])
    return sample[
        :, sort_indices[SAMPLED_ROWS_PER_BUCKET - 1 :: SAMPLED_ROWS_PER_BUCKET]
    ]
