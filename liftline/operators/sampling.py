"""Random samples, splits and folds of exact sizes.

Units are ordered by a hash of their id, and the boundary hash of each subset is looked up. Assigning rows is then
a comparison with a few literals: the table itself is never shuffled, and the result does not depend on row order
or partitioning. Ids must be unique; distinct integers never produce a hash collision.
"""

from __future__ import annotations

import itertools
import math
import operator
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftline.functions.draws import random_bits
from liftline.functions.values import is_binary
from liftline.operators.ranking import Ranking
from liftline.operators.slabs import MAX_SLABS
from liftline.runtime import parallelism
from liftline.settings import TEST, TRAIN, VAL, Settings

BUCKETS_PER_TASK_SLOT = 32
MAX_HASH = 2**63 - 1

# One count per stratum.
Counts = list[int]
QuotaFn = Callable[[Counts], list[Counts]]


def _rank_by_hash(units: DataFrame, hash_col: Column, stratum: Column) -> Ranking:
    """Rank units by hash per stratum. Hashes are uniform, so their leading bits give even buckets without sampling."""
    n_buckets = min(MAX_SLABS, BUCKETS_PER_TASK_SLOT * parallelism(units.sparkSession))
    bucket = F.shiftright("draw", 64 - (n_buckets - 1).bit_length())
    return Ranking(
        units.select(stratum.alias("stratum"), hash_col.alias("draw")),
        "draw",
        by=["stratum"],
        slab=bucket,
    )


def _assign_by_quota(
    units: DataFrame, hash_col: Column, strata: Sequence[str], quota_fn: QuotaFn
) -> Column:
    """Return an expression for the 0-based index of the subset that each unit is assigned to.

    ``strata`` are binary columns, and each combination of their values is a stratum. ``quota_fn`` maps the stratum
    sizes to per-stratum counts for every subset except the last, which gets the remaining units.
    """
    stratum = F.lit(0)
    for name in strata:
        stratum = 2 * stratum + F.when(is_binary(name), F.col(name).cast("int"))
    ranking = _rank_by_hash(units, hash_col, stratum)
    stratum_counts = dict(
        ranking.slabs.where(F.col("offset") == 0).select("stratum", "n").collect()
    )
    if None in stratum_counts:
        raise ValueError(
            f"Cannot stratify: {stratum_counts[None]} units have neither 0 nor 1 in {' or '.join(strata)}"
        )
    sizes = [stratum_counts.get(key, 0) for key in range(2 ** len(strata))]
    boundary_ranks = list(
        itertools.accumulate(
            quota_fn(sizes), lambda acc, counts: list(map(operator.add, acc, counts))
        )
    )

    boundary_hashes = {}
    if any(
        0 < rank < size
        for ranks in boundary_ranks
        for rank, size in zip(ranks, sizes, strict=True)
    ):
        cutoffs = ranking.at(
            lambda _: [F.lit(ranks)[F.col("stratum")] for ranks in boundary_ranks]
        )
        boundary_hashes = {
            (key, rank): value
            for key, rank, value in cutoffs.select("stratum", "rank", "draw").collect()
        }

    subset_index = F.lit(0)
    for ranks in boundary_ranks:
        bounds = [
            boundary_hashes.get((key, rank), MAX_HASH) if rank else None
            for key, rank in enumerate(ranks)
        ]
        subset_index += F.when(
            hash_col <= F.lit(bounds).cast("array<long>")[stratum], 0
        ).otherwise(1)
    return subset_index


def apportion(total: int, sizes: Counts) -> Counts:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method, breaking ties by position."""
    population = max(sum(sizes), 1)
    allocations = [size * total // population for size in sizes]
    by_remainder = sorted(
        range(len(sizes)), key=lambda key: -(sizes[key] * total % population)
    )
    for key in by_remainder[: total - sum(allocations)]:
        allocations[key] += 1
    return allocations


def in_sample(units: DataFrame, size: int, unit_id: str, seed: int) -> Column:
    """Return a predicate that matches exactly ``size`` of ``units``, or all of them if there are fewer."""
    if size < 0:
        raise ValueError(f"A sample size cannot be negative: {size}")
    return (
        _assign_by_quota(
            units, random_bits(unit_id, seed, "sample"), (), lambda _: [[size]]
        )
        == 0
    )


def subsample(units: DataFrame, size: int, unit_id: str, seed: int) -> DataFrame:
    """Sample exactly ``size`` units without replacement, or return all units if there are fewer."""
    return units.where(in_sample(units, size, unit_id, seed))


def _assign_split(
    units: DataFrame, settings: Settings, val_share: float, strata: Sequence[str]
) -> DataFrame:
    # Use exact fractions so that floating-point error cannot round 15 * 0.2 up to 4.
    test_frac = Fraction(str(settings.test_share))
    val_frac = Fraction(str(val_share))
    if min(test_frac, val_frac) < 0 or test_frac + val_frac >= 1:
        raise ValueError(
            "The test and validation shares must be at least 0 and leave something to train on"
        )

    def compute_quotas(sizes: Counts) -> list[Counts]:
        n_test = apportion(math.ceil(test_frac * sum(sizes)), sizes)
        remaining = list(map(operator.sub, sizes, n_test))
        return [
            n_test,
            apportion(
                math.ceil(val_frac / (1 - test_frac) * sum(remaining)), remaining
            ),
        ]

    split_index = _assign_by_quota(
        units,
        random_bits(settings.roles.unit_id, settings.seed, "split"),
        strata,
        compute_quotas,
    )
    return units.withColumn("split", F.lit([TEST, VAL, TRAIN])[split_index])


def stratified_split(units: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Add ``split`` (train, val or test), preserving the joint distribution of treatment and outcome in each.

    The test and validation sizes are their configured fractions of all units, rounded up.
    """
    return _assign_split(
        units,
        settings,
        settings.val_share,
        (settings.roles.treatment, settings.roles.outcome),
    )


def random_split(units: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Add ``split`` (train or test), with every unit equally likely to be held out."""
    return _assign_split(units, settings, 0, ())


def with_folds(
    units: DataFrame, n_folds: int, strata: Sequence[str], unit_id: str, seed: int
) -> DataFrame:
    """Add ``fold``, from 0 to ``n_folds`` - 1. Within a stratum the folds differ in size by at most one."""

    def compute_quotas(sizes: Counts) -> list[Counts]:
        return [
            [(size + fold) // n_folds for size in sizes] for fold in range(n_folds - 1)
        ]

    hash_col = random_bits(unit_id, seed, f"{n_folds} folds by {','.join(strata)}")
    return units.withColumn(
        "fold", _assign_by_quota(units, hash_col, strata, compute_quotas)
    )
