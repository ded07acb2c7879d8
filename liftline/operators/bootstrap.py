"""Bootstrap confidence intervals for Qini areas.

Resampling preserves the relative order of units, and the curve depends only on each unit's rank, arm and outcome.
Each model's ranking is therefore aggregated once into a fixed number of consecutive blocks with four counts each,
and sampling n units with replacement becomes one multinomial draw over those counts. This makes the cost of
resampling independent of the table size.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftline.functions.arms import ArmCounts
from liftline.functions.values import ceil_div, floor_div
from liftline.operators.scores import rank_by_score
from liftline.settings import Roles, Settings

BLOCKS_PER_BIN = 5
# The four (arm, outcome) combinations, in the order of the last axis of every count array.
CONTINGENCY_COLUMNS = [
    "treated_hits",
    "treated_misses",
    "control_hits",
    "control_misses",
]


def _qini_area_from_counts(block_counts: np.ndarray, n_bins: int) -> float:
    """Compute the Qini area from per-block contingency counts, interpolating linearly within blocks."""
    cumulative = np.vstack(
        [np.zeros(len(CONTINGENCY_COLUMNS)), np.cumsum(block_counts, axis=0)]
    )
    depth = cumulative.sum(axis=1)
    bin_edges = np.arange(n_bins + 1) * (depth[-1] // n_bins)
    hits, misses, control_hits, control_misses = (
        np.interp(bin_edges, depth, counts) for counts in cumulative.T
    )
    treated = hits + misses
    control = control_hits + control_misses
    gain = np.zeros(n_bins + 1)
    has_control = control > 0
    gain[has_control] = (
        hits[has_control]
        - control_hits[has_control] * treated[has_control] / control[has_control]
    )
    return float(bin_edges[1] / depth[-1] * (gain.sum() - gain[-1] * (n_bins + 1) / 2))


def _blocks(scored_units: DataFrame, roles: Roles, n_bins: int) -> DataFrame:
    """Aggregate each model's ranking into consecutive blocks (``tile``) with their ``CONTINGENCY_COLUMNS`` counts.

    Blocks subdivide the bins, so the points of the observed curve fall on block boundaries and its area is exact.
    """

    def assign_block(rank: Column, n: Column) -> Column:
        return ceil_div(
            rank * BLOCKS_PER_BIN, F.greatest(floor_div(n, n_bins), F.lit(1))
        )

    arms = ArmCounts.of(roles.outcome)
    treated = arms.hits_treated, arms.n_treated - arms.hits_treated
    control = arms.hits_control, arms.n_control - arms.hits_control
    return (
        rank_by_score(scored_units, roles)
        .tiles(assign_block)
        .withColumns(dict(zip(CONTINGENCY_COLUMNS, (*treated, *control), strict=True)))
    )


def bootstrap_qini_intervals(
    scored_units: DataFrame,
    settings: Settings = Settings(),
    n_resamples: int = 1000,
    confidence: float = 0.95,
    min_units: int = 1000,
) -> DataFrame:
    """Compute each model's exact Qini area with its bootstrap standard error and percentile interval.

    Models with fewer than ``min_units`` units are excluded.
    """
    n_bins = settings.qini_bins
    seed = settings.seed
    tail_probability = (1 - confidence) / 2

    def bootstrap_model(key: tuple[str], blocks: pd.DataFrame) -> pd.DataFrame:
        model = key[0]
        observed = blocks.sort_values("tile")[CONTINGENCY_COLUMNS].to_numpy()
        n, nonzero = observed.sum(), observed > 0
        rng = np.random.default_rng([seed, zlib.crc32(model.encode())])
        resamples = np.zeros((n_resamples, *observed.shape))
        resamples[:, nonzero] = rng.multinomial(
            n, observed[nonzero] / n, size=n_resamples
        )
        areas = [_qini_area_from_counts(counts, n_bins) for counts in resamples]
        bounds = np.quantile(areas, [tail_probability, 1 - tail_probability])
        return pd.DataFrame(
            [
                (
                    model,
                    n,
                    _qini_area_from_counts(observed, n_bins),
                    np.std(areas, ddof=1),
                    *bounds,
                )
            ]
        )

    return (
        _blocks(scored_units, settings.roles, n_bins)
        .where(F.col("n") >= min_units)
        .select("model", "tile", *CONTINGENCY_COLUMNS)
        .groupBy("model")
        .applyInPandas(
            bootstrap_model,
            "model string, n long, auuc double, std_error double, ci_low double, ci_high double",
        )
    )
