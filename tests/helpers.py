"""Naive reference implementations of the library's computations, and helpers for comparing results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from liftline import Boosting, Forest, Roles, Settings
from liftline.queries import duckdb_sql

FEATURES = list(Roles().features)
FLAGS = list(Roles().flags)
# Small enough to train in seconds, large enough to detect the simulated treatment effect.
FAST_SETTINGS = Settings(
    boosting=Boosting(rounds=12, learning_rate=0.4, bins=32),
    forest=Forest(trees=8, depth=5, min_leaf_size=150, bins=32),
)


def run_duckdb_query(name: str, data_dir: str) -> pa.Table:
    """Run the named query's SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(duckdb_sql()[name]).to_arrow_table()


def _to_sorted_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: (pa.types.is_floating(field.type), field.name)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    # Pandas cannot distinguish null from NaN.
    null_masks = {
        f"{name} is null": table[name].is_null().to_numpy()
        for name in table.column_names
    }
    return table.to_pandas().assign(**null_masks)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-10
    )


def usable(units: pd.DataFrame, *cohorts: str) -> pd.DataFrame:
    valid_units = units[
        np.isfinite(units[FEATURES]).all(axis=1) & units[FLAGS].isin([0, 1]).all(axis=1)
    ]
    return valid_units[valid_units["cohort"].isin(cohorts)] if cohorts else valid_units


def uplift(units: pd.DataFrame, outcome: str = "visit") -> float:
    rates = units.groupby("treatment")[outcome].mean()
    return rates[1] - rates[0]


def top_quintile_uplift_gap(scored: pd.DataFrame, outcome: str = "visit") -> float:
    """Return the observed uplift in the top quintile by ``tau_hat`` minus the uplift in the remaining units."""
    ranked = scored.sort_values(["tau_hat", "unit_id"], ascending=False)
    quintile_size = len(scored) // 5
    return uplift(ranked[:quintile_size], outcome) - uplift(
        ranked[quintile_size:], outcome
    )


def reference_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC as the mean fraction of negatives scored below each positive, counting ties as half."""
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    n_below, n_at_or_below = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return (n_below + n_at_or_below).mean() / (2 * len(negatives))


def gain(treatment: np.ndarray, outcome: np.ndarray) -> float:
    treated = outcome[treatment == 1]
    control = outcome[treatment == 0]
    return (
        treated.sum() - control.mean() * treated.size
        if treated.size and control.size
        else 0.0
    )


def qini_points(
    treatment: np.ndarray, outcome: np.ndarray, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the population fractions and gains of the Qini curve. Units must already be sorted by rank."""
    cutoffs = np.arange(n_bins + 1) * (len(outcome) // n_bins)
    return cutoffs / len(outcome), np.array(
        [gain(treatment[:cutoff], outcome[:cutoff]) for cutoff in cutoffs]
    )


def qini_area(treatment: np.ndarray, outcome: np.ndarray, n_bins: int) -> float:
    fractions, gains = qini_points(treatment, outcome, n_bins)
    return (np.diff(fractions) * (gains[1:] + gains[:-1]) / 2).sum() - fractions[
        -1
    ] * gains[-1] / 2
