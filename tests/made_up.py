"""Generate a small experiment with a known treatment effect, using the standard table schemas.

All data is synthetic test data, including the intentionally invalid values and malformed CSV lines.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from liftline import Roles

ROLES = Roles()
N_UNITS, N_PROSPECTS = 12_000, 2_400
FIRST_ID = 5_000_000_000
UNKNOWN_ID = 9_000_000_000
START = datetime(2025, 3, 3, tzinfo=timezone.utc)
NOT_FINITE = (None, math.nan, math.inf, -math.inf)
# Treatment raises the visit probability by EFFECT where f9 exceeds RESPONSIVE_ABOVE and has no effect elsewhere.
RESPONSIVE_ABOVE, EFFECT = 20, 0.3


def _inject_invalid_values(
    rng: np.random.Generator,
    values: Iterable,
    replacements: Sequence,
    fraction: float = 0.01,
) -> list:
    values = values.tolist() if isinstance(values, np.ndarray) else list(values)
    for i, row_index in enumerate(np.flatnonzero(rng.random(len(values)) < fraction)):
        values[row_index] = replacements[i % len(replacements)]
    return values


def _with_hot_key(rng: np.random.Generator, keys: np.ndarray) -> np.ndarray:
    """Simulate data skew by assigning the first row's key to about a third of the rows."""
    return np.where(rng.random(len(keys)) < 1 / 3, keys[0], keys)


def _with_duplicates(rng: np.random.Generator, table: pa.Table) -> pa.Table:
    """Duplicate a random sample of rows, and repeat the first row until it makes up about a third of the table."""
    n = table.num_rows
    return table.take(
        rng.permutation(
            np.concatenate(
                [np.arange(n), rng.choice(n, n // 20), np.zeros(n // 2, int)]
            )
        )
    )


def _hours_to_timestamps(hours: np.ndarray) -> list[datetime]:
    return [START + timedelta(hours=float(hour)) for hour in hours]


def _make_features(rng: np.random.Generator, n: int) -> dict[str, np.ndarray]:
    features = {name: rng.normal(size=n).round(2) for name in ROLES.features}
    for i, name in enumerate(ROLES.skewed):
        tail = rng.exponential(3, n) * (rng.random(n) < 0.4)
        features[name] = (i + tail * (-1) ** i).round(2)
    features["f9"] = (8 + rng.exponential(25, n) * (rng.random(n) < 0.4)).round(2)
    features["f2"] = (0.6 * features["f2"] - features["f6"]).round(2)
    return features


def _baseline_probability(features: dict[str, np.ndarray]) -> np.ndarray:
    return 0.5 / (1 + np.exp(3.5 - 3 * features["f0"]))


def _true_effect(features: dict[str, np.ndarray]) -> np.ndarray:
    return EFFECT * (features["f9"] > RESPONSIVE_ABOVE)


def _experiment(rng: np.random.Generator) -> dict[str, pa.Table]:
    ids = FIRST_ID + 2 * np.arange(N_UNITS)
    features = _make_features(rng, N_UNITS)
    cohort = rng.choice(["train", "val", "test"], N_UNITS, p=[0.6, 0.1, 0.3])
    features["f1"][np.flatnonzero(cohort != "train")[:8]] = -50.0
    treatment = (rng.random(N_UNITS) < 0.7).astype(int)
    visit = (
        rng.random(N_UNITS)
        < _baseline_probability(features) + treatment * _true_effect(features)
    ).astype(int)
    flags = {
        "treatment": treatment,
        "visit": visit,
        "conversion": visit * (rng.random(N_UNITS) < 0.3),
    }
    units = {
        "unit_id": ids,
        "campaign_id": _inject_invalid_values(
            rng, _with_hot_key(rng, rng.geometric(0.4, N_UNITS)), [None, 99]
        ),
        "assigned_at": _inject_invalid_values(
            rng, _hours_to_timestamps(rng.integers(0, 120, N_UNITS)), [None]
        ),
        "cohort": cohort,
        **{
            name: _inject_invalid_values(rng, values, NOT_FINITE, 0.001)
            for name, values in features.items()
        },
        **{
            name: pa.array(
                _inject_invalid_values(rng, values, [None, 2, -1, 10], 0.004),
                pa.int32(),
            )
            for name, values in flags.items()
        },
    }

    held_out = cohort == "test"
    scored_ids = np.where(rng.random(N_UNITS) < 0.01, UNKNOWN_ID + ids, ids)[held_out]
    baseline = _baseline_probability(features)[held_out]
    effect = _true_effect(features)[held_out]
    n = held_out.sum()
    scores_by_model = {
        "sharp": effect + rng.normal(0, 0.05, n),
        "Sharp": (effect + rng.normal(0, 0.2, n)).round(1)[: n // 2],
        "constant": np.full(n // 3, 0.1),
        "pilote à part": rng.random(37),
    }
    scores_by_model = {
        name: _inject_invalid_values(rng, tau, NOT_FINITE)
        for name, tau in scores_by_model.items()
    }
    score_tables = [
        pa.table(
            {
                "unit_id": scored_ids[: len(tau)],
                "model": [name] * len(tau),
                "tau_hat": tau,
            }
        )
        for name, tau in scores_by_model.items()
    ]
    predictions = {
        "p_treated": _inject_invalid_values(
            rng, rng.normal(0.7, 0.02, n).round(3), [0.0, 1.0]
        ),
        "mu0": baseline.round(3),
        "mu1": (baseline + effect).round(3),
        "tau_control": effect + rng.normal(0, 0.05, n),
        "tau_treated": effect + rng.normal(0, 0.02, n),
    }
    predictions = {
        name: _inject_invalid_values(rng, values, NOT_FINITE)
        for name, values in predictions.items()
    }
    return {
        "trial_units": pa.table(units),
        "uplift_scores": _with_duplicates(rng, pa.concat_tables(score_tables)),
        "base_predictions": pa.table({"unit_id": scored_ids, **predictions}),
    }


def _make_late_outcomes(rng: np.random.Generator, n: int = 900) -> pa.Table:
    outcome_variants = [None, "", " Visit ", "CONVERSION", "click", "vİsit", "\tvisit"]
    reports = {
        "report_id": np.arange(n),
        "unit_id": _inject_invalid_values(
            rng,
            _with_hot_key(rng, FIRST_ID + 2 * rng.integers(0, 400, n)),
            [None, UNKNOWN_ID],
            0.05,
        ),
        "outcome": _inject_invalid_values(
            rng, rng.choice(["visit", "conversion"], n), outcome_variants, 0.2
        ),
        "occurred_at": _inject_invalid_values(
            rng,
            _hours_to_timestamps(rng.integers(0, 200, n) + rng.choice([0, 0.00041], n)),
            [None],
            0.03,
        ),
        "received_at": _hours_to_timestamps(rng.integers(200, 300, n)),
    }
    return _with_duplicates(rng, pa.table(reports))


def _make_score_versions(
    rng: np.random.Generator, ids: np.ndarray
) -> dict[str, Sequence]:
    n = len(ids)
    return {
        "prospect_id": ids,
        "scored_at": _hours_to_timestamps(rng.integers(0, 4, n)),
        "cate": _inject_invalid_values(
            rng,
            _with_hot_key(rng, rng.normal(0.03, 0.1, n).round(4)),
            [*NOT_FINITE, 0.0, -0.0],
            0.05,
        ),
        "p_response": _inject_invalid_values(
            rng, rng.random(n).round(2), NOT_FINITE, 0.05
        ),
        "lottery": rng.random(n),
    }


def _make_prospect_tables(
    rng: np.random.Generator, n: int = N_PROSPECTS
) -> dict[str, pa.Table]:
    ids = np.arange(n)
    features = _make_features(rng, n)
    features["f1"][:5] = -70.0
    prospects = {
        "prospect_id": ids,
        "campaign_id": _inject_invalid_values(
            rng, _with_hot_key(rng, rng.geometric(0.4, n)), [None, 99]
        ),
        "seen_at": _inject_invalid_values(
            rng, _hours_to_timestamps(rng.integers(120, 200, n)), [None]
        ),
        "outcome_value": _inject_invalid_values(
            rng, rng.choice([1.0, 2.5, 5.0], n), [*NOT_FINITE, 0.0, -1.0], 0.03
        ),
        **{
            name: _inject_invalid_values(rng, values, NOT_FINITE, 0.002)
            for name, values in features.items()
        },
    }
    changes = _make_score_versions(rng, _with_hot_key(rng, rng.integers(0, n + 200, n)))
    updates = {"update_id": np.arange(n), **changes, "withdrawn": rng.random(n) < 0.2}
    return {
        "prospects": _with_duplicates(rng, pa.table(prospects)),
        "prospect_scores": pa.table(_make_score_versions(rng, ids + 50)),
        "score_updates": _with_duplicates(rng, pa.table(updates)),
    }


def _make_export_lines() -> pa.Table:
    header = ",".join(ROLES.required)
    valid_fields = [*(f"{number}.5" for number in range(12)), "1", "0", "0"]

    def make_line(index: int, value: str) -> str:
        return ",".join([*valid_fields[:index], value, *valid_fields[index + 1 :]])

    numbers = [
        "",
        " 7 ",
        "-.5",
        "+3.",
        "1e3",
        "2E-2",
        "1e999",
        "NaN",
        "inf",
        "1.0d",
        "0x1F",
        "٣",
        "1e",
        ".",
        "\t1",
    ]
    edge_case_lines = [
        *(make_line(3, number) for number in numbers),
        *(make_line(13, flag) for flag in ["2", "", " 1 ", "1.0", "01"]),
    ]
    files = [
        [
            header,
            *edge_case_lines,
            "",
            "   ",
            header,
            ",".join(valid_fields[:9]),
            ",".join(valid_fields),
            ",".join(valid_fields),
            "x" * 5000,
        ],
        [
            " , ".join(["note", *reversed(ROLES.required), "f0", "note"]),
            ",".join(["a", *reversed(valid_fields), "b", "c"]),
        ],
        [
            header.replace("visit", "Visit").replace("f10,", ""),
            ",".join(valid_fields[1:]),
        ],
        [header],
    ]
    return pa.Table.from_pylist(
        [
            {"file_id": file_id, "line_no": line_no, "line": text}
            for file_id, lines in enumerate(files)
            for line_no, text in enumerate(lines, start=file_id + 1)
        ]
    )


def _make_config_tables(rng: np.random.Generator) -> dict[str, pa.Table]:
    campaigns = {
        "campaign_id": [1, 2, 3, 4, 5, 6, 7, 50],
        "campaign_name": [
            "Spring",
            "Spring",
            " Été ",
            None,
            "Small",
            "Free",
            "Owing",
            "Unused",
        ],
        "planned_treated_share": [0.7, 0.5, None, 1.0, 0.7, 0.7, 0.0, 0.7],
        "budget": [30.0, 1e6, 0.3, None, 0.05, 10.0, -5.0, 10.0],
        "cost_per_contact": [0.18, 0.18, 0.1, 0.18, 0.18, 0.0, 0.18, math.nan],
    }
    scenarios = {
        "scenario_id": range(9),
        "budget": [-1.0, 0.0, 0.1, 0.3, 50.0, 50.0, 200.0, 1e6, 10.0],
        "cost_per_contact": [0.18, 0.18, 0.18, 0.1, 0.18, 0.18, 0.18, 0.01, 0.0],
        "value_per_outcome": [1.0, 0.1, 1.0, 1.0, 5.0, 5.0, 0.0, 5.0, 1.0],
    }
    splits = [
        {
            "tree_no": tree,
            "node_no": node,
            "feature": rng.choice(["f0", "f1", "f6"]),
            "threshold": (node % 3 - 1) / 2,
        }
        for tree in range(5)
        for node in range(1, 16)
        if node == 1 or rng.random() < 0.7
    ]
    return {
        "campaigns": pa.table(campaigns),
        "budget_scenarios": pa.table(scenarios),
        "forest_splits": pa.Table.from_pylist(splits),
    }


def make_tables() -> dict[str, pa.Table]:
    rng = np.random.default_rng(7)
    ingestion_tables = {
        "late_outcomes": _make_late_outcomes(rng),
        "export_lines": _make_export_lines(),
    }
    return (
        _experiment(rng)
        | _make_prospect_tables(rng)
        | _make_config_tables(rng)
        | ingestion_tables
    )


def write_tables(tables: dict[str, pa.Table], output_dir: Path) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
