"""Test query side outputs and check operators against hand-computed examples."""

from __future__ import annotations

import numpy as np
import pytest

from liftline import Boosting, Settings
from liftline.operators.average_effects import detectable_effects
from liftline.operators.backtests import backtest_contact_rule
from liftline.queries import catalog
from liftline.runtime import literal_table
from liftline.sources.store import Store
from tests.helpers import usable
from tests.made_up import N_UNITS


@pytest.fixture
def outputs_of(spark, folder, store, monkeypatch):
    def run_query(name, *args):
        monkeypatch.setattr(Store, "scratch", lambda *_: store)
        catalog()[name](spark, folder, *args)
        return store

    return run_query


def test_logistic_fit_reports_convergence(outputs_of):
    assert outputs_of("propensity_logistic").read_json("fit_report") == {
        "converged": True
    }


def test_explore_experiment_writes_status_counts_and_positivity_roc(outputs_of, frames):
    store = outputs_of("explore_experiment", Settings(boosting=Boosting(rounds=2)))
    status_counts = dict(store.read("unit_statuses").collect())
    assert (status_counts["usable"], sum(status_counts.values())) == (
        len(usable(frames["trial_units"])),
        N_UNITS,
    )
    curve = store.read("positivity_roc").orderBy("fpr", "tpr").toPandas()
    auc = np.trapezoid([0, *curve["tpr"]], [0, *curve["fpr"]])
    assert auc == pytest.approx(store.read("positivity_auc").first()["auc"])


def test_minimum_detectable_effect_for_balanced_campaign(spark):
    """With 200 units per arm and a 50% visit rate, the standard error is 0.05 and the MDE is (1.96 + 0.84) * 0.05."""
    units = spark.range(400).selectExpr(
        "1 AS campaign_id", "id % 2 AS treatment", "int(id < 200) AS visit"
    )
    row = detectable_effects(units, target_effect=0.1).first()
    assert (row["detectable_effect"], row["n_needed"]) == (
        pytest.approx(0.14008, abs=1e-5),
        785,
    )


def test_contact_rule_backtest_matches_hand_computed_values(spark):
    """Units 1 and 2 are worth the contact cost, with AIPW effects 0.2 + (1 - 0.4) / 0.5 and 0.2 - (1 - 0.2) / 0.8."""
    estimates = [("m", 1, 0.5), ("m", 2, 0.3), ("m", 3, 0.1)]
    scores = literal_table(
        spark, estimates, "model string, unit_id long, tau_hat double"
    )
    schema = "unit_id long, treatment int, visit int, p_treated double, mu0 double, mu1 double"
    rows = [
        (1, 1, 1, 0.5, 0.2, 0.4),
        (2, 0, 1, 0.2, 0.2, 0.4),
        (3, 1, 0, 0.5, 0.2, 0.4),
    ]
    units = literal_table(spark, rows, schema)
    row = backtest_contact_rule(scores, units, cost_per_contact=1, values=[5]).first()
    actual = [
        row[name]
        for name in (
            "n",
            "n_contacted",
            "predicted_uplift",
            "estimated_uplift",
            "profit",
        )
    ]
    assert actual == pytest.approx([3, 2, 0.8, 1.4 - 0.8, 5 * 0.6 - 2])
