from __future__ import annotations

import json

import pytest

from liftline import cli
from tests.helpers import assert_same_rows, run_duckdb_query
from tests.made_up import N_PROSPECTS

ROLES = {
    "unit_id": "person",
    "features": ["f0", "f9"],
    "skewed": ["f9"],
    "treatment": "mailed",
    "outcome": "came",
}
SETTINGS = {
    "roles": ROLES,
    "subsample_size": 5000,
    "boosting": {"rounds": 2},
    "forest": {"trees": 2, "depth": 2},
    "policy": {"budget": 10, "cost_per_contact": 1},
}


@pytest.fixture
def run(store):
    return lambda *args: cli.main([*map(str, args), "--output", store.root])


def test_study_steps_run_with_custom_column_names(run, tables, store, tmp_path, capsys):
    experiment = tmp_path / "experiment"
    prospects = tables.path("prospects")
    settings = tmp_path / "settings.json"
    renamed_df = tables.units().withColumnsRenamed(
        {"unit_id": "person", "treatment": "mailed", "visit": "came"}
    )
    renamed_df.write.parquet(str(experiment))
    settings.write_text(json.dumps(SETTINGS))
    steps = [
        ["explore", experiment],
        ["prepare", experiment],
        ["train"],
        ["evaluate"],
        ["score", prospects],
        ["study", experiment, prospects],
        ["stream-decisions", prospects, "causal_forest"],
    ]
    for step in steps:
        run(*step, "--settings", settings)

    assert "peak_came_quartile" in capsys.readouterr().out
    assert store.read("leaderboard").count() == 4
    assert store.latest("models/x_learner").endswith("=00000001")
    assert store.read("contact_list").where("targeted").count() == 10
    assert (
        store.spark.read.parquet(store.path("contact_decisions")).count() == N_PROSPECTS
    )


@pytest.mark.parametrize(
    ("command", "inputs", "output"),
    [
        ("summarize", ["trial_units"], "arm_summary"),
        ("evaluate-scores", ["uplift_scores", "trial_units"], "leaderboard"),
        ("compare-strategies", ["prospect_scores"], "strategy_comparison"),
        ("merge-outcomes", ["late_outcomes", "trial_units"], "experiment"),
        ("merge-scores", ["score_updates", "prospect_scores"], "prospect_scores"),
        ("stream-units", ["trial_units"], "daily_counts"),
        ("stream-outcomes", ["late_outcomes", "trial_units"], "attributions"),
        ("stream-list", ["score_updates", "prospect_scores"], "target_list"),
    ],
)
def test_commands_publish_output_tables(run, tables, store, command, inputs, output):
    run(command, *map(tables.path, inputs))
    assert not store.read(output).isEmpty()


def test_csv_and_parquet_inputs_produce_same_splits(run, tables, store, tmp_path):
    tables.units().write.csv(str(tmp_path / "units"), header=True)
    run("prepare", tmp_path / "units", "--format", "csv")
    csv_splits_df = store.read("splits")
    run("prepare", tables.path("trial_units"))
    assert_same_rows(csv_splits_df, store.read("splits"))


def test_prepare_reruns_only_when_new_files_are_loaded(run, tables, store, tmp_path):
    landing_dir = tmp_path / "inbox"
    units_df = tables.usable_units().drop("unit_id").limit(100)

    def load_and_prepare():
        run("load-csv", landing_dir)
        run("prepare", store.root, "--format", "exports")
        return store.latest("splits"), store.read("splits").count()

    units_df.write.csv(str(landing_dir), header=True)
    first_run = load_and_prepare()
    assert load_and_prepare() == first_run
    units_df.write.csv(str(landing_dir), header=True, mode="append")
    assert (first_run[1], load_and_prepare()[1]) == (100, 200)


def test_catalog_query_result_is_stored_under_query_name(run, folder, store):
    run("query", "ate", folder)
    assert_same_rows(store.read("ate"), run_duckdb_query("ate", folder))
    with pytest.raises(SystemExit, match="Choose from: adjusted_ate"):
        run("query", "eat", folder)
