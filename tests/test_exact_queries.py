"""Every query with a SQL equivalent returns the same rows and types as DuckDB."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest

from liftline.queries import duckdb_sql
from tests.helpers import assert_same_rows, run_duckdb_query
from tests.made_up import write_tables


def _with_one_arm(tables):
    """Keep three treated units and one prospect score, too few for curves, bins or dispersion statistics."""
    units = tables["trial_units"].filter(
        (pc.field("treatment") == 1) & (pc.field("cohort") == "test")
    )
    return tables | {
        "trial_units": units.slice(0, 3),
        "prospect_scores": tables["prospect_scores"].slice(0, 1),
    }


def _with_empty_tables(tables):
    config_tables = ("campaigns", "budget_scenarios", "forest_splits")
    return {
        name: table if name in config_tables else table.slice(0, 0)
        for name, table in tables.items()
    }


@pytest.fixture(scope="module", params=["sample", "made up", "one arm", "empty"])
def data_dir(request, arrow_tables, tmp_path_factory):
    if request.param == "sample":
        return str(request.getfixturevalue("sample_data") / "sf0.001")
    transform = {
        "made up": dict,
        "one arm": _with_one_arm,
        "empty": _with_empty_tables,
    }[request.param]
    return write_tables(transform(arrow_tables), tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def results(request, data_dir, start_query):
    selected = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    return {name: start_query(name, data_dir) for name in dict.fromkeys(selected)}


@pytest.mark.parametrize("name", duckdb_sql())
def test_query_matches_duckdb(name, data_dir, results):
    assert_same_rows(results[name].result(), run_duckdb_query(name, data_dir))
