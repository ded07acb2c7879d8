from __future__ import annotations

import numpy as np
import pyarrow as pa

from liftline import Forest, Roles, Settings
from liftline.models import honest_leaves
from liftline.models.forest_audit import grow_auditable_forest


def test_trees_with_separate_half_samples_share_large_table_scans(
    spark, coarse_rows, count_as_large
):
    count_as_large()
    forest = Forest(trees=48, depth=2, min_leaf_size=100)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "audit")
    try:
        _, nodes = grow_auditable_forest(
            coarse_rows, Settings(Roles(features=("a", "c"), skewed=()), forest=forest)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("audit")) < forest.trees
    nodes = nodes.toPandas()
    roots = nodes.query("node_no == 1")
    assert roots["feature"].count() == roots["effect"].nunique() == forest.trees
    assert np.min(nodes[["n_split", "n_estimate"]]) >= forest.min_leaf_size


def test_select_grouped_units_avoids_copy_when_all_units_are_selected():
    values = np.arange(6.0).reshape(2, 3)
    assert honest_leaves._select_grouped_units(values, pa.array([2, 0, 1]))[0] is values
    selected, groups = honest_leaves._select_grouped_units(
        values, pa.array([2, None, 1])
    )
    assert (selected.tolist(), groups.tolist()) == ([[0, 2], [3, 5]], [2, 1])
