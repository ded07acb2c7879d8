from __future__ import annotations

import pytest

from liftline.models.components import materialize_training_rows


@pytest.mark.parametrize(
    ("n_units", "n_tasks"),
    [(0, 2), (200_000, 4), (2_000_000, 12), (20_000_000, 12), (120_000_000, 60)],
)
def test_partition_size_grows_before_partition_count(spark, n_units, n_tasks):
    training_df = materialize_training_rows(spark.range(500), [], "id", n_units)
    assert (training_df.rdd.getNumPartitions(), training_df.count()) == (n_tasks, 500)
