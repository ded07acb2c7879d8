"""Test that fits on the same materialized DataFrame reuse cached intermediate results."""

from __future__ import annotations

import gc
import weakref
from dataclasses import replace
from unittest.mock import Mock

import pytest

from liftline import Boosting, Forest, Settings
from liftline.models.base import prepare_training_set
from liftline.models.causal_forest import materialize_residuals
from liftline.models.components import fit_forest_classifier
from liftline.runtime import get_or_compute, while_needed

MINIMAL_SETTINGS = Settings(
    boosting=Boosting(rounds=1, depth=1), forest=Forest(trees=2, depth=1)
)


@pytest.fixture(scope="module")
def rows(tables):
    return prepare_training_set(tables.usable_units("train"))


def test_forests_reuse_residuals_across_leaf_sizes(rows):
    residuals = materialize_residuals(rows, MINIMAL_SETTINGS)
    assert (
        materialize_residuals(
            rows,
            replace(
                MINIMAL_SETTINGS,
                forest=replace(MINIMAL_SETTINGS.forest, min_leaf_size=5),
            ),
        )
        is residuals
    )
    assert (
        materialize_residuals(
            rows,
            replace(MINIMAL_SETTINGS, forest=replace(MINIMAL_SETTINGS.forest, trees=3)),
        )
        is not residuals
    )


def test_failures_are_not_cached_and_results_are_freed_with_dataframe(spark):
    df = spark.range(1)
    with pytest.raises(OSError):
        get_or_compute(df, "model", Mock(side_effect=OSError))
    result_ref = weakref.ref(get_or_compute(df, "model", Settings))
    assert get_or_compute(df, "model", Settings) is result_ref()
    del df
    gc.collect()
    assert result_ref() is None


def test_large_fits_reuse_cached_row_count(rows, count_as_large):
    count_as_large()
    fold = rows.where("unit_id % 2 = 0")
    fold.count = Mock(wraps=fold.count)
    for label in ("treatment", "visit"):
        fit_forest_classifier(
            fold, MINIMAL_SETTINGS.roles.features, label, MINIMAL_SETTINGS
        )
    assert fold.count.call_count == 1


def test_result_is_shared_only_between_overlapping_contexts(spark):
    df = spark.range(1)
    with while_needed(df, "bins", object) as first, while_needed(
        df, "bins", object
    ) as second:
        assert first is second
    with while_needed(df, "bins", object) as recomputed:
        assert recomputed is not first
