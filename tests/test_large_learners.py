from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from liftline.models import CausalForest, components
from tests.helpers import FAST_SETTINGS, assert_same_rows
from tests.made_up import EFFECT, RESPONSIVE_ABOVE


@pytest.mark.parametrize("learner", [CausalForest])
def test_large_fit_recovers_effect_regardless_of_row_order(
    tables, count_as_large, monkeypatch, learner
):
    count_as_large()
    train_df = tables.usable_units("train")
    val_df = tables.usable_units("val")
    monkeypatch.setattr(components, "FEWEST_ROWS_PER_TASK", train_df.count() // 3 + 1)
    scored_df, rescored_df = (
        learner(FAST_SETTINGS).fit(df).transform(val_df)
        for df in (train_df, train_df.repartition(5, "f0"))
    )
    means = dict(
        scored_df.groupBy(F.col("f9") > RESPONSIVE_ABOVE).avg("tau_hat").collect()
    )
    assert (means[True], means[False]) == pytest.approx((EFFECT, 0), abs=0.05)
    assert_same_rows(scored_df["unit_id", "tau_hat"], rescored_df["unit_id", "tau_hat"])
