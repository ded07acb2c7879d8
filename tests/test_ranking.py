from __future__ import annotations

import math
import sys
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from liftline.operators.quartiles import quartile_uplift, with_quartiles
from liftline.operators.ranking import Ranking, with_tiles
from liftline.operators.slabs import MAX_SLABS, RangeBuckets
from liftline.runtime import literal_table

MAX_FLOAT = sys.float_info.max
EDGE_CASE_KEYS = [
    math.nan,
    math.inf,
    -math.inf,
    MAX_FLOAT,
    -MAX_FLOAT,
    0.0,
    -0.0,
    5e-324,
    0.3,
    0.1 + 0.2,
]


@pytest.fixture(scope="module")
def expected():
    """Build skewed data in rank order: one dominant group, many small groups, and many ties on edge-case keys."""
    rng, n = np.random.default_rng(1), 40_000
    pdf = pd.DataFrame(
        {
            "id": rng.permutation(n) + 2**60,
            "group": np.where(rng.random(n) < 0.9, 0, rng.integers(1, 500, n)),
            "key": np.where(
                rng.random(n) < 0.6,
                rng.choice(EDGE_CASE_KEYS, n),
                rng.normal(size=n).round(2),
            ),
            "amount": rng.integers(0, 4, n),
        }
    )
    pdf = pdf.iloc[np.lexsort([pdf["id"], pdf["key"], pdf["group"]])].reset_index(
        drop=True
    )
    groups = pdf.groupby("group")
    return pdf.assign(
        rank=groups.cumcount() + 1,
        n=groups["id"].transform("size"),
        running=groups["amount"].cumsum(),
    )


@pytest.fixture(scope="module")
def rows(spark, expected):
    columns = {
        name: expected[name].to_numpy() for name in ("id", "group", "key", "amount")
    }
    return spark.createDataFrame(pa.table(columns)).repartition(5, "id").cache()


@pytest.fixture(scope="module")
def ranking(rows):
    return Ranking(rows, "key", "id", by=["group"], sums=["amount"])


def _to_sorted_records(rows, *columns):
    pdf = rows if isinstance(rows, pd.DataFrame) else rows.toPandas()
    return sorted(pdf[list(columns)].itertuples(index=False, name=None))


def test_ranks_and_running_sums_are_exact(ranking, expected):
    actual = _to_sorted_records(ranking.all(), "id", "rank", "n", "running_amount")
    assert actual == _to_sorted_records(expected, "id", "rank", "n", "running")


def test_ranks_are_unchanged_without_broadcast_joins(rows, expected, no_broadcasts):
    assert _to_sorted_records(
        Ranking(rows, "key", "id", by=["group"]).all(), "id", "rank"
    ) == _to_sorted_records(expected, "id", "rank")


def test_top_applies_per_group_limit(ranking, expected):
    top = ranking.top(F.when(F.col("group") == 0, 20_000).otherwise(F.col("group") % 3))
    limit = np.where(expected["group"] == 0, 20_000, expected["group"] % 3)
    assert _to_sorted_records(top, "id") == _to_sorted_records(
        expected[expected["rank"] <= limit], "id"
    )


def test_at_returns_rows_at_requested_ranks(ranking, expected):
    actual = ranking.at(lambda n: [F.lit(1), n, n + 1])
    first = expected[expected["rank"] == 1]
    last = expected[expected["rank"] == expected["n"]]
    expected_rows = pd.concat([first.assign(position=0), last.assign(position=1)])
    assert _to_sorted_records(actual, "id", "position") == _to_sorted_records(
        expected_rows, "id", "position"
    )


def test_at_treats_weights_as_row_frequencies(ranking, expected):
    expanded = expected.loc[expected.index.repeat(expected["amount"])]
    medians = (
        expanded.groupby("group")["id"]
        .agg(lambda ids: ids.iloc[math.ceil(len(ids) / 2) - 1])
        .reset_index()
    )
    assert _to_sorted_records(
        ranking.at(lambda n: [F.ceil(n / 2)], weight="amount"), "id"
    ) == _to_sorted_records(medians, "id")


def test_tiles_aggregate_full_and_partial_buckets(ranking, expected):
    tiles = ranking.tiles(lambda rank, n: F.floor((rank - 1) * 7 / n))
    reference = expected.assign(
        tile=(expected["rank"] - 1) * 7 // expected["n"]
    ).groupby(["group", "tile"])["amount"]
    reference = reference.agg(size="size", amount="sum").reset_index()
    assert _to_sorted_records(tiles, *reference.columns) == _to_sorted_records(
        reference, *reference.columns
    )


def test_prefixes_can_be_empty_or_exceed_group_size(ranking, expected):
    amounts = expected.loc[expected["group"] == 0, "amount"]
    actual = ranking.prefixes([10**9, 0, 777]).where("group = 0")
    expected_rows = [
        (depth, len(amounts[:depth]), amounts[:depth].sum())
        for depth in (0, 777, 10**9)
    ]
    assert _to_sorted_records(actual, "depth", "size", "amount") == expected_rows


def test_mid_ranks_average_ties_across_buckets(ranking, expected):
    reference = expected.assign(
        mid_rank=expected.groupby(["group", "key"], dropna=False)["rank"].transform(
            "mean"
        )
    )
    assert _to_sorted_records(
        ranking.with_mid_ranks(), "id", "mid_rank"
    ) == _to_sorted_records(reference, "id", "mid_rank")


@pytest.mark.parametrize("hot_key", [0.5, math.nan, math.inf])
def test_hot_key_is_distributed_across_buckets(spark, hot_key):
    n = 90_000
    key = F.when(F.col("id") >= n * 2 // 3, hot_key).otherwise(F.sin("id"))
    buckets = Ranking(spark.range(n), key, "id").slabs.toPandas()
    assert buckets["size"].sum() == n
    assert buckets["size"].max() < n / 30


def test_rejects_non_numeric_ids(spark):
    with pytest.raises(TypeError, match="name"):
        Ranking(
            literal_table(spark, [(1.0, "10"), (1.0, "9")], "key double, name string"),
            "key",
            "name",
        )


def test_bucket_upper_bounds_are_inclusive_in_spark_and_numpy(spark):
    values = np.array([-math.inf, -0.0, 0.0, 0.5, 1.0, 1.5, math.inf, math.nan])
    buckets = RangeBuckets([1.0, 0.0, 1.0, math.nan])
    labelled = buckets.label(
        literal_table(spark, zip(values), "value double"), "bucket", "value"
    )
    assert (
        [row["bucket"] for row in labelled.collect()]
        == buckets.of(values).tolist()
        == [0, 0, 0, 1, 1, 2, 2, 3]
    )


def test_tiles_can_be_empty_and_skip_null_keys(spark):
    keys = {"tile": F.when(F.col("id") != 2, -F.col("id"))}
    tiled = with_tiles(
        spark.range(6), keys, "id", lambda _: [F.lit(0), F.lit(2), F.lit(99)]
    )
    assert dict(tiled.collect()) == {5: 2, 4: 2, 3: 3, 2: None, 1: 3, 0: 3}


@pytest.mark.parametrize("n", [2, 6, 10, 23])
def test_quartiles_match_pandas_qcut_on_ranks(spark, n):
    values = pd.Series(np.arange(n) % 3)
    quartiles = with_quartiles(spark.range(n), {"quartile": F.col("id") % 3}, "id")
    assert (
        dict(quartiles.collect())
        == (pd.qcut(values.rank(method="first"), 4, labels=False) + 1).to_dict()
    )


def test_planning_is_fast_at_max_bucket_count(spark):
    bounds = np.arange(MAX_SLABS, dtype=float)
    df = spark.range(3).select((F.col("id") * 1000.5).alias("value"))
    start_time = time.perf_counter()
    buckets = RangeBuckets(bounds)
    labelled = buckets.label(df, "bucket", "value").select(
        "bucket", buckets.is_among(bounds, df["value"], "bucket")
    )
    assert time.perf_counter() - start_time < 5
    assert labelled.collect() == [(0, True), (1001, False), (2001, True)]


def test_quartile_uplift_scans_input_three_times(spark, tables):
    units = tables.usable_units()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    quartile_uplift(units.mapInArrow(count_rows, units.schema)).collect()
    assert rows_read.value == 3 * units.count()
