from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from liftline.runtime import run_in_parallel, materialize, get_checkpoint_dir
from liftline.sources import ranged


def _ids(df):
    return sorted(row["id"] for row in df.collect())


def test_write_overwrites_and_append_adds_rows(spark, store):
    store.write("table", spark.range(3))
    store.append("table", spark.range(5, 6))
    assert _ids(store.read("table")) == [0, 1, 2, 5]
    assert _ids(store.write("table", spark.range(7, 8))) == [7]


def test_failed_write_preserves_previous_version(spark, store):
    store.write("table", spark.range(3))
    with pytest.raises(PySparkException):
        store.write(
            "table", spark.range(100).where(F.assert_true(F.col("id") < 99).isNull())
        )
    assert _ids(store.read("table")) == [0, 1, 2]
    assert _ids(store.write("table", spark.range(1))) == [0]


def test_ignores_files_without_commit_marker(spark, store):
    with pytest.raises(KeyboardInterrupt), store.publishing("table") as output_dir:
        spark.range(3).write.parquet(output_dir)
        raise KeyboardInterrupt
    assert not store.has("table")
    with pytest.raises(FileNotFoundError):
        store.read("table")


def test_preserves_partition_column_type_and_order_even_when_empty(spark, store):
    df = spark.range(2).select(F.lit("007").alias("code"), "id")
    assert sorted(store.write("full", df, ["code"]).collect()) == [
        ("007", 0),
        ("007", 1),
    ]
    assert store.write("empty", df.limit(0), ["code"]).dtypes == df.dtypes


def test_json_round_trip_preserves_double_precision(store):
    store.write_json("weights", {"visit": 1 / 3, "conversion": None})
    assert store.read_json("weights") == {"visit": 1 / 3, "conversion": None}


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(ranged, "MAX_PIECES_PER_PART", 2)
    table = ranged.KeyedTable(store, "table", "id")
    table.create(spark.range(0).withColumn("batch", F.lit(0)))
    for batch_id in range(4):
        table.upsert(
            spark.range(batch_id, batch_id + 2).withColumn("batch", F.lit(batch_id))
        )
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3}
    assert len(store.pieces("table")) == 2


def test_rewrite_skips_unaffected_partitions(spark, store, small_ranges):
    table = ranged.RangePartitionedTable(store, "table", "id")
    table.create(spark.range(3 * small_ranges).withColumn("edits", F.lit(0)))
    original = set(store.pieces("table"))
    for _ in range(2):
        table.rewrite(
            spark.range(1), lambda df: df.withColumn("edits", F.col("edits") + 1)
        )
    assert dict(table.read().groupBy("edits").count().collect()) == {
        2: small_ranges,
        0: 2 * small_ranges,
    }
    assert len(original & set(store.pieces("table"))) == 2
    assert store.superseded("table") == [f"{store.path('table')}/version=00000002"]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    shared_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(shared_dir)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    materialized_df = materialize(spark.range(3, numPartitions=2))
    [new_checkpoint] = set(checkpoint_dir.iterdir()) - existing_checkpoints
    assert len(list(new_checkpoint.glob("part-*"))) == 2
    assert _ids(materialized_df) == [0, 1, 2]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_in_parallel_waits_for_all_jobs_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark,
            {
                "bad": lambda: 1 / 0,
                "good": lambda: finished.append(spark.range(3).count()),
            },
        )
    assert finished == [3]


def test_version_column_does_not_conflict_with_version_directories(spark, store):
    store.write("pages", spark.range(1).selectExpr("'draft' AS Version", "id"))
    store.append("pages", spark.range(1, 2).selectExpr("'final' AS Version", "id"))
    assert sorted(store.read("pages").collect()) == [("draft", 0), ("final", 1)]
