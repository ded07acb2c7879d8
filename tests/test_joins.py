from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from liftline.operators import joins
from liftline.queries import catalog
from tests.helpers import assert_same_rows, run_duckdb_query

N_FACTS = 30_000


@pytest.fixture
def facts(spark):
    """Build a skewed fact table: one third key 0, one third null keys, and some keys missing from the lookup table."""
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 1000
    )
    return spark.range(N_FACTS).withColumn("key", join_key)


@pytest.fixture
def table(spark):
    return spark.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(facts, table, how, no_broadcasts):
    assert_same_rows(
        joins.lookup_join(facts, table, "key", how), facts.join(table, "key", how)
    )


def test_salted_lookup_distributes_hot_key_and_nulls(
    spark, facts, table, no_broadcasts, request
):
    coalesce_conf = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf, "false")
    request.addfinalizer(lambda: spark.conf.unset(coalesce_conf))
    sizes = (
        joins.lookup_join(facts, table, "key", "left")
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert sizes.max() < N_FACTS / 5


def test_broadcast_limit_accounts_for_string_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    assert joins.fits_broadcast(spark.range(100).withColumn("note", F.lit("short")))
    assert not joins.fits_broadcast(
        spark.range(100).withColumn("note", F.lit("long" * 100))
    )


def test_filter_by_fact_keys_keeps_matching_rows(spark, table):
    facts_df = spark.range(5).select((F.col("id") % 2).alias("key"))
    assert sorted(joins.filter_by_fact_keys(table, facts_df, "key").collect()) == [
        (0, 0),
        (1, 10),
    ]


def test_filter_by_fact_keys_works_above_broadcast_limit(spark, no_broadcasts):
    hashed_df = spark.range(200).select(F.xxhash64("id").alias("key"), "id")
    assert (
        joins.filter_by_fact_keys(hashed_df, hashed_df.where("id < 100"), "key").count()
        == 100
    )


def test_filter_by_fact_keys_pushes_down_key_range(spark, tables, capsys):
    joins.filter_by_fact_keys(
        tables.units(), spark.range(7, 10).toDF("unit_id"), "unit_id"
    ).explain("formatted")
    assert (
        "GreaterThanOrEqual(unit_id,7), LessThanOrEqual(unit_id,9)"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_csv_exports",
        "merge_late_outcomes",
        "stream_late_outcomes",
        "stream_target_list",
    ],
)
def test_query_matches_duckdb_with_broadcasts_disabled(
    spark, folder, name, no_broadcasts
):
    assert_same_rows(catalog()[name](spark, folder), run_duckdb_query(name, folder))
