"""Streaming ingestion and monitoring of experiment units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftline.functions.arms import ArmCounts, arm_counts
from liftline.functions.values import is_binary, utc_date
from liftline.operators.validation import USABLE, unit_status
from liftline.runtime import empty_like
from liftline.settings import Roles
from liftline.sources.ranged import KeyedTable
from liftline.sources.store import Store
from liftline.streaming.sinks import build_stream_writer
from liftline.streaming.sources import units_schema

INGESTED = "ingested_units"
COUNTS = "ingest_counts"
DAYS = "daily_counts"


def start_ingest(
    units: DataFrame, store: Store, roles: Roles = Roles(), interval: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append incoming units to a table partitioned by status and cohort, and maintain running counts per partition.

    Usable and quarantined rows are partitions of the same table, so each micro-batch commits them together.
    """
    units_with_status = units.withColumn("status", unit_status(roles))
    counts = units_with_status.groupBy(roles.cohort, "status").agg(
        F.count("*").alias("n"),
        F.count_if(F.col(roles.treatment) == 1).alias("n_treated"),
        *(
            F.count_if(F.col(outcome) == 1).alias(f"n_{outcome}s")
            for outcome in roles.outcomes
        ),
    )

    def write_counts(batch_df: DataFrame, _: int) -> None:
        store.write(COUNTS, batch_df)

    if not store.has(COUNTS):
        store.write(COUNTS, empty_like(counts))
    units_writer = (
        build_stream_writer(units_with_status, store, INGESTED, interval)
        .format("parquet")
        .partitionBy("status", roles.cohort)
    )
    counts_writer = (
        build_stream_writer(counts, store, COUNTS, interval)
        .outputMode("complete")
        .foreachBatch(write_counts)
    )
    return units_writer.start(store.path(INGESTED)), counts_writer.start()


def _read_ingested(store: Store, roles: Roles) -> DataFrame:
    return store.spark.read.schema(f"{units_schema(roles)}, status string").parquet(
        store.path(INGESTED)
    )


def ingested_units(store: Store, roles: Roles = Roles()) -> DataFrame:
    """Return the usable units ingested so far."""
    return _read_ingested(store, roles).where(F.col("status") == USABLE).drop("status")


def quarantined_units(store: Store, roles: Roles = Roles()) -> DataFrame:
    """Return the units quarantined so far, with their ``status``."""
    return _read_ingested(store, roles).where(F.col("status") != USABLE)


def ingest_counts(store: Store) -> DataFrame:
    """Return the running counts per cohort and status, as of the latest micro-batch."""
    return store.read(COUNTS)


def _daily_counts_table(store: Store, roles: Roles) -> KeyedTable:
    return KeyedTable(store, DAYS, roles.campaign, ["assigned_day"])


def start_daily_counts(
    units: DataFrame, store: Store, roles: Roles = Roles(), interval: str | None = None
) -> StreamingQuery:
    """Aggregate arm and outcome counts by campaign and UTC assignment date, upserting changed rows each micro-batch."""
    counts = (
        units.where(is_binary(roles.treatment, roles.outcome))
        .dropna(subset=[roles.campaign, roles.assigned_at])
        .groupBy(roles.campaign, utc_date(roles.assigned_at).alias("assigned_day"))
        .agg(*arm_counts(roles.treatment, roles.outcome))
    )

    def upsert(updated_counts: DataFrame, _: int) -> None:
        _daily_counts_table(store, roles).upsert(updated_counts)

    if not store.has(DAYS):
        _daily_counts_table(store, roles).create(empty_like(counts))
    return (
        build_stream_writer(counts, store, DAYS, interval)
        .outputMode("update")
        .foreachBatch(upsert)
        .start()
    )


def daily_uplift(store: Store, roles: Roles = Roles()) -> DataFrame:
    """Return each campaign's daily counts with its daily and cumulative average treatment effect (ATE).

    Effects are computed at read time, so a late-arriving unit updates only its own day's row but is reflected in
    the cumulative ATE of every later day.
    """
    arms = ArmCounts.of(roles.outcome)
    cumulative_window = Window.partitionBy(roles.campaign).orderBy("assigned_day")
    daily_counts = _daily_counts_table(store, roles).read()
    return daily_counts.select(
        roles.campaign,
        "assigned_day",
        "n_treated",
        "n_control",
        arms.hits_treated.alias(f"{roles.outcome}s_treated"),
        arms.hits_control.alias(f"{roles.outcome}s_control"),
        arms.uplift.alias("daily_ate"),
        arms.summed_over(cumulative_window).uplift.alias("cumulative_ate"),
    )
