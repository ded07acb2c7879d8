"""Queries that run each streaming job until all available input has been processed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from liftline.models import XLearner
from liftline.plans import prepare, train
from liftline.settings import Policy, Settings
from liftline.sources.store import Store
from liftline.sources.tables import Tables
from liftline.streaming import outcomes, prospects, sources, units
from liftline.streaming.sinks import await_all_queries

LIST_POLICY = Policy(budget=1_000)


def stream_ingest_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and ingest the unit stream, and return running counts per cohort and status."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "ingest")
    units_stream = sources.read_stream(
        spark, tables.path("trial_units"), sources.units_schema()
    )
    await_all_queries(*units.start_ingest(units_stream, store))
    return units.ingest_counts(store)


def stream_daily_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's daily and cumulative visit uplift, updated for late-arriving units."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "daily-uplift")
    units_stream = sources.read_stream(
        spark, tables.path("trial_units"), sources.units_schema()
    )
    await_all_queries(units.start_daily_counts(units_stream, store))
    return units.daily_uplift(store)


def stream_late_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming outcome reports and attribute them to units, with the delay since assignment."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "attribution")
    reports_stream = sources.read_stream(
        spark, tables.path("late_outcomes"), sources.reports_schema()
    )
    await_all_queries(outcomes.start_attribution(reports_stream, tables.units(), store))
    return outcomes.attributions(store)


def stream_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the contact list for a budget of 1,000 as prospects are rescored or withdrawn."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "target-list")
    updates_stream = sources.read_stream(
        spark, tables.path("score_updates"), sources.SCORE_UPDATES_SCHEMA
    )
    await_all_queries(
        prospects.start_target_list(
            updates_stream, tables.read("prospect_scores"), LIST_POLICY, store
        )
    )
    return prospects.target_list(store)


def stream_score_prospects(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Score the prospect stream with a saved transform and X-learner, and decide whether each contact is profitable."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "decisions")
    settings = replace(settings, keep_cohorts=True)
    prepare.prepare(tables.units(), store, settings)
    train.train(store, settings, [XLearner])

    transform, models = train.scoring_kit(store)
    prospects_stream = sources.read_stream(
        spark, tables.path("prospects"), sources.prospects_schema()
    )
    await_all_queries(
        prospects.start_decisions(
            prospects_stream, transform, models[XLearner.name], settings.policy, store
        )
    )
    return prospects.decisions(store)
