"""Queries that load and validate experiment data and merge late-arriving outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.operators import summaries, validation
from liftline.operators.joins import broadcast_if_small
from liftline.plans import maintain
from liftline.sources import csv_exports
from liftline.sources.store import Store
from liftline.sources.tables import Tables


def load_and_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the experiment, validate its schema, and report row counts and rates overall and per arm."""
    return summaries.arm_summary(Tables(spark, data_dir).units())


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed table, quarantining incomplete files and malformed rows."""
    return csv_exports.load_exports(
        Tables(spark, data_dir).read("export_lines"), Store.scratch(spark, "exports")
    )


def validate_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required columns and unexpected columns for each CSV export."""
    return csv_exports.validate_headers(Tables(spark, data_dir).read("export_lines"))


def validate_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the treatment and outcome columns contain only 0 and 1, and list any other values."""
    return validation.binary_report(Tables(spark, data_dir).units())


def finite_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and infinite feature values per cohort, and which of them block the skew transform."""
    return validation.finite_report(Tables(spark, data_dir).units())


def merge_late_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving outcomes and return each unit's flags, accepted report count and change indicator."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "late-outcomes")
    merged_df = maintain.merge_outcome_reports(
        tables.read("late_outcomes"), tables.units(), store
    )
    return (
        merged_df.join(
            broadcast_if_small(store.read("reported_units")), "unit_id", "left"
        )
        .select("unit_id", "treatment", "visit", "conversion", "n_reports", "changed")
        .fillna({"n_reports": 0, "changed": False})
    )
