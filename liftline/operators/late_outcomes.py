"""Attribution of late-arriving outcome reports, received after the experiment table was written.

A report has a ``report_id``, the unit's id, the ``outcome`` as free text and ``occurred_at``. Reports with the same
id are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.functions.values import ascii_lower, floor_div, is_binary
from liftline.operators.joins import (
    broadcast_if_small,
    lookup_join,
    filter_by_fact_keys,
)
from liftline.runtime import materialize
from liftline.settings import Roles

MICROSECONDS_PER_SECOND = 1_000_000


def validate_reports(
    reports: DataFrame, units: DataFrame, roles: Roles = Roles()
) -> DataFrame:
    """Deduplicate the reports and add a rejection ``reason``, which is null for valid reports.

    A report is valid if it names a known outcome, belongs to a known unit and did not occur before that unit's
    assignment. Each row also has the normalized outcome, the unit's arm and assignment time, and ``is_new``, which is
    true if the unit's stored flag for this outcome is not yet set. The join tolerates reports skewed by unit.
    """
    outcome = F.col("outcome")
    deduplicated = materialize(
        reports.select("report_id", roles.unit_id, "outcome", "occurred_at").distinct()
    )
    known_units = units.select(
        roles.unit_id, roles.assigned_at, *roles.flags, F.lit(True).alias("is_known")
    )
    joined = lookup_join(
        deduplicated,
        materialize(filter_by_fact_keys(known_units, deduplicated, roles.unit_id)),
        roles.unit_id,
        "left",
    )
    reason = (
        F.when(outcome.isNull() | ~outcome.isin(*roles.outcomes), "unknown_outcome")
        .when(F.isnull("is_known"), "unknown_unit")
        .when(F.isnull("occurred_at") | F.isnull(roles.assigned_at), "missing_time")
        .when(F.col("occurred_at") < F.col(roles.assigned_at), "before_assignment")
    )
    normalized = ascii_lower(F.trim(outcome))
    canonical_outcome = F.coalesce(
        *(F.when(normalized == name.lower(), name) for name in roles.outcomes), outcome
    )
    stored_flag = F.coalesce(
        *(F.when(outcome == name, F.col(name)) for name in roles.outcomes)
    )
    return joined.withColumn("outcome", canonical_outcome).select(
        *deduplicated.columns,
        roles.treatment,
        roles.assigned_at,
        (~stored_flag.eqNullSafe(1)).alias("is_new"),
        reason.alias("reason"),
    )


def filter_valid_reports(validated: DataFrame) -> DataFrame:
    """Return the reports that passed validation."""
    return validated.where(F.col("reason").isNull()).drop("reason")


def filter_rejected_reports(validated: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return the reports that failed validation, with the rejection reason."""
    return validated.where(F.isnotnull("reason")).select(
        "report_id", roles.unit_id, "outcome", "occurred_at", "reason"
    )


def aggregate_reports_by_unit(
    validated: DataFrame, roles: Roles = Roles()
) -> DataFrame:
    """Aggregate valid reports per unit into ``n_reports``, ``reported_<outcome>`` and whether any flag ``changed``."""
    return (
        filter_valid_reports(validated)
        .groupBy(roles.unit_id)
        .agg(
            F.count("*").alias("n_reports"),
            F.bool_or("is_new").alias("changed"),
            *(
                F.bool_or(F.col("outcome") == name).alias(f"reported_{name}")
                for name in roles.outcomes
            ),
        )
    )


def apply_reports(
    units: DataFrame, reports_by_unit: DataFrame, roles: Roles = Roles()
) -> DataFrame:
    """Overwrite each reported outcome flag with 1, leaving all other values and columns unchanged."""
    flags = {
        name: F.when(F.col(f"reported_{name}"), 1).otherwise(F.col(name))
        for name in roles.outcomes
    }
    reported = reports_by_unit.select(
        roles.unit_id, *(f"reported_{name}" for name in roles.outcomes)
    )
    return (
        units.join(broadcast_if_small(reported), roles.unit_id, "left")
        .withColumns(flags)
        .select(*units.columns)
    )


def attribute_outcomes(valid_reports: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Compute the distinct report count, first occurrence and delay from assignment for each unit and outcome.

    Units without a valid arm are excluded.
    """
    delay_micros = F.unix_micros(F.min("occurred_at")) - F.unix_micros(
        F.min(roles.assigned_at)
    )
    return (
        valid_reports.where(is_binary(roles.treatment))
        .groupBy(roles.unit_id, "outcome", roles.treatment)
        .agg(
            F.count_distinct("report_id").alias("n_reports"),
            F.min("occurred_at").alias("first_at"),
            floor_div(delay_micros, MICROSECONDS_PER_SECOND).alias("delay_seconds"),
            F.bool_or("is_new").alias("is_new"),
        )
    )
