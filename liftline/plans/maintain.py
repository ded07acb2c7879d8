"""Incremental updates to stored tables.

A merge reads and rewrites only the affected id ranges. It commits them atomically as a new version, so an interrupted
merge leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftline.operators import late_outcomes, score_updates
from liftline.runtime import materialize
from liftline.settings import Roles
from liftline.sources.ranged import RangePartitionedTable
from liftline.sources.store import Store

SCORES = "prospect_scores"
EXPERIMENT = "experiment"
QUARANTINE = "quarantined_reports"


def store_scores(scores: DataFrame, store: Store) -> None:
    """Create the score table that ``merge_score_updates`` maintains."""
    RangePartitionedTable(store, SCORES, score_updates.KEY).create(
        score_updates.to_change_log(scores)
    )


def merge_score_updates(updates: DataFrame, store: Store) -> DataFrame:
    """Merge inserts, updates and withdrawals into the stored scores, then read back and return the active scores."""
    scores = RangePartitionedTable(store, SCORES, score_updates.KEY)
    scores.rewrite(
        updates, lambda existing: score_updates.apply_updates(existing, updates)
    )
    return score_updates.get_active_scores(scores.read())


def _quarantine_reports(rejected: DataFrame, store: Store) -> None:
    """Add rejected reports to the quarantine table, deduplicating against earlier merges."""
    quarantine = RangePartitionedTable(store, QUARANTINE, "report_id")
    if store.has(QUARANTINE):
        quarantine.rewrite(
            rejected, lambda existing: existing.unionByName(rejected).distinct()
        )
    else:
        quarantine.create(rejected.orderBy("report_id"))


def merge_outcome_reports(
    reports: DataFrame, original: DataFrame, store: Store, roles: Roles = Roles()
) -> DataFrame:
    """Merge late outcome reports into the stored copy of the ``original`` experiment, then read back and return it.

    The first merge creates that copy. Also writes the per-unit effect of these reports to ``reported_units``, and adds
    rejected reports to ``quarantined_reports`` with the reason. Merging the same reports is idempotent.
    """
    experiment = RangePartitionedTable(store, EXPERIMENT, roles.unit_id)
    table_exists = store.has(EXPERIMENT)
    units = experiment.read(near=reports) if table_exists else original
    validated = materialize(late_outcomes.validate_reports(reports, units, roles))
    _quarantine_reports(late_outcomes.filter_rejected_reports(validated, roles), store)
    changes = store.write(
        "reported_units", late_outcomes.aggregate_reports_by_unit(validated, roles)
    ).where("changed")
    if table_exists:
        experiment.rewrite(
            changes,
            lambda existing: late_outcomes.apply_reports(existing, changes, roles),
        )
    else:
        experiment.create(late_outcomes.apply_reports(original, changes, roles))
    return experiment.read()
