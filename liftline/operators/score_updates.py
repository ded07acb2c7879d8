"""Apply a change log to the table of prospect scores.

A prospect's current version is the one with the latest ``scored_at``. Ties are broken by the highest ``update_id``,
with the originally stored row ranking below any update. Withdrawals are kept as tombstones, so that a late-arriving
older update cannot restore a prospect. Updates are therefore idempotent and independent of order and batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.operators.joins import fits_broadcast
from liftline.runtime import materialize

KEY = "prospect_id"
VERSION_ORDER = ("scored_at", "update_id")


def to_change_log(scores: DataFrame) -> DataFrame:
    """Convert stored scores to the change log schema."""
    return scores.withColumns(
        {"update_id": F.lit(None).cast("long"), "withdrawn": F.lit(False)}
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per prospect. Unlike a window, an aggregate reduces hot keys before the shuffle."""
    fields = F.struct(*(name for name in versions.columns if name != KEY))
    latest = versions.groupBy(KEY).agg(
        F.max_by(fields, F.struct(*VERSION_ORDER)).alias("winner")
    )
    return latest.select(KEY, "winner.*")


def apply_updates(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a table with one version per prospect.

    If the deduplicated updates are small enough to broadcast, the unaffected rows are not shuffled.
    """
    changes = materialize(get_latest_versions(updates.select(*table.columns)))
    if not fits_broadcast(changes):
        return get_latest_versions(table.unionByName(changes))
    updated_keys = F.broadcast(changes.select(KEY))
    candidate_versions = table.join(updated_keys, KEY, "left_semi").unionByName(changes)
    return table.join(updated_keys, KEY, "left_anti").unionByName(
        get_latest_versions(candidate_versions)
    )


def get_active_scores(table: DataFrame) -> DataFrame:
    """Return the scores of prospects that have not been withdrawn."""
    return table.where(~F.col("withdrawn")).drop("withdrawn")
