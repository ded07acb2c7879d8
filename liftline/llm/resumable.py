"""Helpers for resumable corpus pipelines: step caching and an audit trail of removed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.plans.stages import is_finished, run_id, running
from liftline.sources.store import Store


def run_cached_step(
    store: Store, name: str, lineage: Any, compute: Callable[[], DataFrame]
) -> tuple[DataFrame, str]:
    """Compute table ``name`` unless cached for this ``lineage``. Return it and its run id, the next step's lineage."""
    if not is_finished(store, name, lineage):
        with running(store, name, lineage):
            store.write(name, compute())
    return store.read(name), run_id(store, name)


def removals(
    results: Sequence[tuple[str, DataFrame]], id_col: str = "doc_id"
) -> DataFrame:
    """Return the id of each row dropped between consecutive named results, with the ``stage`` that dropped it.

    Only the id column is read. Duplicate and null ids are listed once per dropped row.
    """
    removed_by_stage = (
        before.select(id_col)
        .exceptAll(after.select(id_col))
        .withColumn("stage", F.lit(name))
        for (_, before), (name, after) in pairwise(results)
    )
    return reduce(DataFrame.union, removed_by_stage)
