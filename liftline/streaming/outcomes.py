"""Streaming attribution of outcome reports to experiment units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from liftline.operators import late_outcomes
from liftline.operators.joins import filter_by_fact_keys
from liftline.runtime import empty_like, materialize
from liftline.settings import Roles
from liftline.sources.ranged import KeyedTable
from liftline.sources.store import Store
from liftline.streaming.sinks import build_stream_writer

LEDGER = "counted_reports"
ATTRIBUTIONS = "attributions"


def _attributions_table(store: Store, roles: Roles) -> KeyedTable:
    return KeyedTable(store, ATTRIBUTIONS, roles.unit_id, ["outcome"])


def start_attribution(
    reports_df: DataFrame,
    units_df: DataFrame,
    store: Store,
    roles: Roles = Roles(),
    interval: str | None = None,
) -> StreamingQuery:
    """Join each micro-batch of reports to the static ``units_df`` and upsert attributions for the affected units.

    Duplicate reports can arrive arbitrarily late, so valid reports are tracked in a table instead of streaming state.
    Using ``foreachBatch`` also lets small batches be broadcast, whereas a stream-static join could shuffle the whole
    experiment on every trigger. Each batch reads only the ID ranges covering its own units.
    """
    ledger = KeyedTable(store, LEDGER, roles.unit_id, ["report_id"])
    output_table = _attributions_table(store, roles)

    def get_valid_reports(df: DataFrame) -> DataFrame:
        return materialize(
            late_outcomes.filter_valid_reports(
                late_outcomes.validate_reports(df, units_df, roles)
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        valid_df = get_valid_reports(batch_df)
        ledger.upsert(valid_df)
        history_df = filter_by_fact_keys(
            ledger.read(near=valid_df), valid_df, roles.unit_id
        )
        output_table.upsert(late_outcomes.attribute_outcomes(history_df, roles))

    if not store.has(ATTRIBUTIONS):
        ledger.create(get_valid_reports(empty_like(reports_df)))
        output_table.create(late_outcomes.attribute_outcomes(ledger.read(), roles))
    return (
        build_stream_writer(reports_df, store, ATTRIBUTIONS, interval)
        .foreachBatch(process_batch)
        .start()
    )


def attributions(store: Store, roles: Roles = Roles()) -> DataFrame:
    """Return the current attributions, one row per unit and outcome."""
    return _attributions_table(store, roles).read()
