"""Helpers for configuring stream writers and managing streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from liftline.sources.store import Store

POLL_SECONDS = 1


def build_stream_writer(
    stream_df: DataFrame, store: Store, name: str, interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers every ``interval``, or processes available data and stops if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", store.path(f"checkpoints/{name}")
    ).trigger(**trigger)


def await_all_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
