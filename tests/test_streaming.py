"""Test that streaming results match batch results regardless of arrival order or job restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from liftline import Policy
from liftline.sources import ranged
from liftline.streaming import outcomes, prospects, sources, units
from liftline.streaming.sinks import await_all_queries, build_stream_writer
from tests.helpers import assert_same_rows, run_duckdb_query
from tests.made_up import N_UNITS


@pytest.fixture
def deliver(spark, arrow_tables, store, tmp_path, small_ranges):
    """Stream a table in random row order as three files, simulating a crash and restart after the second."""

    def run(table_name, schema, start_queries):
        table = arrow_tables[table_name]
        input_dir = tmp_path / "inbox"
        batch_indices = np.array_split(
            np.random.default_rng(2).permutation(table.num_rows), 3
        )
        input_dir.mkdir()

        def ingest_batches(*batch_ids):
            for batch_id in batch_ids:
                pq.write_table(
                    table.take(batch_indices[batch_id]),
                    input_dir / f"{batch_id}.parquet",
                )
            await_all_queries(
                *start_queries(
                    sources.read_stream(
                        spark, str(input_dir), schema, files_per_batch=1
                    )
                )
            )

        ingest_batches(0, 1)
        # Delete the second batch's commit log entry to simulate a crash just after its output was written.
        for commits_dir in Path(store.root).glob("checkpoints/*/commits"):
            (commits_dir / "1").unlink()
            (commits_dir / ".1.crc").unlink()
        ingest_batches(2)

    return run


def test_ingest(deliver, tables, folder, store):
    deliver(
        "trial_units",
        sources.units_schema(),
        lambda stream: units.start_ingest(stream, store),
    )
    assert_same_rows(
        units.ingest_counts(store), run_duckdb_query("stream_ingest_units", folder)
    )
    assert_same_rows(
        units.ingested_units(store).select(tables.units().columns),
        tables.usable_units(),
    )
    assert (
        units.quarantined_units(store).count()
        == N_UNITS - tables.usable_units().count()
    )


def test_daily_uplift_uses_utc_days_in_any_time_zone(
    spark, deliver, folder, store, request
):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    request.addfinalizer(lambda: spark.conf.set("spark.sql.session.timeZone", "UTC"))
    deliver(
        "trial_units",
        sources.units_schema(),
        lambda stream: [units.start_daily_counts(stream, store)],
    )
    assert_same_rows(
        units.daily_uplift(store), run_duckdb_query("stream_daily_uplift", folder)
    )


def test_attribution(deliver, tables, folder, store):
    def start_queries(stream):
        return [outcomes.start_attribution(stream, tables.units(), store)]

    deliver("late_outcomes", sources.reports_schema(), start_queries)
    assert_same_rows(
        outcomes.attributions(store), run_duckdb_query("stream_late_outcomes", folder)
    )


@pytest.mark.parametrize("length", [20, 700])
def test_target_list_replaces_removed_prospects(deliver, tables, folder, store, length):
    def start_queries(stream):
        return [
            prospects.start_target_list(
                stream, tables.read("prospect_scores"), Policy(length, 1), store
            )
        ]

    deliver("score_updates", sources.SCORE_UPDATES_SCHEMA, start_queries)
    expected = (
        run_duckdb_query("stream_target_list", folder)
        .sort_by("list_rank")
        .slice(0, length)
    )
    assert_same_rows(prospects.target_list(store), expected)


def test_target_list_is_recomputed_only_when_candidate_buffer_is_exhausted(
    spark, store, tmp_path, monkeypatch
):
    def build_scores(id_range, hour, cate):
        columns = (
            f"timestamp_seconds({3600 * hour}) AS scored_at",
            f"double({cate}) AS cate",
        )
        return spark.range(*id_range).selectExpr(
            "id AS prospect_id", *columns, "0d AS p_response", "0d AS lottery"
        )

    def update_and_get_target_ids(updates_df, withdrawn=False):
        updates_df.selectExpr(
            "*", "1L AS update_id", f"{withdrawn} AS withdrawn"
        ).write.parquet(input_dir, mode="append")
        stream = sources.read_stream(spark, input_dir, sources.SCORE_UPDATES_SCHEMA)
        await_all_queries(
            prospects.start_target_list(
                stream, build_scores([100], 5, "-id"), Policy(3, 1), store
            )
        )
        return [
            row["prospect_id"]
            for row in prospects.target_list(store).orderBy("list_rank").collect()
        ]

    input_dir = str(tmp_path / "inbox")
    recompute_spy = Mock(wraps=prospects.apply_updates)
    monkeypatch.setattr(prospects, "apply_updates", recompute_spy)
    assert update_and_get_target_ids(
        build_scores([50, 51], 9, -70).union(build_scores([60, 61], 4, 1))
    ) == [0, 1, 2]
    assert update_and_get_target_ids(
        build_scores([50, 52], 8, 1).union(build_scores([1], 8, -99))
    ) == [51, 1, 2]
    assert recompute_spy.call_count == 1
    assert update_and_get_target_ids(build_scores([10], 9, 0), withdrawn=True) == [
        51,
        10,
        11,
    ]
    assert recompute_spy.call_count == 2


def test_small_batch_reads_only_matching_ledger_partition(
    spark, tables, store, tmp_path, monkeypatch
):
    def ingest_reports(reports_df):
        reports_df.write.parquet(str(tmp_path / "inbox"), mode="append")
        stream = sources.read_stream(
            spark, str(tmp_path / "inbox"), sources.reports_schema()
        )
        await_all_queries(outcomes.start_attribution(stream, tables.units(), store))

    monkeypatch.setattr(ranged, "RANGE_BITS", 6)
    ingest_reports(tables.read("late_outcomes"))
    single_report_df = store.read(outcomes.LEDGER).limit(1)
    monkeypatch.setattr(store, "read", Mock(wraps=store.read))
    ingest_reports(single_report_df)
    [read_call] = store.read.call_args_list
    assert len(read_call.kwargs["pieces"]) == 2 < len(store.pieces(outcomes.LEDGER)) / 2


def test_results_are_readable_before_first_batch(spark, tables, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    read_stream = partial(sources.read_stream, spark, str(tmp_path / "inbox"))
    scores_df = tables.read("prospect_scores")
    await_all_queries(
        *units.start_ingest(read_stream(sources.units_schema()), store),
        units.start_daily_counts(read_stream(sources.units_schema()), store),
        outcomes.start_attribution(
            read_stream(sources.reports_schema()), tables.units(), store
        ),
        prospects.start_target_list(
            read_stream(sources.SCORE_UPDATES_SCHEMA), scores_df, Policy(10, 1), store
        ),
    )
    readers = (
        units.ingest_counts,
        units.daily_uplift,
        outcomes.attributions,
        prospects.target_list,
    )
    assert [read(store).count() for read in readers] == [0, 0, 0, 10]


def test_query_failure_stops_other_queries(spark, tables, store):
    def fail_batch(*_):
        raise ConnectionError

    stream = sources.read_stream(
        spark, tables.path("trial_units"), sources.units_schema()
    )
    query = (
        build_stream_writer(stream, store, "endless", "1 second").format("noop").start()
    )
    with pytest.raises(StreamingQueryException):
        await_all_queries(
            query,
            build_stream_writer(stream, store, "failing", "1 second")
            .foreachBatch(fail_batch)
            .start(),
        )
    assert not query.isActive
