"""Streaming jobs that maintain the target list and make contact decisions as prospects and scores arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftline.functions.values import finite_or_null, descending_sort_key, is_finite
from liftline.models import UpliftModel
from liftline.operators.joins import filter_by_fact_keys
from liftline.operators.ranking import Ranking
from liftline.operators.score_updates import (
    KEY,
    VERSION_ORDER,
    apply_updates,
    to_change_log,
    get_latest_versions,
)
from liftline.operators.skew_transform import SkewTransformModel
from liftline.operators.targeting import candidates
from liftline.runtime import ROCKSDB, STATE_PROVIDER, empty_like, materialize
from liftline.settings import Policy
from liftline.sources.ranged import KeyedTable
from liftline.sources.store import Store
from liftline.streaming.sinks import build_stream_writer

UPDATES = "received_updates"
LEADERS = "leading_prospects"
TARGET_LIST = "target_list"
DECISIONS = "contact_decisions"
DECISIONS_SCHEMA = "prospect_id long, scored boolean, outcome_value double, tau_hat double, contact boolean"


def _filter_eligible(versions: DataFrame) -> DataFrame:
    return candidates(versions.where(~F.col("withdrawn")))


@dataclass(frozen=True)
class _TopCandidateBuffer:
    """A buffer of the top candidates' latest versions, up to twice the size of the target list.

    Invariant: every candidate ranked above the cutoff (the last buffered candidate) is in the buffer. An update
    therefore matters only if it affects a buffered candidate or moves a prospect above the cutoff, and only the latter
    case requires looking up earlier versions.
    """

    store: Store
    stored: DataFrame
    received: KeyedTable
    list_length: int

    def _keep_best(self, eligible_df: DataFrame) -> None:
        top_df = Ranking(
            materialize(eligible_df), descending_sort_key("cate"), KEY
        ).top(2 * self.list_length)
        self.store.write(
            LEADERS,
            top_df.select(*self.stored.columns, F.col("rank").alias("list_rank")),
        )

    def absorb(self, updates_df: DataFrame) -> None:
        changes_df = materialize(
            get_latest_versions(updates_df.select(*self.stored.columns))
        )
        self.received.upsert(changes_df)
        buffer_df = self.store.read(LEADERS).drop("list_rank")
        sort_key = F.struct(descending_sort_key("cate"), KEY)
        meets_cutoff = sort_key <= buffer_df.agg(F.max(sort_key)).scalar()
        qualifying_df = _filter_eligible(changes_df).where(meets_cutoff)
        history_df = filter_by_fact_keys(
            self.stored.unionByName(self.received.read(near=qualifying_df)),
            qualifying_df,
            KEY,
        )
        self._keep_best(
            _filter_eligible(
                get_latest_versions(
                    buffer_df.unionByName(changes_df).unionByName(history_df)
                )
            ).where(meets_cutoff)
        )

    def publish(self) -> None:
        """Publish the target list, rebuilding the buffer from all prospects only if it cannot fill the list."""
        if (
            not self.store.has(LEADERS)
            or self.store.read(LEADERS).count() < self.list_length
        ):
            self._keep_best(
                _filter_eligible(apply_updates(self.stored, self.received.read()))
            )
        targets_df = self.store.read(LEADERS).where(
            F.col("list_rank") <= self.list_length
        )
        self.store.write(
            TARGET_LIST, targets_df.select(KEY, "list_rank", "cate", "scored_at")
        )


def start_target_list(
    updates_df: DataFrame,
    scores_df: DataFrame,
    policy: Policy,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the full budget-limited target list at startup and after each micro-batch of ``updates_df``.

    The cost per batch depends on the batch and list sizes, not on the length of the history. The baseline
    ``scores_df`` is never rewritten and must be the same every time the job is started with this ``store``.
    """
    baseline_df = to_change_log(scores_df)
    updates_table = KeyedTable(store, UPDATES, KEY, newest=VERSION_ORDER)
    candidate_buffer = _TopCandidateBuffer(
        store, baseline_df, updates_table, policy.n_targeted
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        candidate_buffer.absorb(batch_df)
        candidate_buffer.publish()

    if not store.has(UPDATES):
        updates_table.create(empty_like(baseline_df))
    candidate_buffer.publish()
    return (
        build_stream_writer(updates_df, store, TARGET_LIST, interval)
        .foreachBatch(process_batch)
        .start()
    )


def target_list(store: Store) -> DataFrame:
    """Return the target list as of the latest micro-batch."""
    return store.read(TARGET_LIST)


def make_contact_decisions(
    prospects: DataFrame,
    skew_model: SkewTransformModel,
    model: UpliftModel,
    cost_per_contact: float,
) -> DataFrame:
    """Score static or streaming prospects and set ``contact`` where the expected gain exceeds the cost.

    Prospects with a non-finite feature stay in the output with ``scored`` set to false.
    """
    df = prospects.withColumn(
        "scored", F.coalesce(is_finite(*model.features), F.lit(False))
    )
    # Pass unscorable rows through the model with placeholder values to avoid splitting the stream.
    df = df.withColumns(
        {
            name: F.when(F.col("scored"), F.col(name)).otherwise(0.0)
            for name in model.features
        }
    )
    effect = F.when(F.col("scored"), F.col("tau_hat"))
    is_profitable = F.coalesce(
        finite_or_null(effect) * finite_or_null("outcome_value") > cost_per_contact,
        F.lit(False),
    )
    scored_df = model.transform(skew_model.fill_undefined(skew_model.transform(df)))
    return scored_df.select(
        "prospect_id",
        "scored",
        "outcome_value",
        effect.alias("tau_hat"),
        is_profitable.alias("contact"),
    )


def start_decisions(
    prospects: DataFrame,
    skew_model: SkewTransformModel,
    model: UpliftModel,
    policy: Policy,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one decision per incoming prospect, dropping duplicates no matter how late they arrive.

    Deduplication keeps every ID in state, so the session's state store provider is set to RocksDB unless one is
    already configured.
    """
    store.spark.conf.set(STATE_PROVIDER, store.spark.conf.get(STATE_PROVIDER, ROCKSDB))
    decisions_df = make_contact_decisions(
        prospects.dropDuplicates(["prospect_id"]),
        skew_model,
        model,
        policy.cost_per_contact,
    )
    return build_stream_writer(decisions_df, store, DECISIONS, interval).start(
        store.path(DECISIONS), "parquet"
    )


def decisions(store: Store) -> DataFrame:
    """Return the contact decisions made so far, one per prospect."""
    return store.spark.read.schema(DECISIONS_SCHEMA).parquet(store.path(DECISIONS))
