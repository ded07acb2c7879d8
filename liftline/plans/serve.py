"""Model selection and deployment: learner comparison and champion/challenger promotion."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.models import UpliftLearner, UpliftModel, load_model
from liftline.models.base import prepare_training_set
from liftline.models.components import predict
from liftline.models.lineup import line_up
from liftline.operators.qini import qini_areas, qini_curves, rank_models
from liftline.plans.train import recipe_of, save_model, saved_models
from liftline.runtime import run_in_parallel, materialize
from liftline.settings import VAL, Settings
from liftline.sources.store import Store


def _save_model_version(
    learner: UpliftLearner, model: UpliftModel, store: Store
) -> str:
    """Save a model and its parameters as the next version under the model's name, and return that version."""
    return save_model(model, store, recipe_of(learner)).rpartition("/")[2]


def _load_model_version(store: Store, model_name: str, version: str) -> UpliftModel:
    return load_model(store.spark, store.path(f"models/{model_name}/{version}"))


def promote_model(store: Store, model_name: str, version: str) -> None:
    """Set the serving version after verifying that it loads. Pass an earlier version to roll back."""
    _load_model_version(store, model_name, version)
    store.write_json(f"serving/{model_name}", version)


def load_serving_model(store: Store, model_name: str) -> UpliftModel:
    return _load_model_version(
        store, model_name, store.read_json(f"serving/{model_name}")
    )


def train_and_deploy(learner: UpliftLearner, train_df: DataFrame, store: Store) -> None:
    """Fit, save and promote a model without comparing it to the serving version."""
    promote_model(
        store, learner.name, _save_model_version(learner, learner.fit(train_df), store)
    )


def run_champion_challenger(
    learner: UpliftLearner, train_df: DataFrame, val_df: DataFrame, store: Store
) -> DataFrame:
    """Fit a challenger and promote it only if its Qini area on ``val_df`` exceeds the serving model's.

    Records both versions and areas in ``decisions/<name>``. Promotion is the last write, so an interrupted run leaves
    the champion serving. Returns ``val_df`` with ``tau_old``, ``tau_new``, ``auuc_old``, ``auuc_new`` and ``promoted``.
    """
    model_name, roles = learner.name, learner.roles
    versions = {
        "old": store.read_json(f"serving/{model_name}"),
        "new": _save_model_version(learner, learner.fit(train_df), store),
    }
    for suffix, version in versions.items():
        val_df = (
            _load_model_version(store, model_name, version)
            .transform(val_df)
            .withColumnRenamed("tau_hat", f"tau_{suffix}")
        )
    val_df = materialize(val_df)
    scored_df = val_df.unpivot(
        [roles.unit_id, roles.treatment, roles.outcome],
        ["tau_old", "tau_new"],
        "model",
        "tau_hat",
    )
    auuc_by_model = dict(
        qini_areas(qini_curves(scored_df, roles, learner.settings.qini_bins))
        .select("model", "auuc")
        .collect()
    )

    decision = {
        f"auuc_{suffix}": auuc_by_model.get(f"tau_{suffix}", 0.0) for suffix in versions
    }
    decision["promoted"] = decision["auuc_new"] > decision["auuc_old"]
    store.write_json(f"decisions/{model_name}", decision | {"versions": versions})
    if decision["promoted"]:
        promote_model(store, model_name, versions["new"])
    return val_df.withColumns({key: F.lit(value) for key, value in decision.items()})


def compare_learners(
    train_df: DataFrame, holdout_df: DataFrame, store: Store, settings: Settings
) -> DataFrame:
    """Fit and save the configured learners, rank the reloaded models per cohort, and select the best on validation.

    Writes ``learner_ranking`` and ``chosen_learner``. Returns one row per model and unit with ``tau_hat``, the control
    response ``mu0`` (null for models without one), and the model's ``auuc``, ``model_rank`` and ``chosen`` flag.
    """
    roles = settings.roles
    learners = line_up(settings)
    training_set = prepare_training_set(train_df, roles)
    group_keys = ["model", roles.cohort]
    output_columns = ["model", roles.unit_id, roles.cohort, "tau_hat", "mu0"]

    def fit_and_save(learner: UpliftLearner) -> None:
        _save_model_version(learner, learner.fit_stored(training_set), store)

    def score_holdout(model: UpliftModel) -> DataFrame:
        scored_df = model.transform(holdout_df).withColumn(
            "mu0", F.lit(None).cast("double")
        )
        if "mu0" in model.parts:
            scored_df = predict(model.parts["mu0"], scored_df, model.features, "mu0")
        return scored_df.withColumn("model", F.lit(model.name)).select(
            *output_columns, roles.treatment, roles.outcome
        )

    model_names = run_in_parallel(
        store.spark,
        {learner.name: partial(fit_and_save, learner) for learner in learners},
    )
    scores_df = materialize(
        reduce(
            DataFrame.unionByName,
            map(score_holdout, saved_models(store, model_names).values()),
        )
    )
    auuc_df = qini_areas(
        qini_curves(scores_df, roles, settings.qini_bins, group_keys), group_keys
    )
    ranking_df = store.write(
        "learner_ranking",
        rank_models(auuc_df, [roles.cohort]).select(*group_keys, "auuc", "model_rank"),
    )
    best_row = ranking_df.where(
        (F.col(roles.cohort) == VAL) & (F.col("model_rank") == 1)
    ).first()
    best_model_name = best_row["model"] if best_row else None
    store.write_json("chosen_learner", best_model_name)
    ranked_scores_df = scores_df.join(F.broadcast(ranking_df), group_keys)
    return ranked_scores_df.select(
        *output_columns,
        "auuc",
        "model_rank",
        F.col("model").eqNullSafe(best_model_name).alias("chosen"),
    )
