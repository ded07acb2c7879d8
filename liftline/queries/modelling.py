"""Queries that fit response, propensity and uplift models and expose their intermediate steps."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftline.functions import effects
from liftline.functions.values import is_finite
from liftline.models import (
    STANDARD_LEARNERS,
    diagnostics,
    forest_audit,
    honest_leaves,
    planted,
    predictors,
)
from liftline.models.base import (
    UpliftLearner,
    balancing_weight,
    fit_balanced,
    prepare_training_set,
)
from liftline.models.causal_forest import (
    CausalForest,
    crossfit,
    materialize_residuals,
    with_intervals,
)
from liftline.models.components import predict
from liftline.models.importance import effect_importance
from liftline.models.meta_learners import SLearner, TLearner, XLearner
from liftline.models.subpopulations import find_subpopulations
from liftline.operators.roc import roc_areas
from liftline.operators.validation import require_columns, usable_units
from liftline.plans import maintain, serve, target, train
from liftline.plans.prepare import prepare
from liftline.runtime import run_in_parallel, materialize
from liftline.settings import TEST, TRAIN, VAL, Learner, Roles, Settings
from liftline.sources.store import Store
from liftline.sources.tables import Tables

FEATURES = Roles().features
UNIT_COLUMNS = ("unit_id", "treatment", "visit")
# Minimum leaf sizes to compare: one too small for a rare outcome, and the default.
LEAF_SIZES = (50, 450)
ERROR_GROUPS = 32


def _score_held_out(
    tables: Tables,
    learner_cls: type[UpliftLearner],
    settings: Settings,
    *component_columns: str,
) -> DataFrame:
    model = fit_balanced([learner_cls], tables.usable_units(TRAIN), settings)[
        learner_cls.name
    ]
    return model.explain(tables.usable_units(VAL, TEST)).select(
        *UNIT_COLUMNS, *component_columns, "tau_hat"
    )


def train_uplift_models(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit and save the four uplift models, and compare mean predicted and observed effects on the validation set."""
    settings = replace(settings, keep_cohorts=True)
    store = Store.scratch(spark, "train")
    prepare(Tables(spark, data_dir).units(), store, settings)
    return train.train(store, settings)


def t_learner(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Estimate each holdout unit's effect as the difference between two response models, one per arm."""
    return _score_held_out(Tables(spark, data_dir), TLearner, settings, "p1", "p0")


def s_learner(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Estimate each holdout unit's effect with a single response model that uses treatment as a feature."""
    return _score_held_out(Tables(spark, data_dir), SLearner, settings, "p1", "p0")


def x_learner(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Estimate each holdout unit's effect from cross-imputed effects, regressed per arm and weighted by propensity."""
    return _score_held_out(
        Tables(spark, data_dir),
        XLearner,
        settings,
        "propensity",
        "tau_control",
        "tau_treated",
    )


def causal_forest(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Estimate each holdout unit's effect with an honest causal forest."""
    return _score_held_out(Tables(spark, data_dir), CausalForest, settings)


def forest_effect_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return holdout causal forest estimates with 95% confidence intervals, flagging significantly positive effects."""
    tables = Tables(spark, data_dir)
    settings = replace(
        settings, forest=replace(settings.forest, error_groups=ERROR_GROUPS)
    )
    forest = CausalForest(settings).fit(tables.usable_units(TRAIN))
    scored_df = with_intervals(forest, tables.usable_units(VAL, TEST))
    return scored_df.select(
        *UNIT_COLUMNS, "tau_hat", "std_error", "ci_low", "ci_high", "surely_positive"
    )


def conversion_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Estimate each holdout unit's effect on the rare secondary outcome, or 0 if no training unit converted."""
    tables = Tables(spark, data_dir)
    settings = replace(settings, roles=settings.roles.for_secondary_outcome())
    train_df = tables.usable_units(TRAIN)
    holdout_df = tables.usable_units(VAL, TEST)
    weight = balancing_weight(train_df, settings.roles)
    if weight is None:
        scored_df = holdout_df.withColumn("tau_hat", F.lit(0.0))
    else:
        scored_df = SLearner(settings, weight).fit(train_df).transform(holdout_df)
    class_weight = F.lit(weight).cast("double").alias("class_weight")
    return scored_df.select(
        "unit_id", "treatment", "conversion", class_weight, "tau_hat"
    )


def cross_validated_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute out-of-fold S-learner scores for all valid units using stratified 5-fold cross-validation."""
    scored_df = diagnostics.cross_validated_scores(
        Tables(spark, data_dir).usable_units(), SLearner, settings
    )
    return scored_df.select(*UNIT_COLUMNS, "fold", "tau_hat")


def response_model(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Predict each holdout unit's visit probability, ignoring treatment."""
    tables = Tables(spark, data_dir)
    model = predictors.fit_response_model(tables.usable_units(TRAIN), settings)
    scored_df = predict(model, tables.usable_units(VAL, TEST), FEATURES, "p_response")
    return scored_df.select("unit_id", "visit", "p_response")


def positivity_check(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Predict treatment from features on the test set; a ROC AUC near 0.5 indicates good overlap."""
    tables = Tables(spark, data_dir)
    scored_df = predictors.with_boosted_propensity(
        tables.usable_units(TRAIN, VAL), tables.usable_units(TEST), settings
    )
    scored_df = materialize(scored_df.select("unit_id", "treatment", "propensity"))
    return scored_df.withColumn(
        "auc", roc_areas(scored_df, "propensity", "treatment").select("auc").scalar()
    )


def propensity_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate propensity scores for all valid units with a logistic regression fitted on the training cohort."""
    tables = Tables(spark, data_dir)
    scored_df, converged = predictors.with_logistic_propensity(
        tables.usable_units(TRAIN), tables.usable_units()
    )
    Store.scratch(spark, "propensity").write_json(
        "fit_report", {"converged": converged}
    )
    return scored_df.select("unit_id", "cohort", "treatment", "propensity")


def strategy_scores(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Score holdout units for the three targeting strategies: uplift, response and random."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "strategy-scores")
    scores_df = target.score_strategies(
        tables.usable_units(TRAIN), tables.usable_units(VAL, TEST), store, settings
    )
    return scores_df.withColumnsRenamed({"cate": "tau_hat", "lottery": "random_score"})


def score_with_saved_models(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Score prospects with the four uplift models, before and after a save/load round trip."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "saved-models")
    prospects_df = require_columns(tables.prospects(), FEATURES)
    fitted_models = fit_balanced(
        STANDARD_LEARNERS, tables.usable_units(TRAIN), settings
    )
    run_in_parallel(
        spark,
        {
            name: partial(train.save_model, model, store)
            for name, model in fitted_models.items()
        },
    )
    loaded_models = train.saved_models(store, fitted_models)
    valid_df = materialize(
        prospects_df.where(is_finite(*FEATURES)).select("prospect_id", *FEATURES)
    )

    def score_before_and_after_save(name: str) -> DataFrame:
        scored_df = loaded_models[name].transform(
            fitted_models[name]
            .transform(valid_df)
            .withColumnRenamed("tau_hat", "tau_before_save")
        )
        return scored_df.select(
            F.lit(name).alias("model"), "prospect_id", "tau_hat", "tau_before_save"
        )

    scores_df = reduce(
        DataFrame.unionByName, map(score_before_and_after_save, fitted_models)
    )
    return store.write("prospect_effects", scores_df, partition_by=["model"])


def cross_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each unit's effect, the X-learner's second-stage target, from precomputed predictions."""
    return (
        Tables(spark, data_dir)
        .predictions_with("treatment", "visit")
        .select(
            *UNIT_COLUMNS,
            effects.counterfactual("treatment", "mu0", "mu1").alias("counterfactual"),
        )
        .withColumn(
            "imputed_effect",
            effects.imputed_effect("treatment", "visit", "counterfactual"),
        )
    )


def propensity_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the two-model difference and the propensity-weighted effect from precomputed predictions."""
    predictions_df = Tables(spark, data_dir).read("base_predictions")
    return predictions_df.select(
        "unit_id",
        effects.response_difference("mu1", "mu0").alias("tau_difference"),
        effects.blended_effect("p_treated", "tau_control", "tau_treated").alias(
            "tau_blend"
        ),
    )


def crossfit_residuals(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute out-of-fold predictions and residuals of visit and treatment for each training unit."""
    residuals_df = crossfit(
        prepare_training_set(Tables(spark, data_dir).usable_units(TRAIN)), settings
    )
    renamed_df = residuals_df.withColumnsRenamed(
        {"outcome_hat": "visit_hat", "outcome_residual": "visit_residual"}
    )
    return renamed_df.select(
        *UNIT_COLUMNS,
        "fold",
        "visit_hat",
        "treatment_hat",
        "visit_residual",
        "treatment_residual",
    )


def _fill_stored_forest(tables: Tables) -> DataFrame:
    return honest_leaves.fill_leaves(
        tables.read("forest_splits"), tables.units(), tables.read("base_predictions")
    )


def honest_leaf_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stored forest's leaf effects from units that were not used to select its splits."""
    leaves_df = _fill_stored_forest(Tables(spark, data_dir))
    return Store.scratch(spark, "forest").write("leaves", leaves_df).drop("error_group")


def score_with_stored_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prospects with the stored forest, using honest leaf estimates."""
    tables = Tables(spark, data_dir)
    forest = honest_leaves.forest_from_tables(
        tables.read("forest_splits"), _fill_stored_forest(tables), FEATURES
    )
    return forest.explain(tables.prospects().where(is_finite(*FEATURES))).select(
        "prospect_id", "n_trees", "tau_hat"
    )


def class_weight_inflation(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Measure how class weights inflate the first-stage probabilities and would bias the X-learner's targets."""
    return diagnostics.weight_inflation(
        Tables(spark, data_dir).usable_units(TRAIN), settings
    )


def forest_leaf_size_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compare the dispersion and ranking quality of causal forest estimates across minimum leaf sizes."""
    tables = Tables(spark, data_dir)
    return diagnostics.leaf_size_sweep(
        tables.usable_units(TRAIN), tables.usable_units(VAL), LEAF_SIZES, settings
    )


def boosting_round_curve(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report the response model's loss and calibration per boosting round, to tune the number of rounds."""
    tables = Tables(spark, data_dir)
    train_df = tables.usable_units(TRAIN)
    model = predictors.fit_response_model(train_df, settings)
    return diagnostics.learning_curve(model, train_df, tables.usable_units(VAL))


def uplift_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Rank features by importance on the validation set for each of the four uplift models."""
    tables = Tables(spark, data_dir)
    models = fit_balanced(STANDARD_LEARNERS, tables.usable_units(TRAIN), settings)
    return effect_importance(list(models.values()), tables.usable_units(VAL), settings)


def explain_prospect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the stored forest's estimate for each prospect into a base effect and per-feature contributions."""
    tables = Tables(spark, data_dir)
    forest = honest_leaves.forest_from_tables(
        tables.read("forest_splits"), _fill_stored_forest(tables), FEATURES
    )
    explained_df = forest_audit.with_contributions(
        forest, tables.prospects().where(is_finite(*FEATURES))
    )
    contribution_columns = (
        F.col("contributions")[index].alias(f"c{index}")
        for index in range(len(FEATURES))
    )
    return explained_df.where(F.isnotnull("tau_hat")).select(
        "prospect_id", "tau_hat", "base_effect", *contribution_columns
    )


def grow_honest_forest(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit and save a forest with a separate honest sample split per tree, and return all nodes for auditing."""
    store = Store.scratch(spark, "honest-forest")
    training_set = prepare_training_set(Tables(spark, data_dir).usable_units(TRAIN))
    forest, nodes_df = forest_audit.grow_auditable_forest(
        materialize_residuals(training_set, settings), settings
    )
    train.save_model(forest, store, {"seed": settings.seed, "forest": settings.forest})
    return store.write("forest_nodes", nodes_df)


def discover_subpopulations(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Cluster units into six groups on the multimodal features; return each unit's group and its treatment effect."""
    store = Store.scratch(spark, "subpopulations")
    subpopulations = find_subpopulations(
        Tables(spark, data_dir).usable_units(), settings=settings
    )
    store.write("subpopulations", subpopulations.groups)
    store.write_json("fit_report", {"converged": subpopulations.converged})
    return subpopulations.members


def named_learner_study(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compare named learners (default: two forests, two X-learners), selecting on validation and reporting on test."""
    boosting = settings.boosting
    tables = Tables(spark, data_dir)
    forest_configs = {
        f"forest_{size}": replace(settings.forest, min_leaf_size=size)
        for size in LEAF_SIZES
    }
    learners = settings.learners or (
        Learner("x_default", XLearner.name),
        Learner(
            "x_smooth",
            XLearner.name,
            regression=replace(boosting, rounds=(boosting.rounds + 1) // 2, depth=2),
        ),
        *(
            Learner(name, CausalForest.name, forest=config)
            for name, config in forest_configs.items()
        ),
    )
    store, settings = Store.scratch(spark, "learners"), replace(
        settings, learners=learners
    )
    return serve.compare_learners(
        tables.usable_units(TRAIN), tables.usable_units(VAL, TEST), store, settings
    )


def planted_effect_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Measure the four estimators' errors and the forest's confidence interval coverage on a known synthetic effect."""
    settings = replace(
        settings, forest=replace(settings.forest, error_groups=ERROR_GROUPS)
    )
    units_df = planted.plant_effect(
        Tables(spark, data_dir).units().where(is_finite(*FEATURES)), settings=settings
    )
    is_train = F.col("cohort") == TRAIN
    estimates_df = planted.estimates_beside_truth(
        units_df.where(is_train), units_df.where(~is_train), settings
    )
    report_df = Store.scratch(spark, "planted").write(
        "recovery_report", planted.recovery_report(estimates_df)
    )
    result_columns = "true_effect", "tau_hat", "rmse", "ci_low", "ci_high", "coverage"
    return estimates_df.join(F.broadcast(report_df), "model").select(
        "model", *UNIT_COLUMNS, *result_columns
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Retrain the forest after merging late-arriving outcomes; promote it only if its validation Qini area improves."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "refresh")
    learner = CausalForest(settings)
    serve.train_and_deploy(learner, tables.usable_units(TRAIN), store)
    merged_df = usable_units(
        maintain.merge_outcome_reports(
            tables.read("late_outcomes"), tables.units(), store
        )
    )
    comparison_df = serve.run_champion_challenger(
        learner,
        *(merged_df.where(F.col("cohort") == cohort) for cohort in (TRAIN, VAL)),
        store,
    )
    scored_df = (
        serve.load_serving_model(store, learner.name)
        .transform(comparison_df)
        .withColumnRenamed("tau_hat", "tau_serving")
    )
    return scored_df.select(
        *UNIT_COLUMNS,
        "tau_old",
        "tau_new",
        "auuc_old",
        "auuc_new",
        "promoted",
        "tau_serving",
    )
