"""Base classifiers and regressors used by the treatment effect estimators.

Small datasets are fitted with Spark ML. Large datasets use batched implementations with the same hyperparameters.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import partial
from threading import Semaphore
from typing import TypeVar

import numpy as np
from pyspark.ml import Estimator, Model, PredictionModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftline.functions.values import to_column
from liftline.models.binned import is_large, should_use_binning
from liftline.models.binned_boosting import (
    POOLED_DECIMALS,
    boost_classifier,
    boost_regressor,
    predict_in_batches,
    was_binned,
)
from liftline.models.binned_forests import AveragedTrees, fit_binned_forests
from liftline.models.large_logistic import fit_by_batch
from liftline.runtime import run_in_parallel, materialize, get_or_compute
from liftline.settings import Boosting, Settings

logger = logging.getLogger(__name__)

# Partitions are added at the minimum size until there are SMALL_TASKS of them. They then grow to the maximum size,
# after which the partition count increases in multiples of SMALL_TASKS.
FEWEST_ROWS_PER_TASK = 50_000
MOST_ROWS_PER_TASK = 2_000_000
SMALL_TASKS = 12
LOGISTIC_MAX_ITERATIONS = 25
LOGISTIC_TOLERANCE = 1e-7
LARGEST_INTERCEPT = 20.0
INTERCEPT_TOLERANCE = 1e-12

Inputs = Sequence[Column | str]
Probabilities = TypeVar("Probabilities", Column, np.ndarray)

_fit_semaphores: dict[int, Semaphore] = {}


def materialize_training_rows(
    df: DataFrame, columns: Sequence[str], unit_id: str, n_units: int
) -> DataFrame:
    """Materialize the training columns, deterministically partitioned and sorted by unit ID.

    Spark ML samples rows by partition and position, so this makes a fit independent of input order and cluster size,
    and ensures a retried task draws the same sample. The partition count is kept low because each tree level runs one
    job, in which every partition emits aggregates whose size does not depend on its row count.
    """
    base_partitions = min(SMALL_TASKS, math.ceil(n_units / FEWEST_ROWS_PER_TASK))
    n_partitions = max(
        2, base_partitions * math.ceil(n_units / (SMALL_TASKS * MOST_ROWS_PER_TASK))
    )
    return materialize(
        df.select(unit_id, *columns)
        .repartition(n_partitions, unit_id)
        .sortWithinPartitions(unit_id)
    )


def as_vector(inputs: Inputs) -> Column:
    """Assemble the input columns into a dense Spark ML vector."""
    return array_to_vector(
        F.array(*(to_column(value).cast("double") for value in inputs))
    )


def examples(
    rows: DataFrame, inputs: Inputs, label: Column | str, weight: Column | float = 1.0
) -> DataFrame:
    """Build the ``features``, ``label`` and ``weight`` columns that Spark ML estimators expect."""
    return rows.select(
        as_vector(inputs).alias("features"),
        to_column(label).cast("double").alias("label"),
        F.lit(weight).alias("weight"),
    )


def _shift_log_odds(probability: Probabilities, shift: float) -> Probabilities:
    scaled = probability * math.exp(shift)
    return scaled / (scaled + (1 - probability))


def get_fit_semaphore(settings: Settings) -> Semaphore:
    """Return the shared semaphore that limits concurrent tree fits."""
    return _fit_semaphores.setdefault(
        settings.concurrent_fits, Semaphore(settings.concurrent_fits)
    )


def fit_trees(estimator: Estimator, rows: DataFrame, settings: Settings) -> Model:
    """Fit the estimator, blocking until fewer than ``settings.concurrent_fits`` tree fits run in this process."""
    with get_fit_semaphore(settings):
        return estimator.fit(rows)


class BoostedClassifier(Model, MLWritable, MLReadable):
    """Gradient-boosted ``trees`` with a calibration ``intercept`` added to their log-odds.

    ``transform`` reads the ``features`` vector and adds the ``probability`` vector and the ``prediction`` column.
    """

    def __init__(self, trees: GBTClassificationModel, intercept: float) -> None:
        super().__init__()
        self.trees, self.intercept = trees, intercept

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.trees.transform(
            dataset, {self.trees.rawPredictionCol: "", self.trees.predictionCol: ""}
        )
        p_positive = _shift_log_odds(
            vector_to_array(F.col("probability"))[1], self.intercept
        )
        output_cols = {
            "probability": as_vector([1 - p_positive, p_positive]),
            "prediction": (p_positive > 0.5).cast("double"),
        }
        return scored_df.withColumns(output_cols)

    def write(self) -> MLWriter:
        return _BoostedWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _BoostedReader()


class _BoostedWriter(MLWriter):
    def __init__(self, model: BoostedClassifier) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        self.model.trees.write().save(f"{path}/trees")
        DefaultParamsWriter.saveMetadata(
            self.model, path, self.sparkSession, {"intercept": self.model.intercept}
        )


class _BoostedReader(MLReader):
    def load(self, path: str) -> BoostedClassifier:
        intercept = DefaultParamsReader.loadMetadata(path, self.sparkSession)[
            "intercept"
        ]
        return BoostedClassifier(
            GBTClassificationModel.load(f"{path}/trees"), intercept
        )


def predict(
    model: PredictionModel | BoostedClassifier | AveragedTrees,
    rows: DataFrame,
    inputs: Inputs,
    output: str,
) -> DataFrame:
    """Add an ``output`` column with a classifier's probability of class 1 or a regressor's prediction."""
    if isinstance(model, AveragedTrees):
        return rows.withColumn(output, model.probability(inputs))
    if isinstance(model, BoostedClassifier):
        calibrated = _shift_log_odds(F.col(output), model.intercept)
        return predict(model.trees, rows, inputs, output).withColumn(output, calibrated)
    if was_binned(model):
        return rows.withColumn(
            output, predict_in_batches(rows.sparkSession, model, inputs)
        )
    param_map = {model.featuresCol: "_inputs", model.predictionCol: "_prediction"}
    prediction = F.col("_prediction")
    if isinstance(model, ProbabilisticClassificationModel):
        param_map |= {
            model.predictionCol: "",
            model.rawPredictionCol: "",
            model.probabilityCol: "_prediction",
        }
        # The probability vector has no entry for class 1 if the training data had no positive labels.
        prediction = F.zeroifnull(F.get(vector_to_array(prediction), 1))
    scored_df = model.transform(
        rows.withColumn("_inputs", as_vector(inputs)), param_map
    )
    return scored_df.withColumn(output, prediction).drop("_inputs", "_prediction")


def _boosting_params(boosting: Boosting, seed: int) -> dict[str, object]:
    return {
        "maxIter": boosting.rounds,
        "maxDepth": boosting.depth,
        "stepSize": boosting.learning_rate,
        "subsamplingRate": boosting.row_share,
        "featureSubsetStrategy": str(float(boosting.feature_share)),
        "maxBins": boosting.bins,
        "seed": seed,
    }


def forest_params(settings: Settings) -> dict[str, object]:
    """Return the Spark ML parameters shared by the causal forest and its nuisance models."""
    forest = settings.forest
    return {
        "numTrees": forest.trees,
        "maxDepth": forest.depth,
        "maxBins": forest.bins,
        "seed": settings.seed,
        # Cache each row's node ID to avoid traversing from the root at every level.
        "cacheNodeIds": True,
    }


def _compute_calibration_sums(
    scored_df: DataFrame, probability: Column, label: Column, weight: Column
) -> np.ndarray:
    """Sum the weights, weighted probabilities and weighted labels, grouped by rounded probability."""
    agg_exprs = F.sum(weight), F.sum(weight * probability), F.sum(weight * label)
    return np.array(
        scored_df.groupBy(F.round(probability, POOLED_DECIMALS))
        .agg(*agg_exprs)
        .collect()
    ).T[1:]


def _fit_calibration_intercept(calibration_sums: np.ndarray) -> float:
    """Use bisection to find the log-odds shift at which the weighted sums of probabilities and labels are equal.

    Takes the output of ``_compute_calibration_sums``.
    """
    weights = calibration_sums[0]
    probabilities = calibration_sums[1] / calibration_sums[0]
    positives = calibration_sums[2]
    low, high = -LARGEST_INTERCEPT, LARGEST_INTERCEPT
    while high - low > INTERCEPT_TOLERANCE:
        mid = (low + high) / 2
        overpredicts = weights @ _shift_log_odds(probabilities, mid) > positives.sum()
        low, high = (low, mid) if overpredicts else (mid, high)
    return low


def fit_boosted_classifier(
    rows: DataFrame,
    inputs: Inputs,
    label: str,
    settings: Settings,
    positive_weight: float | None = None,
) -> BoostedClassifier:
    """Fit a gradient-boosted binary classifier. Upweighting the positive class inflates the predicted probabilities.

    Spark's boosting converges to small probabilities slowly and from above: 100 trees still overestimate a 3% rate by
    a fifth, which can be as large as the treatment effect. An extra pass fits an ``intercept`` that removes this bias
    without changing the ranking.
    """
    boosting = settings.boosting
    positive_weight = float(positive_weight or 1)
    weight = F.when(F.col(label) == 1, positive_weight).otherwise(1.0)
    if should_use_binning(rows, boosting.depth, boosting.bins):
        with get_fit_semaphore(settings):
            trees, calibration_sums = boost_classifier(
                rows, inputs, label, positive_weight, boosting, settings.seed
            )
    else:
        estimator = GBTClassifier(
            weightCol="weight", **_boosting_params(boosting, settings.seed)
        )
        trees = fit_trees(estimator, examples(rows, inputs, label, weight), settings)
        calibration_sums = _compute_calibration_sums(
            predict(trees, rows, inputs, "_p"), F.col("_p"), F.col(label), weight
        )
    return BoostedClassifier(trees, _fit_calibration_intercept(calibration_sums))


def fit_boosted_regressor(
    rows: DataFrame, inputs: Inputs, label: str, settings: Settings
) -> GBTRegressionModel:
    """Fit a gradient-boosted regressor with squared error loss."""
    boosting = settings.regression or settings.boosting
    if should_use_binning(rows, boosting.depth, boosting.bins):
        with get_fit_semaphore(settings):
            return boost_regressor(rows, inputs, label, boosting, settings.seed)
    estimator = GBTRegressor(**_boosting_params(boosting, settings.seed))
    return fit_trees(estimator, examples(rows, inputs, label), settings)


def fit_forest_classifiers(
    rows: DataFrame, inputs: Inputs, labels: Sequence[str], settings: Settings
) -> dict[str, RandomForestClassificationModel | AveragedTrees]:
    """Fit an unweighted random forest for each binary label."""
    if should_use_binning(rows, settings.forest.depth, settings.forest.bins):
        with get_fit_semaphore(settings):
            return fit_binned_forests(rows, inputs, labels, settings)

    def fit(label: str) -> RandomForestClassificationModel:
        return fit_trees(
            RandomForestClassifier(**forest_params(settings)),
            examples(rows, inputs, label),
            settings,
        )

    return run_in_parallel(
        rows.sparkSession, {label: partial(fit, label) for label in labels}
    )


def fit_forest_classifier(
    rows: DataFrame, inputs: Inputs, label: str, settings: Settings
) -> RandomForestClassificationModel | AveragedTrees:
    """Fit an unweighted random forest for a single binary label."""
    return fit_forest_classifiers(rows, inputs, [label], settings)[label]


def fit_logistic(
    rows: DataFrame, inputs: Inputs, label: str
) -> GeneralizedLinearRegressionModel:
    """Fit a maximum-likelihood logistic regression with an intercept and no regularization.

    Newton's method reaches the exact optimum in about five passes, while a gradient method falls short after dozens.
    """
    max_iterations = LOGISTIC_MAX_ITERATIONS
    tolerance = LOGISTIC_TOLERANCE
    if is_large(rows):
        model, converged = fit_by_batch(rows, inputs, label, max_iterations, tolerance)
        get_or_compute(model, "converged", lambda: converged)
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial", maxIter=max_iterations, tol=tolerance
        )
        model = estimator.fit(materialize(examples(rows, inputs, label)))
    if not has_converged(model):
        logger.warning(
            "The logistic regression of %s did not converge; the features may separate it",
            label,
        )
    return model


def has_converged(model: GeneralizedLinearRegressionModel) -> bool:
    """Return whether the model converged before reaching the iteration limit."""
    return get_or_compute(
        model, "converged", lambda: model.summary.numIterations < model.getMaxIter()
    )
