"""Base classes for fitting and scoring treatment effect estimators.

To add an estimator, subclass ``UpliftLearner`` and ``UpliftModel``; see ``transformed_outcome`` for a short example.
The base classes provide input validation, persistence and Spark ML pipeline support.
"""

from __future__ import annotations

import importlib
from abc import abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any, ClassVar

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftline.functions.values import is_binary, is_finite
from liftline.models.components import materialize_training_rows
from liftline.models.trees import collect_model_table
from liftline.operators.summaries import class_weights
from liftline.operators.validation import require_binary, require_columns
from liftline.runtime import run_in_parallel, get_or_compute, cache_row_count
from liftline.settings import Roles, Settings

TABLE_PART = "table"


class NotFittedError(RuntimeError):
    """Raised when ``transform`` is called on a learner instead of the model returned by ``fit``."""


class UpliftModel(Model, MLWritable, MLReadable):
    """A fitted model whose ``transform`` adds the estimated treatment effect as ``tau_hat``.

    Scoring expects finite features and is a projection, so it also works on streaming DataFrames. ``parts`` holds the
    fitted components by name; each is a Spark ML model or a small Arrow table.
    """

    def __init__(
        self, name: str, features: Sequence[str], parts: Mapping[str, Any]
    ) -> None:
        super().__init__()
        self.name = name
        self.features = tuple(features)
        self.parts = dict(parts)

    def __repr__(self) -> str:
        return f"{type(self).__name__}(name={self.name!r}, parts={list(self.parts)})"

    @abstractmethod
    def _score(self, df: DataFrame) -> DataFrame:
        """Add ``tau_hat`` and any component prediction columns."""

    def explain(self, df: DataFrame) -> DataFrame:
        """Score ``df`` like ``transform``, but keep the component prediction columns."""
        return self._score(require_columns(df, self.features))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.explain(dataset)
        return scored_df.drop(*(set(scored_df.columns) - {*dataset.columns, "tau_hat"}))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class UpliftLearner(Estimator):
    """Estimates the treatment effect on each unit's outcome probability from a randomised experiment.

    ``class_weight`` is the weight of the positive class. All learners accept it so that they share a constructor
    signature, but only those with ``uses_class_weight`` apply it. ``name`` overrides the class's default model name.
    """

    name: str
    model_class: ClassVar[type[UpliftModel]]
    uses_class_weight: ClassVar[bool] = False

    def __init__(
        self,
        settings: Settings = Settings(),
        class_weight: float | None = None,
        name: str | None = None,
    ) -> None:
        super().__init__()
        self.name = name or type(self).name
        self.settings = settings
        self.roles = settings.roles
        self.class_weight = (
            float(class_weight) if class_weight and self.uses_class_weight else 1.0
        )

    @abstractmethod
    def _fit_parts(self, train_df: DataFrame) -> Mapping[str, Any]:
        """Fit the model's components on the output of ``prepare_training_set``."""

    def fit_stored(self, train_df: DataFrame) -> UpliftModel:
        """Fit on all or part of the output of ``prepare_training_set``, which can be reused across fits."""
        return self.model_class(
            self.name, self.roles.features, self._fit_parts(train_df)
        )

    def _fit(self, dataset: DataFrame) -> UpliftModel:
        return self.fit_stored(prepare_training_set(dataset, self.roles))

    def transform(self, dataset: DataFrame) -> DataFrame:
        raise NotFittedError(
            f"{self.name} is not fitted: call fit() and score with the model that it returns"
        )


def prepare_training_set(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Validate and materialize the id, feature, treatment and outcome columns used to fit uplift models.

    Raises an error unless treatment and outcome are binary, the features are finite and both arms are present.
    """
    binary_cols = [roles.treatment, roles.outcome]
    require_columns(df, [roles.unit_id, *roles.features, *binary_cols])
    conditions = (
        F.lit(True),
        is_binary(*binary_cols),
        is_finite(*roles.features),
        F.col(roles.treatment) == 1,
    )
    n_units, n_binary, n_finite, n_treated = df.agg(
        *map(F.count_if, conditions)
    ).first()
    if n_binary < n_units:
        require_binary(df, binary_cols)
    if n_finite < n_units:
        raise ValueError(
            f"{n_units - n_finite} units have a null, NaN or infinite feature"
        )
    if not 0 < n_treated < n_units:
        raise ValueError(
            f"An effect needs both arms, but {n_treated} of {n_units} units are treated"
        )
    train_df = materialize_training_rows(
        df, [*roles.features, *binary_cols], roles.unit_id, n_units
    )
    for arm, arm_size in enumerate([n_units - n_treated, n_treated]):
        cache_row_count(filter_arm(train_df, arm, roles), arm_size)
    return cache_row_count(train_df, n_units)


def filter_arm(train_df: DataFrame, arm: int, roles: Roles = Roles()) -> DataFrame:
    """Filter materialized rows to one arm. The DataFrame is memoized so that learners share results derived from it."""
    return get_or_compute(
        train_df,
        ("arm", roles.treatment, arm),
        lambda: train_df.where(F.col(roles.treatment) == arm),
    )


def balancing_weight(train_df: DataFrame, roles: Roles = Roles()) -> float | None:
    """Return the class weight that balances the outcome in ``train_df``, or None if there are no positive outcomes."""
    return class_weights(train_df, [roles.outcome])[f"weight_{roles.outcome}"]


def fit_balanced(
    learners: Sequence[type[UpliftLearner]],
    df: DataFrame,
    settings: Settings = Settings(),
) -> dict[str, UpliftModel]:
    """Fit learners in parallel on one materialized copy of ``df``, applying ``balancing_weight`` where supported."""
    train_df = prepare_training_set(df, settings.roles)
    weight = (
        balancing_weight(train_df, settings.roles)
        if any(learner.uses_class_weight for learner in learners)
        else None
    )
    fit_tasks = {
        learner.name: partial(learner(settings, weight).fit_stored, train_df)
        for learner in learners
    }
    return run_in_parallel(df.sparkSession, fit_tasks)


def score_all(
    models: Iterable[UpliftModel], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Score ``df`` with several models in one pass, returning ``keep_cols`` plus ``model`` and ``tau_hat``."""
    scores = []
    for index, model in enumerate(models):
        df = model.transform(df).withColumnRenamed("tau_hat", f"_tau_{index}")
        scores.append(
            F.struct(
                F.lit(model.name).alias("model"),
                F.col(f"_tau_{index}").alias("tau_hat"),
            )
        )
    return df.select(*keep_cols, F.inline(F.array(*scores)))


def load_model(spark: SparkSession, path: str) -> UpliftModel:
    """Load a saved model of any ``UpliftModel`` subclass."""
    return _ModelReader().session(spark).load(path)


def _import_class(qualified_name: str) -> type:
    module, _, name = qualified_name.rpartition(".")
    return getattr(importlib.import_module(module), name)


class _ModelWriter(MLWriter):
    def __init__(self, model: UpliftModel) -> None:
        super().__init__()
        self.model = model

    def _save_part(self, part: Any, path: str) -> str:
        if isinstance(part, pa.Table):
            self.sparkSession.createDataFrame(part).write.parquet(path)
            return TABLE_PART
        part.write().save(path)
        return f"{type(part).__module__}.{type(part).__name__}"

    def saveImpl(self, path: str) -> None:
        model, spark = self.model, self.sparkSession
        save_tasks = {
            name: partial(self._save_part, part, f"{path}/parts/{name}")
            for name, part in model.parts.items()
        }
        metadata = {
            "name": model.name,
            "features": model.features,
            "parts": run_in_parallel(spark, save_tasks),
        }
        DefaultParamsWriter.saveMetadata(model, path, spark, metadata)


class _ModelReader(MLReader):
    def _load_part(self, part_type: str, path: str) -> Any:
        if part_type == TABLE_PART:
            return collect_model_table(self.sparkSession.read.parquet(path))
        return _import_class(part_type).load(path)

    def load(self, path: str) -> UpliftModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        load_tasks = {
            name: partial(self._load_part, part_type, f"{path}/parts/{name}")
            for name, part_type in metadata["parts"].items()
        }
        return _import_class(metadata["class"])(
            metadata["name"],
            metadata["features"],
            run_in_parallel(self.sparkSession, load_tasks),
        )
