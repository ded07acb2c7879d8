"""Treatment effect estimators and their components, implemented as Spark ML estimators and models."""

from liftline.models.base import NotFittedError, UpliftLearner, UpliftModel, load_model
from liftline.models.causal_forest import CausalForest

__all__ = [
    "CausalForest",
    "NotFittedError",
    "UpliftLearner",
    "UpliftModel",
    "load_model",
]
