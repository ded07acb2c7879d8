"""Study configuration: column roles, model hyperparameters and budgets."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")
# Every task holds the model in memory. This limit is about 40x the number of splits in 48 full trees of depth 10.
MAX_MODEL_ROWS = 2_000_000


@dataclass(frozen=True)
class Roles:
    """Mapping from roles to column names in the experiment table. IDs must be unique integers."""

    unit_id: str = "unit_id"
    features: tuple[str, ...] = tuple(f"f{i}" for i in range(12))
    # Long-tailed features, which are shifted and log-transformed before modeling.
    skewed: tuple[str, ...] = ("f1", "f3", "f4", "f5", "f7", "f8", "f9", "f10", "f11")
    treatment: str = "treatment"
    outcome: str = "visit"
    secondary_outcome: str = "conversion"
    cohort: str = "cohort"
    campaign: str = "campaign_id"
    assigned_at: str = "assigned_at"

    def __post_init__(self) -> None:
        object.__setattr__(self, "features", tuple(self.features))
        object.__setattr__(self, "skewed", tuple(self.skewed))
        unknown_features = [name for name in self.skewed if name not in self.features]
        if unknown_features:
            raise ValueError(
                f"Skewed columns must be features, but these are not: {', '.join(unknown_features)}"
            )

    @property
    def outcomes(self) -> tuple[str, str]:
        return (self.outcome, self.secondary_outcome)

    @property
    def flags(self) -> tuple[str, ...]:
        """The binary (0/1) columns."""
        return (self.treatment, *self.outcomes)

    @property
    def required(self) -> tuple[str, ...]:
        """The columns required in every experiment input, in canonical order."""
        return (*self.features, *self.flags)

    @property
    def column_types(self) -> dict[str, str]:
        """The Spark type of every column that has a role, in canonical order."""
        types = {
            self.unit_id: "long",
            self.campaign: "long",
            self.assigned_at: "timestamp",
            self.cohort: "string",
        }
        return (
            types
            | dict.fromkeys(self.features, "double")
            | dict.fromkeys(self.flags, "int")
        )

    def for_secondary_outcome(self) -> Roles:
        """Return a copy with the outcomes swapped, to model or evaluate the secondary outcome."""
        return replace(
            self, outcome=self.secondary_outcome, secondary_outcome=self.outcome
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted tree hyperparameters for the response, propensity and imputed-effect models."""

    rounds: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    bins: int = 256


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for the causal forest and the random forests that residualize its inputs.

    Setting ``error_groups`` above 1 stores separate leaf sums for that many random groups of units. These are used to
    compute standard errors, and the leaf table grows by the same factor. The units are randomly split in half
    ``halvings`` times, and each half determines the splits for its own subset of the trees.
    """

    trees: int = 48
    depth: int = 10
    min_leaf_size: int = 450
    bins: int = 64
    error_groups: int = 1
    halvings: int = 3

    def __post_init__(self) -> None:
        if self.trees < 2 or self.halvings < 1:
            raise ValueError(
                "An honest forest needs a halving and at least two trees, one for each half of the units"
            )
        # A tree has up to 2**depth leaves with a row per error group, and twice as many nodes.
        max_rows = self.trees * 2**self.depth * max(self.error_groups, 2)
        if max_rows > MAX_MODEL_ROWS:
            raise ValueError(
                f"This forest could grow to {max_rows:,} rows, and a model may have {MAX_MODEL_ROWS:,}; "
                "use fewer trees, levels or error groups"
            )


@dataclass(frozen=True)
class Policy:
    """Targeting policy: budget, cost per contact and value per incremental outcome."""

    budget: float = 10_000
    cost_per_contact: float = 0.18
    value_per_outcome: float = 1

    def __post_init__(self) -> None:
        if not 0 < self.cost_per_contact < math.inf:
            raise ValueError(
                f"The cost of a contact must be finite and above 0, not {self.cost_per_contact}"
            )
        if not 0 <= self.budget < math.inf:
            raise ValueError(
                f"The budget must be finite and at least 0, not {self.budget}"
            )

    @property
    def n_targeted(self) -> int:
        """The number of contacts the budget covers."""
        return math.floor(self.budget / self.cost_per_contact)


@dataclass(frozen=True)
class Learner:
    """Configuration for one estimator: its ``name``, ``kind`` and overrides of the study's hyperparameters."""

    name: str
    kind: str
    boosting: Boosting | None = None
    regression: Boosting | None = None
    forest: Forest | None = None

    def applied_to(self, settings: Settings) -> Settings:
        overrides = {
            "boosting": self.boosting,
            "regression": self.regression,
            "forest": self.forest,
        }
        return replace(
            settings,
            **{section: params for section, params in overrides.items() if params},
        )


def _parse_sections(config: Mapping[str, Any]) -> dict[str, Any]:
    types = {
        "roles": Roles,
        "boosting": Boosting,
        "regression": Boosting,
        "forest": Forest,
        "policy": Policy,
    }
    return {
        key: types[key](**value) if key in types and value is not None else value
        for key, value in config.items()
    }


@dataclass(frozen=True)
class Settings:
    """Top-level study configuration.

    ``subsample_size`` downsamples the units used for exploration and preparation, and is off by default.
    ``keep_cohorts`` uses the table's existing train/val/test column instead of a new stratified split. ``boosting``
    configures classifiers, and also regressors unless ``regression`` is set. ``learners`` replaces the four default
    learners. ``concurrent_fits`` limits how many tree models are fitted at once; each fit caches its training data
    while it runs.
    """

    roles: Roles = Roles()
    seed: int = 42
    subsample_size: int | None = None
    keep_cohorts: bool = False
    test_share: float = 0.2
    val_share: float = 0.1
    qini_bins: int = 100
    boosting: Boosting = Boosting()
    regression: Boosting | None = None
    forest: Forest = Forest()
    learners: tuple[Learner, ...] = ()
    concurrent_fits: int = 6
    policy: Policy = Policy()

    def __post_init__(self) -> None:
        if self.concurrent_fits < 1:
            raise ValueError(
                f"At least one fit must be allowed to run, not {self.concurrent_fits}"
            )

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from a nested mapping, such as parsed JSON. Missing keys use their defaults."""
        learners = tuple(
            Learner(**_parse_sections(learner))
            for learner in config.get("learners", ())
        )
        return cls(**_parse_sections(config) | {"learners": learners})
