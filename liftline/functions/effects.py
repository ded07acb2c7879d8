"""Formulas that combine base model predictions into effect estimates (Künzel et al. 2019; Nie and Wager 2021).

``mu0`` and ``mu1`` are the outcome probabilities without and with treatment, and ``propensity`` is the probability of
being treated. A result is null if any prediction its formula uses is not finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftline.functions.values import to_column, finite_or_null


def response_difference(mu1: Column | str, mu0: Column | str) -> Column:
    """Estimate the effect as the difference between the two predicted outcomes."""
    return finite_or_null(mu1) - finite_or_null(mu0)


def counterfactual(treatment_col: str, mu0: Column | str, mu1: Column | str) -> Column:
    """Return the predicted outcome for the arm the unit was not assigned to."""
    return finite_or_null(
        F.when(F.col(treatment_col) == 1, to_column(mu0)).otherwise(to_column(mu1))
    )


def imputed_effect(
    treatment_col: str, outcome_col: str, counterfactual_pred: Column | str
) -> Column:
    """Return the treated minus the untreated outcome, imputing the unobserved one with ``counterfactual_pred``."""
    observed = F.col(outcome_col)
    predicted = to_column(counterfactual_pred)
    return F.when(F.col(treatment_col) == 1, observed - predicted).otherwise(
        predicted - observed
    )


def blended_effect(
    propensity: Column | str, tau_control: Column | str, tau_treated: Column | str
) -> Column:
    """Return the propensity-weighted average of the two arms' effect regressions.

    The propensity weights the control arm's regression: where most units are treated, its targets were imputed by
    the better-trained response model.
    """
    weight = finite_or_null(propensity)
    return weight * finite_or_null(tau_control) + (1 - weight) * finite_or_null(
        tau_treated
    )


def doubly_robust_effect(
    treatment_col: str, outcome_col: str, propensity: str, mu0: str, mu1: str
) -> Column:
    """Return the doubly robust (AIPW) pseudo-outcome, a noisy estimate of the unit's effect.

    It is unbiased if either the propensity or the response models are correct (Robins, Rotnitzky and Zhao 1994), and
    null unless the propensity lies strictly between 0 and 1.
    """
    t = F.col(treatment_col)
    y = F.col(outcome_col)
    p = F.col(propensity)
    correction = F.try_divide(t * (y - F.col(mu1)), p) - F.try_divide(
        (1 - t) * (y - F.col(mu0)), 1 - p
    )
    return F.when((p > 0) & (p < 1), response_difference(mu1, mu0) + correction)


def expected_outcome(
    propensity: Column | str, mu0: Column | str, mu1: Column | str
) -> Column:
    """Return the outcome probability marginalised over treatment assignment."""
    weight = finite_or_null(propensity)
    return weight * finite_or_null(mu1) + (1 - weight) * finite_or_null(mu0)
