"""Treatment-effect analytics for randomised experiments, on Spark."""

import sys

from pyspark import cloudpickle

from liftline.settings import Boosting, Forest, Learner, Policy, Roles, Settings

__all__ = ["Boosting", "Forest", "Learner", "Policy", "Roles", "Settings"]

# Pickle the NumPy helpers used inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
