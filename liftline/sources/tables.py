"""Access to the standard tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftline.functions.values import is_binary
from liftline.operators.validation import usable_units
from liftline.sources.experiment import load_experiment


@dataclass(frozen=True)
class Tables:
    """The tables in ``folder``, plus derived views shared by several queries."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def _experiment(self) -> DataFrame:
        return load_experiment(self.spark, self.path("trial_units"))

    def units(self) -> DataFrame:
        """Return all experiment rows, including invalid ones."""
        return self._experiment

    def usable_units(self, *cohorts: str) -> DataFrame:
        """Return the units with finite features and binary flags, optionally filtered to the given cohorts."""
        units_df = usable_units(self.units())
        return units_df.where(F.col("cohort").isin(*cohorts)) if cohorts else units_df

    def predictions_with(self, *flag_cols: str) -> DataFrame:
        """Join the base predictions to the given unit flags, keeping only units whose flags are 0 or 1."""
        units_df = (
            self.units().where(is_binary(*flag_cols)).select("unit_id", *flag_cols)
        )
        return self.read("base_predictions").join(units_df, "unit_id")

    def prospects(self) -> DataFrame:
        """Return the prospects available for targeting, deduplicated by ``prospect_id``."""
        return self.read("prospects").dropDuplicates(["prospect_id"])
