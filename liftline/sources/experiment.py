"""Reading an experiment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftline.operators.sampling import subsample
from liftline.operators.validation import require_columns
from liftline.runtime import materialize
from liftline.settings import TRAIN, Roles, Settings
from liftline.sources import csv_exports, files
from liftline.sources.store import Store


def _read_source(
    spark: SparkSession, path: str, roles: Roles, file_format: str
) -> DataFrame:
    if file_format == "exports":
        return csv_exports.loaded_rows(Store(spark, path), roles)
    train_paths = (f"{path}/{TRAIN}", f"{path}/{TRAIN}.{file_format}")
    source_path = next(
        (train_path for train_path in train_paths if files.exists(spark, train_path)),
        path,
    )
    if file_format != "csv":
        return spark.read.load(source_path, file_format)
    raw_df = spark.read.csv(source_path, header=True, enforceSchema=False)
    column_types = {
        name: dtype
        for name, dtype in roles.column_types.items()
        if name in raw_df.columns
    }
    return raw_df.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in column_types.items()}
    )


def load_experiment(
    spark: SparkSession,
    path: str,
    settings: Settings = Settings(),
    file_format: str = "parquet",
) -> DataFrame:
    """Read an experiment, validate its required columns and subsample it if configured.

    Raises an error listing all missing feature and flag columns; extra columns are kept. If ``path`` is a directory of
    named splits, the ``train`` split is read. If the ID column is missing, monotonically increasing IDs are generated,
    so random sampling then depends on the file layout.

    ``file_format`` can be any format Spark reads. CSV files must all have the same header, and unparseable fields
    become null. Ingest files with differing headers through ``csv_exports`` first, then use the ``exports`` format to
    read that job's output directory.
    """
    roles = settings.roles
    units_df = require_columns(
        _read_source(spark, path, roles, file_format), roles.required
    )
    if roles.unit_id not in units_df.columns:
        units_df = materialize(
            units_df.withColumn(roles.unit_id, F.monotonically_increasing_id())
        )
    if settings.subsample_size is not None:
        units_df = subsample(
            units_df, settings.subsample_size, roles.unit_id, settings.seed
        )
    return units_df


def get_source_fingerprint(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> object:
    """Return a fingerprint of the input to ``load_experiment``, so jobs can detect changes before resuming."""
    return (
        Store(spark, path).pieces(csv_exports.TABLE)
        if file_format == "exports"
        else files.fingerprint(spark, path)
    )
