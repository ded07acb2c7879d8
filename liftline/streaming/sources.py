"""Streaming Parquet sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.settings import Roles
from liftline.sources import files

SCORE_UPDATES_SCHEMA = (
    "update_id long, prospect_id long, scored_at timestamp, cate double, p_response double, lottery double, "
    "withdrawn boolean"
)


def units_schema(roles: Roles = Roles()) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in roles.column_types.items()
    )


def prospects_schema(roles: Roles = Roles()) -> str:
    features = ", ".join(f"`{name}` double" for name in roles.features)
    return f"prospect_id long, campaign_id long, seen_at timestamp, outcome_value double, {features}"


def reports_schema(roles: Roles = Roles()) -> str:
    return f"report_id long, `{roles.unit_id}` long, outcome string, occurred_at timestamp, received_at timestamp"


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a streaming DataFrame."""
    if files.is_file(spark, path):
        # The file source treats a plain path as a directory, but accepts a glob that matches a single file.
        directory, separator, filename = path.rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)
