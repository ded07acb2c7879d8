"""Build Spark ML models from externally fitted parameters using the Spark ML persistence format."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from liftline.sources.files import temporary_folder, write_bytes


def metadata(
    spark: SparkSession,
    kind: type,
    uid_prefix: str,
    params: Mapping[str, object],
    **sizes: int,
) -> str:
    """Build the metadata JSON that Spark ML saves with a model of class ``kind``."""
    class_name = (
        f"{kind.__module__.replace('pyspark', 'org.apache.spark')}.{kind.__name__}"
    )
    base_metadata = {
        "class": class_name,
        "uid": uid_prefix + uuid.uuid4().hex,
        "timestamp": 0,
        "sparkVersion": spark.version,
    }
    return json.dumps(
        base_metadata | {"paramMap": params, "defaultParamMap": {}, **sizes}
    )


def load(
    spark: SparkSession, kind: type, metadata_json: str, tables: Mapping[str, DataFrame]
) -> Model:
    """Write the metadata and small model tables to a temporary directory, then load them as a Spark ML model."""
    with temporary_folder(spark, "model") as model_dir:
        write_bytes(spark, f"{model_dir}/metadata/part-00000", metadata_json.encode())
        for name, df in tables.items():
            df.coalesce(1).write.parquet(f"{model_dir}/{name}")
        return kind.read().session(spark).load(model_dir)
