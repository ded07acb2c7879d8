"""Predefined queries over a data directory containing the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame; queries that train tree models also take
``settings`` for the seed and hyperparameters. All output is written to a new ``Store.scratch``; call the
underlying operator or job to configure the column roles or output directory. Queries with an exact DuckDB
equivalent have reference SQL in ``sql/<query>.sql``, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from liftline.queries import (
    evaluation,
    exploration,
    loading,
    modelling,
    preparation,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in (
            loading,
            preparation,
            exploration,
            modelling,
            evaluation,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def duckdb_sql() -> dict[str, str]:
    """Return the equivalent DuckDB SQL, keyed by query name. The SQL expects views named after the tables."""
    sql_files = (resources.files(__package__) / "sql").iterdir()
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), file.read_text(encoding="utf-8"))
            for file in sql_files
        )
    )
