"""Ingestion of CSV exports whose headers differ from file to file.

Spark's CSV reader maps the columns of all files by position. Exports may reorder, pad, add or omit columns, so
they are read as text (``file_id``, ``line_no``, ``line``) and each line is parsed against its own file's header.
Fields are split on every comma; quoting is not supported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftline.operators.joins import broadcast_if_small, lookup_join
from liftline.runtime import materialize
from liftline.settings import Roles
from liftline.sources.store import Store

TABLE = "exports"
# Status values for header lines and data lines, respectively.
ACCEPTED, REJECTED = "accepted", "rejected"
LOADED = "loaded"
SKIPPED = "skipped"
QUARANTINED = "quarantined"

DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def read_lines(
    spark: SparkSession, input_dir: str, loaded_into: Store | None = None
) -> DataFrame:
    """Read a directory's files as lines, with the file path as ``file_id`` and a 1-based ``line_no``.

    Files already accepted by the ``loaded_into`` store are skipped. Large files are read in parallel blocks. The scan
    is checkpointed because a second scan could split the files differently and change the line numbering.
    """
    lines_df = spark.read.text(input_dir).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    if loaded_into is not None and loaded_into.has(TABLE):
        accepted_df = _read_by_status(loaded_into, ACCEPTED).select("file_id")
        lines_df = lines_df.join(
            broadcast_if_small(accepted_df), "file_id", "left_anti"
        )
    lines_df = materialize(lines_df)
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_id").orderBy("block")
    )
    offsets_df = materialize(
        lines_df.groupBy("file_id", "block").agg(
            (running_count - F.max("row")).alias("shift")
        )
    )
    joined_df = lines_df.join(broadcast_if_small(offsets_df), ["file_id", "block"])
    return joined_df.select(
        "file_id", (F.col("row") + F.col("shift")).alias("line_no"), "line"
    )


def _parse_headers(lines_df: DataFrame, roles: Roles) -> DataFrame:
    """Return each file's header line number, missing and extra columns, and required column positions."""
    required = F.lit(list(roles.required))
    names = F.col("names")
    headers_df = lines_df.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"),
        F.transform(
            F.split(F.min_by("line", "line_no"), ","), lambda name: F.trim(name)
        ).alias("names"),
        (F.count("*") - 1).alias("n_lines"),
    )
    return headers_df.withColumns(
        {
            "missing_columns": F.array_join(F.array_except(required, names), ","),
            "extra_columns": F.array_join(
                F.filter(names, lambda name: ~F.array_contains(required, name)), ","
            ),
            "n_fields": F.size(names),
            "positions": F.transform(
                required, lambda name: (F.array_position(names, name) - 1).cast("int")
            ),
        }
    )


def validate_headers(lines_df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Report whether each file has all required columns, along with its missing and extra columns and data line count."""
    is_accepted = (F.col("missing_columns") == "").alias("accepted")
    return _parse_headers(lines_df, roles).select(
        "file_id", is_accepted, "missing_columns", "extra_columns", "n_lines"
    )


def _parse_feature(text: Column) -> Column:
    """Parse a double. Empty fields become null; malformed ones become infinity, so they are rejected like overflows."""
    return (
        F.when(text == "", None)
        .when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        .otherwise(math.inf)
    )


def _parse_flag(text: Column) -> Column:
    return F.when(text == "0", 0).when(text == "1", 1)


def _validate_lines(
    lines_df: DataFrame, layouts_df: DataFrame, roles: Roles
) -> DataFrame:
    """Assign each line a ``status``, with typed values if it loads, or its raw text and any error ``reason`` if not.

    Only the header line of a rejected file is returned.
    """
    is_header = F.col("line_no") == F.col("header_no")
    has_required_cols = F.col("missing_columns") == ""
    is_blank = F.trim("line") == ""
    n_features = len(roles.features)
    parsed_df = (
        lookup_join(lines_df, layouts_df, "file_id")
        .where(is_header | has_required_cols)
        .withColumn("fields", F.split("line", ","))
        .withColumn(
            "texts",
            F.transform(
                "positions", lambda position: F.trim(F.get("fields", position))
            ),
        )
        .withColumn(
            "features", F.transform(F.slice("texts", 1, n_features), _parse_feature)
        )
        .withColumn(
            "flags",
            F.transform(
                F.slice("texts", n_features + 1, len(roles.flags)), _parse_flag
            ),
        )
    )
    reason = (
        F.when(
            ~has_required_cols,
            F.concat(
                F.lit("missing columns: "),
                F.regexp_replace("missing_columns", ",", ", "),
            ),
        )
        .when(is_header | is_blank, None)
        .when(F.size("fields") != F.col("n_fields"), "wrong_field_count")
        .when(F.exists("flags", lambda flag: flag.isNull()), "bad_flag")
        .when(
            F.exists("features", lambda value: F.abs(value) == math.inf), "bad_feature"
        )
    )
    status = (
        F.when(~has_required_cols, REJECTED)
        .when(is_header, ACCEPTED)
        .when(is_blank, SKIPPED)
        .when(F.col("reason").isNull(), LOADED)
        .otherwise(QUARANTINED)
    )
    is_loaded = F.col("status") == LOADED
    return (
        parsed_df.withColumn("reason", reason)
        .withColumn("status", status)
        .withColumns(
            {name: F.when(is_loaded, F.col(name)) for name in ("features", "flags")}
        )
        .select(
            "file_id",
            "line_no",
            *(
                F.get("features", index).alias(name)
                for index, name in enumerate(roles.features)
            ),
            *(
                F.get("flags", index).alias(name)
                for index, name in enumerate(roles.flags)
            ),
            F.when(~is_loaded, F.col("line")).alias("line"),
            "reason",
            "status",
        )
    )


def load_exports(
    lines_df: DataFrame, store: Store, roles: Roles = Roles()
) -> DataFrame:
    """Load the files that ``store`` has not yet accepted, and return all rows loaded so far.

    Valid rows, quarantined lines and file statuses are written to one table, partitioned by status, in one atomic
    append. An interrupted or repeated run therefore never loads a file twice, and a rejected file can be resubmitted.
    """
    headers_df = _parse_headers(lines_df, roles)
    is_first_load = not store.has(TABLE)
    if not is_first_load:
        headers_df = headers_df.join(
            _read_by_status(store, ACCEPTED), "file_id", "left_anti"
        )
    layouts_df = materialize(
        headers_df.select(
            "file_id", "header_no", "missing_columns", "n_fields", "positions"
        )
    )
    if is_first_load or not layouts_df.isEmpty():
        store.append(
            TABLE, _validate_lines(lines_df, layouts_df, roles), partition_by=["status"]
        )
    return loaded_rows(store, roles)


def loaded_rows(store: Store, roles: Roles = Roles()) -> DataFrame:
    """Return the typed rows loaded from all accepted files."""
    return _read_by_status(store, LOADED).select("file_id", *roles.required)


def quarantined_lines(store: Store) -> DataFrame:
    """Return the lines of accepted files that failed validation, with the reason."""
    return _read_by_status(store, QUARANTINED).select(
        "file_id", "line_no", "line", "reason"
    )


def rejected_files(store: Store) -> DataFrame:
    """Return the rejected files that have not since been accepted, with their missing columns."""
    rejected_df = (
        _read_by_status(store, REJECTED).select("file_id", "reason").distinct()
    )
    return rejected_df.join(_read_by_status(store, ACCEPTED), "file_id", "left_anti")


def _read_by_status(store: Store, status: str) -> DataFrame:
    return store.read(TABLE).where(F.col("status") == status)
