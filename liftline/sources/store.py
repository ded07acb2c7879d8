"""Versioned storage for job outputs, with atomic commits so readers never see partial writes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftline.runtime import new_scratch_path
from liftline.sources import files

VERSION, PART = "version", "id_range"
FINISHED_MARKER = "_FINISHED"
APPENDED_MARKER = "_APPENDED"
SCHEMA_FILE = "_schema.json"
PIECES_FILE = "_pieces.json"
VALUE_FILE = "value.json"


class Store:
    """Named tables, JSON files and models under one root directory.

    Each write goes to a new directory ``<root>/<name>/version=<number>`` and is committed by its marker file. A rerun
    therefore supersedes the previous output for all readers, while an interrupted write leaves the previous output
    visible. Files are never overwritten or deleted. Only one job at a time may write to a given name.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store under the session's checkpoint directory."""
        return cls(spark, new_scratch_path(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        path = self.path(name)
        return [
            f"{path}/{entry}"
            for entry in files.list_directory(self.spark, path)
            if entry.startswith(f"{VERSION}=")
        ]

    def _finished_newest_first(self, name: str) -> Iterator[str]:
        return (
            path
            for path in reversed(self._versions(name))
            if self._is_marked(path, FINISHED_MARKER)
        )

    def _is_marked(self, version_dir: str, marker: str) -> bool:
        return files.exists(self.spark, f"{version_dir}/{marker}")

    def has(self, name: str) -> bool:
        return any(self._finished_newest_first(name))

    def latest(self, name: str) -> str:
        """Return the directory of the latest committed version."""
        for path in self._finished_newest_first(name):
            return path
        raise FileNotFoundError(f"No finished output in {self.path(name)}")

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield the directory for a new version, and commit it if the block succeeds."""
        last_version = max(
            (int(path.rpartition("=")[2]) for path in self._versions(name)), default=0
        )
        version_dir = f"{self.path(name)}/{VERSION}={last_version + 1:08d}"
        yield version_dir
        files.write_marker(self.spark, f"{version_dir}/{FINISHED_MARKER}")

    def write_json(self, name: str, value: Any) -> None:
        with self.publishing(name) as path:
            files.write_json(self.spark, f"{path}/{VALUE_FILE}", value)

    def read_json(self, name: str) -> Any:
        return files.read_json(self.spark, f"{self.latest(name)}/{VALUE_FILE}")

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a Parquet table and return a DataFrame that reads the new version."""
        with self.publishing(name) as path:
            self._write_parquet(path, df, partition_by)
        return self.read(name)

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Atomically append rows to a Parquet table."""
        with self.publishing(name) as path:
            self._write_parquet(path, rows, partition_by)
            files.write_marker(self.spark, f"{path}/{APPENDED_MARKER}")

    def amend(
        self, name: str, rows: DataFrame, partition_expr: Column, kept: Sequence[str]
    ) -> None:
        """Commit a version containing ``rows``, partitioned by ``partition_expr``, and the ``kept`` data directories."""
        with self.publishing(name) as path:
            rows.withColumn(PART, partition_expr).write.partitionBy(PART).parquet(path)
            new_dirs = [
                f"{path}/{entry}"
                for entry in files.list_directory(self.spark, path)
                if entry.startswith(PART)
            ]
            manifest = [
                data_dir.removeprefix(self.path(name))
                for data_dir in (*new_dirs, *kept)
            ]
            files.write_json(
                self.spark, f"{path}/{SCHEMA_FILE}", rows.schema.jsonValue()
            )
            files.write_json(self.spark, f"{path}/{PIECES_FILE}", manifest)

    def _write_parquet(
        self, path: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        rows.write.partitionBy(*partition_by).parquet(path)
        # Save the schema to preserve partition column types and keep empty tables readable.
        files.write_json(self.spark, f"{path}/{SCHEMA_FILE}", rows.schema.jsonValue())

    def pieces(self, name: str) -> list[str]:
        """Return a table's data directories, newest first.

        These come from the manifest if there is one, otherwise from the last full write and all later appends.
        """
        manifest_path = f"{self.latest(name)}/{PIECES_FILE}"
        if files.exists(self.spark, manifest_path):
            return [
                self.path(name) + relative_path
                for relative_path in files.read_json(self.spark, manifest_path)
            ]
        data_dirs = []
        for path in self._finished_newest_first(name):
            data_dirs.append(path)
            if not self._is_marked(path, APPENDED_MARKER):
                break
        return data_dirs

    def superseded(self, name: str) -> list[str]:
        """Return older version directories that the table no longer references, for a retention job to expire."""
        latest_dir = self.latest(name)
        referenced_dirs = {path.partition(f"/{PART}=")[0] for path in self.pieces(name)}
        return [
            path
            for path in self._versions(name)
            if path < latest_dir and path not in referenced_dirs
        ]

    def read(
        self, name: str, with_version: bool = False, pieces: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table, or only the data directories in ``pieces``. ``with_version`` adds each row's write version."""
        pieces = self.pieces(name) if pieces is None else pieces
        schema = StructType.fromJson(
            files.read_json(self.spark, f"{self.latest(name)}/{SCHEMA_FILE}")
        )
        if VERSION in map(str.lower, schema.names) and not with_version:
            # Prevent partition discovery from overriding the table's own version column.
            return reduce(
                DataFrame.union, map(self.spark.read.schema(schema).parquet, pieces)
            )
        schema.add(VERSION, "long")
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path(name))
            .parquet(*pieces)
        )
        return df.select(*(schema.names if with_version else schema.names[:-1]))
