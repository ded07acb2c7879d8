"""Tables partitioned by ID range, so an update reads and writes only the affected partitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftline.sources.store import PART, VERSION, Store

RANGE_BITS = 20
# Ranges are hashed into at most this many partitions, which bounds the directory count for any ID distribution.
MAX_PARTS = 4096
MAX_PIECES_PER_PART = 32


def _parse_partition_id(piece: str) -> int:
    return int(piece.rpartition("=")[2])


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table in a ``Store``, partitioned by ranges of the integer column ``id_col``."""

    store: Store
    name: str
    id_col: str

    def create(self, rows: DataFrame) -> None:
        """Create or replace the table. Input sorted by ID is written without a shuffle."""
        self.store.amend(self.name, rows, self._part(), kept=[])

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions covering the IDs in ``near``."""
        return self._read_parts(None if near is None else self._parts_of(near))

    def rewrite(
        self, near: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically rewrite the partitions covering the IDs in ``near`` by applying ``transform`` to their rows."""
        if partition_ids := self._parts_of(near):
            self._publish(
                transform(self._read_parts(partition_ids)), replaced=partition_ids
            )

    def _part(self) -> Column:
        return F.pmod(
            F.xxhash64(F.shiftright(F.col(self.id_col).cast("long"), RANGE_BITS)),
            MAX_PARTS,
        )

    def _parts_of(self, rows: DataFrame) -> set[int]:
        return {
            partition_id
            for (partition_id,) in rows.select(self._part()).distinct().collect()
        }

    def _pieces(self, parts: Collection[int] | None) -> list[str]:
        return [
            path
            for path in self.store.pieces(self.name)
            if parts is None or _parse_partition_id(path) in parts
        ]

    def _read_parts(self, parts: Collection[int] | None) -> DataFrame:
        return self.store.read(self.name, pieces=self._pieces(parts))

    def _publish(self, rows: DataFrame, replaced: Collection[int] = ()) -> None:
        retained_paths = [
            path
            for path in self.store.pieces(self.name)
            if _parse_partition_id(path) not in replaced
        ]
        rebalanced_df = (
            rows.withColumn(PART, self._part()).hint("rebalance", PART).drop(PART)
        )
        self.store.amend(self.name, rebalanced_df, self._part(), retained_paths)


@dataclass(frozen=True)
class KeyedTable(RangePartitionedTable):
    """A merge-on-read table for micro-batch upserts, keyed by ``id_col`` and ``other_keys``.

    An upsert appends only the changed rows, one per key. Reads return the latest row per key, ordered by the ``newest``
    columns (write version by default), so replaying a batch is idempotent. A partition is compacted once it has more
    than ``MAX_PIECES_PER_PART`` data directories.
    """

    other_keys: Sequence[str] = ()
    newest: Sequence[str] = (VERSION,)

    def upsert(self, rows: DataFrame) -> None:
        self._publish(rows)
        dir_counts = Counter(map(_parse_partition_id, self.store.pieces(self.name)))
        if to_compact := {
            partition_id
            for partition_id, count in dir_counts.items()
            if count > MAX_PIECES_PER_PART
        }:
            self._publish(self._read_parts(to_compact), replaced=to_compact)

    def _read_parts(self, parts: Collection[int] | None) -> DataFrame:
        history_df = self.store.read(
            self.name, with_version=True, pieces=self._pieces(parts)
        )
        latest_row = F.max_by(
            F.struct(*history_df.drop(VERSION).columns), F.struct(*self.newest)
        )
        return (
            history_df.groupBy(self.id_col, *self.other_keys)
            .agg(latest_row.alias("row"))
            .select("row.*")
        )
