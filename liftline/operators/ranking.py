"""Exact ranks, order statistics and running sums for groups of any size.

A window partitioned by group sorts the whole group in one task. This module first splits the sort order into range
buckets (the ``slab`` column), so that a large group, or a large block of ties, is spread over many tasks. One
aggregation computes each bucket's size and sums, which determine its row offset. Most queries then only need to
shuffle and sort the few buckets that contain a cutoff.

A row's bucket is a pure function of the row, so the assignment is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from liftline.functions.values import to_column
from liftline.operators.joins import fits_broadcast
from liftline.operators.slabs import PilotSample, with_range_buckets
from liftline.runtime import materialize

PILOT_FRACTION = 1 / 64

GroupRanksFn = Callable[[Column], Sequence[Column]]
RankToTileFn = Callable[[Column, Column], Column]


class Ranking:
    """A ranking of ``rows`` in ascending order of ``key`` and then ``tie_breaker``, within each ``by`` group.

    Key and tie-breaker together must be unique within a group, and neither they nor the group columns may be null.
    ``sums`` names the numeric columns to sum. ``rows`` is scanned several times, so materialize it first if it is more
    than a table scan. A caller that knows the key distribution can pass ``slab``, an integer bucket id that is
    non-decreasing in sort order, to skip the two sampling scans. Passing a ``pilot`` sample also skips them.

    In the results, ``rank`` is the 1-based rank and ``n`` is the group size.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Column | str,
        tie_breaker: str | None = None,
        *,
        by: Sequence[str] = (),
        sums: Sequence[str] = (),
        slab: Column | None = None,
        pilot: PilotSample | None = None,
    ) -> None:
        self.by, self.sums = list(by), list(sums)
        self._columns = rows.columns
        self._order = ["_key", tie_breaker] if tie_breaker else ["_key"]
        if slab is None:
            key = to_column(key).cast("double")
            self._rows = with_range_buckets(
                rows.withColumn("_key", key), key, tie_breaker, by, pilot
            )
        else:
            self._rows = rows.withColumns({"_key": to_column(key), "slab": slab})
        self.slabs = materialize(self._summarise_slabs())
        # There are at most MAX_SLABS buckets, but many small groups can share one, so the summary can still be large.
        self._slabs_are_few = not self.by or fits_broadcast(self.slabs)

    @classmethod
    def of_columns(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        tie_breaker: str,
        sums: Sequence[str] = (),
    ) -> Ranking:
        """Rank the non-null ``value``s of several columns at once, grouped by column ``name``.

        Bucket boundaries come from a pilot sample taken in one scan, before the unpivot multiplies the row count.
        """

        def to_long_format(df: DataFrame) -> DataFrame:
            return df.unpivot(
                [tie_breaker, *sums], list(columns), "name", "value"
            ).where(F.isnotnull("value"))

        sample = materialize(
            rows.select(tie_breaker, *sums, *columns).sample(PILOT_FRACTION, seed=0)
        )
        pilot = PilotSample(to_long_format(sample), PILOT_FRACTION)
        return cls(
            to_long_format(rows),
            "value",
            tie_breaker,
            by=["name"],
            sums=sums,
            pilot=pilot,
        )

    def _summarise_slabs(self) -> DataFrame:
        """Return one summary row per group and bucket.

        Each row has the bucket's ``size``, ``last_key`` and row ``offset``, the group size ``n``, and each sum over
        the bucket, the preceding rows and the whole group (prefixed ``slab_``, ``before_`` and ``total_``).
        """
        totals = self._rows.groupBy(*self.by, "slab").agg(
            F.count("*").alias("size"),
            F.max("_key").alias("last_key"),
            *(F.sum(name).alias(f"slab_{name}") for name in self.sums),
        )
        # Each window partition has one row per bucket, so at most MAX_SLABS rows regardless of group size.
        ordered_window = Window.partitionBy(*self.by).orderBy("slab")
        group_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        derived = {
            "offset": F.zeroifnull(F.sum("size").over(preceding_window)),
            "n": F.sum("size").over(group_window),
        }
        for name in self.sums:
            derived[f"before_{name}"] = F.zeroifnull(
                F.sum(f"slab_{name}").over(preceding_window)
            )
            derived[f"total_{name}"] = F.sum(f"slab_{name}").over(group_window)
        return totals.withColumns(derived)

    def _per_slab(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint if ``self.slabs`` is small enough. ``df`` must have no more rows than ``self.slabs``."""
        return F.broadcast(df) if self._slabs_are_few else df

    def rows_of(self, buckets: DataFrame, *extra_cols: Column) -> DataFrame:
        """Rank the rows in ``buckets``, a subset of ``self.slabs``.

        Adds ``slab``, ``rank``, ``n``, and the running and group totals of each sum (``running_`` and ``total_``).
        """
        keys = [*self.by, "slab"]
        window = (
            Window.partitionBy(*keys)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._rows.join(self._per_slab(buckets), keys).select(
            *self._columns,
            "slab",
            (F.col("offset") + F.row_number().over(window)).alias("rank"),
            "n",
            *(
                (F.col(f"before_{name}") + F.sum(name).over(window)).alias(
                    f"running_{name}"
                )
                for name in self.sums
            ),
            *(f"total_{name}" for name in self.sums),
            *extra_cols,
        )

    def all(self) -> DataFrame:
        """Return every row with its rank and running sums."""
        return self.rows_of(self.slabs)

    def with_mid_ranks(self) -> DataFrame:
        """Return the result of ``all`` plus ``mid_rank``, the average rank of the rows with the same key.

        Ties within a bucket are resolved locally. A block of ties that spans buckets must include some bucket's last
        key, so there is at most one such block per bucket, and its mid-rank is computed from counts alone.
        """
        key = F.col("_key")
        tie_keys = [*self.by, "last_key"]
        tie_counts = (
            self._rows.withColumn("last_key", key)
            .join(self._per_slab(self.slabs), tie_keys, "left_semi")
            .groupBy(*tie_keys, "slab")
            .count()
            .join(self._per_slab(self.slabs.drop("last_key")), [*self.by, "slab"])
        )
        block_offset = F.min_by(
            F.col("offset") + F.col("size") - F.col("count"), "slab"
        )
        block_ranks = tie_counts.groupBy(*tie_keys).agg(
            (block_offset + (F.sum("count") + 1) / 2).alias("_block_rank")
        )

        key_window = Window.partitionBy(*self.by, "slab").orderBy(key)
        bucket_mid_rank = (
            F.col("offset")
            + (F.rank().over(key_window) + F.count("*").over(key_window)) / 2
        )
        return (
            self.rows_of(
                self.slabs, key.alias("last_key"), bucket_mid_rank.alias("mid_rank")
            )
            .join(self._per_slab(block_ranks), tie_keys, "left")
            .withColumn("mid_rank", F.coalesce("_block_rank", "mid_rank"))
            .drop("last_key", "_block_rank")
        )

    def top(self, limit: Column | int) -> DataFrame:
        """Return the first ``limit`` rows of each group. The limit may be an expression over the group columns."""
        return self.rows_of(self.slabs.where(F.col("offset") < limit)).where(
            F.col("rank") <= limit
        )

    def at(self, ranks_fn: GroupRanksFn, weight: str | None = None) -> DataFrame:
        """Return each group's rows at the ranks ``ranks_fn(n)``, with the ``position`` of each rank in that list.

        ``weight`` may name one of the ``sums`` to use as a frequency weight, both in the ranks and in ``n``.
        """
        if weight:
            n, offset, size, last_rank = (
                F.col(f"{prefix}_{weight}")
                for prefix in ("total", "before", "slab", "running")
            )
        else:
            n, offset, size, last_rank = map(F.col, ("n", "offset", "size", "rank"))
        first_rank = last_rank - to_column(weight or 1) + 1
        target_ranks = F.col("_wanted")
        buckets = self.slabs.withColumn("_wanted", F.array(*ranks_fn(n)))
        return (
            self.rows_of(
                buckets.where(
                    F.exists(
                        target_ranks,
                        lambda rank: rank.between(offset + 1, offset + size),
                    )
                ),
                target_ranks,
            )
            .select("*", F.posexplode(target_ranks).alias("position", "_rank"))
            .where(F.col("_rank").between(first_rank, last_rank))
            .drop("_wanted", "_rank")
        )

    def tiles(self, tile_fn: RankToTileFn) -> DataFrame:
        """Return the ``size`` and sums per group and ``tile_fn(rank, n)``, which must be non-decreasing in rank.

        A bucket contained in one tile contributes its precomputed totals; only buckets that span tiles are sorted.
        """
        first_tile = tile_fn(F.col("offset") + 1, F.col("n"))
        last_tile = tile_fn(F.col("offset") + F.col("size"), F.col("n"))
        single_tile_buckets = self.slabs.where(first_tile == last_tile).select(
            *self.by,
            "n",
            first_tile.alias("tile"),
            "size",
            *(F.col(f"slab_{name}").alias(name) for name in self.sums),
        )
        boundary_rows = self.rows_of(self.slabs.where(first_tile != last_tile)).select(
            *self.by,
            "n",
            tile_fn(F.col("rank"), F.col("n")).alias("tile"),
            F.lit(1).alias("size"),
            *self.sums,
        )
        return (
            single_tile_buckets.unionByName(boundary_rows)
            .groupBy(*self.by, "n", "tile")
            .agg(*(F.sum(name).alias(name) for name in ("size", *self.sums)))
        )

    def prefixes(self, depths: Sequence[int]) -> DataFrame:
        """Return the ``size`` and sums of the first ``depth`` rows (or all, if fewer) for each group and ``depth``."""
        depths = sorted(set(depths))
        tiles = self.tiles(
            lambda rank, _: sum((rank > depth).cast("int") for depth in depths)
        )
        in_prefix = F.col("tile") <= F.col("position")
        return (
            tiles.select(
                "*",
                F.posexplode(F.lit(depths).cast("array<long>")).alias(
                    "position", "depth"
                ),
            )
            .groupBy(*self.by, "depth")
            .agg(
                *(
                    F.sum(F.when(in_prefix, F.col(name)).otherwise(0)).alias(name)
                    for name in ("size", *self.sums)
                )
            )
        )


def with_tiles(
    rows: DataFrame,
    keys: Mapping[str, Column],
    tie_breaker: str,
    end_ranks_fn: GroupRanksFn,
) -> DataFrame:
    """Add a 1-based tile column for each named ascending sort key. Null keys get a null tile.

    ``end_ranks_fn(n)`` lists the last rank of each tile except the final one. Only the rows at those ranks are
    collected, so assigning tiles for many keys at once is a projection, with no shuffle.
    """
    rows = rows.withColumns({name: key.cast("double") for name, key in keys.items()})
    ranking = Ranking.of_columns(rows, list(keys), tie_breaker)
    # A tile with an end rank below 1 is empty; every row belongs to a later tile.
    is_empty = F.array(*end_ranks_fn(F.col("n")))[F.col("position")] < 1
    tile_ends = (
        ranking.at(lambda n: [F.greatest(F.lit(1), rank) for rank in end_ranks_fn(n)])
        .select(
            "name", "value", F.col(tie_breaker).alias("id"), is_empty.alias("is_empty")
        )
        .collect()
    )
    tiles = {
        name: _assign_tile(
            name, tie_breaker, [end for end in tile_ends if end["name"] == name]
        )
        for name in keys
    }
    return rows.withColumns(tiles)


def _assign_tile(key: str, tie_breaker: str, tile_ends: Sequence[Row]) -> Column:
    """Return the row's tile number: one plus the number of ``tile_ends`` that sort before it."""
    value, row_id = F.col(key), F.col(tie_breaker)
    boundaries = [
        F.struct(F.lit(end["value"]), F.lit(end["id"]))
        for end in tile_ends
        if not end["is_empty"]
    ]
    # An array keeps the generated code short. Inlined comparisons for many keys grow too large for the JIT.
    preceding_boundaries = F.filter(
        F.array(*boundaries).cast("array<struct<value: double, id: long>>"),
        lambda end: (value > end["value"])
        | ((value == end["value"]) & (row_id > end["id"])),
    )
    return F.when(
        value.isNotNull(),
        1 + len(tile_ends) - len(boundaries) + F.size(preceding_boundaries),
    )
