"""Join helpers that handle key skew and check a table's size before broadcasting it."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.functions.values import any_of
from liftline.runtime import literal_table, materialize

MAX_BROADCAST_BYTES = 64 * 2**20
FIELD_BYTES = 8
SALT_RESOLUTION = 4096
STRETCH_BITS, MAX_STRETCHES = 24, 32


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast limit. Assumes scalars and numeric arrays."""
    row_bytes = F.lit(FIELD_BYTES * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_bytes += F.zeroifnull(F.octet_length(name))
        elif dtype.startswith("array"):
            row_bytes += FIELD_BYTES * F.zeroifnull(F.array_size(name))
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limit; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def filter_by_fact_keys(lookup: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``lookup`` whose integer ``key`` appears in ``facts``.

    If the keys fall in a few ranges, range predicates are pushed down to the scan, which enables data skipping on a
    table stored in key order. The semi join broadcasts a small key set and shuffles a large one.
    """
    fact_keys = materialize(facts.select(key).dropna().distinct())
    key_ranges = (
        fact_keys.groupBy(F.shiftright(key, STRETCH_BITS))
        .agg(F.min(key), F.max(key))
        .take(MAX_STRETCHES + 1)
    )
    if len(key_ranges) <= MAX_STRETCHES:
        lookup = lookup.where(
            any_of(F.col(key).between(low, high) for _, low, high in key_ranges)
        )
    return lookup.join(broadcast_if_small(fact_keys), key, "left_semi")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``facts`` to a ``lookup`` table that has one row per join key.

    A small lookup table is broadcast. Otherwise each hot key is salted in proportion to its share of the fact rows,
    and its lookup row is replicated once per salt. Null keys are spread across all salts.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    # Key shares sum to 1, so fewer than SALT_RESOLUTION keys can need more than one salt.
    salts_per_key = F.ceil(
        F.count("*") * SALT_RESOLUTION / max(facts.count(), 1)
    ).alias("_salts")
    hot_keys = F.broadcast(
        materialize(facts.groupBy(key).agg(salts_per_key).where(F.col("_salts") > 1))
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    fact_salt = F.pmod(
        F.xxhash64(*facts.columns),
        F.when(F.col(key).isNull(), SALT_RESOLUTION).otherwise(n_salts),
    )
    salted_facts = facts.join(hot_keys, key, "left").withColumn("_salt", fact_salt)
    salted_lookup = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_facts.drop("_salts")
        .join(salted_lookup.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def fill_missing_keys(
    report: DataFrame, zero: Sequence[str], **keys: Sequence[object]
) -> DataFrame:
    """Reindex an aggregated ``report`` to every combination of ``keys``, filling null ``zero`` columns with 0."""
    dtypes = dict(report.dtypes)
    schema = ", ".join(f"`{name}` {dtypes[name]}" for name in keys)
    key_grid = literal_table(
        report.sparkSession, itertools.product(*keys.values()), schema
    )
    return key_grid.join(report, list(keys), "left").fillna(0, list(zero))
