"""Near-duplicate detection using SimHash fingerprints and a distributed Gray-order index.

Fingerprints are deduplicated first, so exact duplicates share one index entry. The distinct values are sorted by Gray
rank and split into shards of bounded size, regardless of skew. The shards form the lower levels of a ``GrayIndex`` and
their roots form the upper levels, which prune shard pairs that cannot match. Only the remaining pairs are compared.

Two fingerprints within Hamming distance ``d`` agree on at least one of ``d + 1`` bit blocks. The index is built once
per block, with that block rotated to the front, and searched for pairs that agree on it. This misses no matches and
limits a shard's candidates to its neighbours in Gray order at any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from liftline.llm.arrays import lengths_to_offsets, to_struct_array, concat_ranges
from liftline.llm.frames import annotate, unique_column_name, materialize
from liftline.llm.graph import connected_components
from liftline.llm.gray_index import GrayIndex, gray_rank
from liftline.llm.text import NOT_SPACE, split_words
from liftline.operators.joins import fits_broadcast, lookup_join
from liftline.runtime import parallelism

HASH_SEED = 42
MAX_SHARDS = 1 << 21


@dataclass(frozen=True)
class SimHashConfig:
    """Words per shingle, maximum Hamming distance for a match, and maximum fingerprints per shard."""

    shingle_words: int = 3
    max_distance: int = 2
    shard_size: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.shard_size < 1
            or not 0 <= self.max_distance < 64
        ):
            raise ValueError(
                "shingle_words and shard_size must be positive, and max_distance from 0 to 63"
            )

    @property
    def block_bits(self) -> int:
        return 64 // (self.max_distance + 1)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count per text."""
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    data = words.texts.data.copy()
    keep_mask = words.texts.where(NOT_SPACE).copy()
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    single_spaced = data[keep_mask].tobytes()
    starts = lengths_to_offsets(words.lengths + 1)

    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], counts)
    ranges = zip(
        starts[first_words].data,
        (starts[first_words + widths.repeat(counts)] - 1).data,
        strict=True,
    )
    hashes = (
        xxh64_intdigest(single_spaced[start:end], HASH_SEED) for start, end in ranges
    )
    return np.fromiter(hashes, np.uint64, len(first_words)), counts


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.StructArray:
    hashes, counts = _shingle_hashes(texts, shingle_words)
    non_empty = np.flatnonzero(counts)
    offsets = lengths_to_offsets(counts)[non_empty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets)
        fingerprints[non_empty] |= (2 * bit_counts > counts[non_empty]).astype(
            np.uint64
        ) << bit
    return to_struct_array(bits=fingerprints.view(np.int64))


def with_fingerprints(
    documents: DataFrame,
    shingle_words: int = 3,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the 64-bit SimHash of each text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated as one shingle.
    Null texts and texts without words have a fingerprint of zero.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    hashed = annotate(documents, text_col, output_col, "bits long", compute)
    return hashed.withColumn(output_col, F.col(output_col)["bits"])


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a sorted partition of codes into shards, each with the root of its index."""

    def build_shard(rotation: int, codes: np.ndarray) -> pa.RecordBatch:
        mask, pattern = (
            bits.view(np.int64) for bits in GrayIndex(codes.view(np.uint64)).root
        )
        columns = {
            "rotation": [rotation],
            "first": codes[:1],
            "mask": mask,
            "pattern": pattern,
            "codes": [codes],
        }
        return pa.record_batch(columns)

    buffers: dict[int, np.ndarray] = {}
    for batch in batches:
        rotations, codes = batch["rotation"].to_numpy(), batch["code"].to_numpy()
        for rotation in np.unique(rotations).tolist():
            run = np.concatenate(
                [buffers.get(rotation, codes[:0]), codes[rotations == rotation]]
            )
            *full_chunks, buffers[rotation] = np.split(
                run, range(shard_size, len(run), shard_size)
            )
            yield from (build_shard(rotation, chunk) for chunk in full_chunks)
    yield from (build_shard(rotation, run) for rotation, run in buffers.items())


def _build_shards(fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    shifts = [block * settings.block_bits for block in range(settings.max_distance + 1)]
    rotated = F.expr(
        "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation)"
    )
    codes = fingerprints.withColumn("rotation", F.explode(F.lit(shifts))).select(
        "rotation", rotated.alias("code")
    )
    sorted_codes = (
        codes.withColumn("rank", gray_rank(F.col("code")))
        .repartitionByRange(parallelism(codes.sparkSession), "rotation", "rank")
        .sortWithinPartitions("rotation", "rank")
    )
    schema = "rotation long, first long, mask long, pattern long, codes array<long>"
    return materialize(
        sorted_codes.mapInArrow(
            partial(_split_into_shards, shard_size=settings.shard_size), schema
        ),
        "shards",
    )


def _find_candidate_shard_pairs(
    shards: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Return the shard pairs not pruned by the upper index levels. Only shard roots are collected to the driver."""
    if shards.count() > MAX_SHARDS:
        raise ValueError(
            f"The index has more than {MAX_SHARDS} shards; raise shard_size"
        )
    roots = (
        shards.drop("codes")
        .withColumn("rank", gray_rank(F.col("first")))
        .toArrow()
        .sort_by("rank")
        .to_pandas()
    )
    pairs = [np.zeros((3, 0), np.int64)]
    for rotation, group in roots.groupby("rotation"):
        index = GrayIndex(
            group["pattern"].to_numpy().view(np.uint64),
            group["mask"].to_numpy().view(np.uint64),
        )
        shard_ids = group["first"].to_numpy()
        for left, right in index.close_pairs(
            index, settings.max_distance, settings.block_bits
        ):
            pairs.append(
                np.stack(
                    [np.full(len(left), rotation), shard_ids[left], shard_ids[right]]
                )
            )
    return shards.sparkSession.createDataFrame(
        pa.table(list(np.hstack(pairs)), ["rotation", "left", "right"])
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of ``left`` and ``right`` pairwise and return each element's root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray | None, settings: SimHashConfig
) -> np.ndarray:
    """Return a forest's edges with the same connectivity as all matching pairs, across two shards or within one."""
    left_index = GrayIndex(left)
    right_index, codes, offset = (
        (left_index, left, 0)
        if right is None
        else (GrayIndex(right), np.append(left, right), len(left))
    )
    roots = np.arange(len(codes))
    for left_pos, right_pos in left_index.close_pairs(
        right_index, settings.max_distance, settings.block_bits
    ):
        roots = _union_components(roots, left_pos, right_pos + offset)
    non_root = roots != np.arange(len(codes))
    return np.stack([codes[non_root], codes[roots[non_root]]])


def _search_shards(
    batches: Iterator[pa.RecordBatch], settings: SimHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rotation, *sides in zip(
            batch["rotation"].to_pylist(), batch["ours"], batch["theirs"], strict=True
        ):
            left, right = (
                side.values.to_numpy().view(np.uint64) if side.is_valid else None
                for side in sides
            )
            edges = _find_spanning_edges(left, right, settings)
            unrotated = (edges >> rotation) | (edges << (64 - rotation) % 64)
            yield pa.record_batch(list(unrotated.view(np.int64)), ["a", "b"])


def find_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Edges ``(a, b)`` between the distinct values of ``fingerprint`` that connect exactly what close pairs connect."""
    shards = _build_shards(fingerprints.select("fingerprint"), settings)
    left_shards = shards.select(
        "rotation", F.col("first").alias("left"), F.col("codes").alias("ours")
    )
    right_shards = shards.select(
        "rotation", F.col("first").alias("right"), F.col("codes").alias("theirs")
    )
    return (
        _find_candidate_shard_pairs(shards, settings)
        .withColumn("alone", F.col("left") == F.col("right"))
        .join(right_shards.hint("merge"), ["rotation", "right"])
        .withColumn("theirs", F.when(~F.col("alone"), F.col("theirs")))
        .repartition(parallelism(shards.sparkSession), "rotation", "left")
        .join(left_shards.hint("merge"), ["rotation", "left"])
        .mapInArrow(partial(_search_shards, settings=settings), "a long, b long")
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts by id, nulls last, with a content hash to distinguish texts that share an id."""
    text_hash = F.xxhash64(F.col(text_col).cast("string"))
    return F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("id"),
        text_hash.alias("content"),
    )


def _find_duplicate_fingerprints(df: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return the ``group`` and minimum ``key`` of each fingerprint that is duplicated or has a near match."""
    counts = df.groupBy("fingerprint").agg(
        F.min("key").alias("key"), F.count("*").alias("size")
    )
    distinct = materialize(counts, "distinct-fingerprints")
    components = connected_components(find_fingerprint_edges(distinct, settings))
    duplicates = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).where(F.col("component").isNotNull() | (F.col("size") > 1))
    return duplicates.select(
        "fingerprint", "key", F.coalesce("component", "fingerprint").alias("group")
    )


def _assign_duplicate_groups(
    documents: DataFrame,
    settings: SimHashConfig,
    id_col: str,
    text_col: str,
    key_to_label: Callable[[Column], Column],
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``first`` (the label of its group's minimum key; null if unique).

    Groups are built from one entry per fingerprint. Both joins back to the rows are broadcast or salted, so large
    groups of exact or near duplicates do not skew a single task.
    """
    keyed = documents.select(
        _row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    fingerprints = materialize(
        with_fingerprints(keyed, settings.shingle_words).drop("text"), "fingerprints"
    )
    duplicates = materialize(
        _find_duplicate_fingerprints(fingerprints, settings), "shared-fingerprints"
    )
    labels = materialize(
        duplicates.groupBy("group").agg(key_to_label(F.min("key")).alias("first")),
        "group-firsts",
    )
    label_lookup = materialize(
        lookup_join(duplicates.drop("key"), labels, "group").drop("group"),
        "fingerprint-firsts",
    )
    return lookup_join(fingerprints, label_lookup, "fingerprint", "left")


def find_near_duplicate_groups(
    documents: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null and blank texts have a fingerprint of zero and are matched like any other. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        documents, settings, id_col, text_col, lambda key: key["id"]
    )
    component_id = F.coalesce("first", "key.id").alias("component_id")
    return grouped.select(F.col("key.id").alias(id_col), "fingerprint", component_id)


def _key_to_string(key: Column) -> Column:
    return F.concat_ws(":", key["id"].cast("string"), key["content"])


def _find_keys_to_drop(df: DataFrame) -> DataFrame:
    """Return the keys with rows to drop. ``one_stays`` flags a group's minimum key when it is itself duplicated."""
    members = df.dropna(subset="first").select(
        _key_to_string(F.col("key")).alias("key"), "first"
    )
    keys = members.groupBy("key", (F.col("key") == F.col("first")).alias("one_stays"))
    return materialize(
        keys.count().where(~F.col("one_stays") | (F.col("count") > 1)).drop("count"),
        "surplus-keys",
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the minimum id, preserving all columns.

    A row with a null id is kept only if every id in its group is null. Duplicate rows are reduced to one. Null and
    blank texts form a single group.

    If the keys to drop are small enough to broadcast, the texts are filtered during the scan; otherwise they are
    shuffled once, with the same result.
    """
    key_col = unique_column_name(documents, "key")
    keyed = documents.select(
        "*", _key_to_string(_row_key(id_col, text_col)).alias(key_col)
    )
    grouped = _assign_duplicate_groups(
        documents, settings, id_col, text_col, _key_to_string
    )
    drop_keys = _find_keys_to_drop(grouped).withColumnRenamed("key", key_col)
    if not fits_broadcast(drop_keys):
        return (
            keyed.dropDuplicates([key_col])
            .join(drop_keys.where(~F.col("one_stays")), key_col, "left_anti")
            .drop(key_col)
        )
    deduplicated = keyed.join(
        F.broadcast(drop_keys.where("one_stays")), key_col, "left_semi"
    ).dropDuplicates([key_col])
    return (
        keyed.join(F.broadcast(drop_keys), key_col, "left_anti")
        .union(deduplicated)
        .drop(key_col)
    )
