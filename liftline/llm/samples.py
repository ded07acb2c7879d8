"""Bounded, deterministic training samples. These are the only corpus texts collected to the driver."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.runtime import materialize

MAX_CLASSES = 512


@dataclass(frozen=True)
class SampleLimit:
    """Caps a sample at ``rows`` whole texts and ``chars`` total characters; texts over ``chars // 8`` are skipped."""

    rows: int
    chars: int
    seed: int = 42


@dataclass(frozen=True)
class Sample:
    """Distinct texts in random order with string labels. ``weights`` restore the original class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def _count_by_class(labels: DataFrame) -> dict[str, int]:
    class_counts = dict(
        labels.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"The labels have more than {MAX_CLASSES} distinct values")
    return class_counts


def _sample_ids(
    labels: DataFrame, class_counts: dict[str, int], limit: SampleLimit
) -> DataFrame:
    """Select the ids with the lowest ``turn``, a row's estimated rank in a random ordering of its class."""
    count_map = F.from_json(F.lit(json.dumps(class_counts)), "map<string, long>")
    uniform = (
        F.shiftrightunsigned(F.xxhash64("id", "label", F.lit(limit.seed)), 11) / 2.0**53
    )
    ranked = labels.withColumn("turn", uniform * count_map[F.col("label")])
    return (
        ranked.where(F.col("turn") <= 2 * limit.rows)
        .distinct()
        .orderBy("turn")
        .limit(limit.rows)
    )


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: SampleLimit,
    id_col: str,
    text_col: str,
) -> Sample:
    """Sample the texts of labelled documents evenly across classes, until a class is exhausted or the limit is hit.

    Ids are sampled first and broadcast, so the corpus is scanned but not shuffled. Sampling depends only on ids and
    labels, not on storage layout. Null ids, labels and texts are dropped; a duplicate id yields one text.
    """
    labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label")
    ).dropna()
    class_counts = _count_by_class(labels)
    texts = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
    )
    sampled = materialize(
        texts.join(F.broadcast(_sample_ids(labels, class_counts, limit)), "id")
        .groupBy("turn", "label")
        .agg(F.make_valid_utf8(F.min("text")).alias("text"))
        .where(F.length("text") <= limit.chars // 8)
    )
    lengths = (
        sampled.select("turn", F.length("text").alias("chars"))
        .toArrow()
        .to_pandas()
        .sort_values("turn")
    )
    max_rank = max(
        lengths["turn"][lengths["chars"].cumsum() <= limit.chars], default=-1.0
    )
    pdf = sampled.where(F.col("turn") <= max_rank).toArrow().to_pandas()
    return _build_weighted_sample(
        pdf.sort_values(["turn", "label"]).drop_duplicates(["text", "label"]),
        class_counts,
    )


def _build_weighted_sample(pdf: pd.DataFrame, class_counts: dict[str, int]) -> Sample:
    raw_weights = (
        pdf["label"].map(class_counts) / pdf["label"].map(pdf["label"].value_counts())
    ).to_numpy(float)
    weights = raw_weights * len(pdf) / max(raw_weights.sum(), 1)
    return Sample(
        pa.array(pdf["text"].tolist(), pa.string()), pdf["label"].to_numpy(str), weights
    )


def uniform_sample(
    documents: DataFrame, limit: SampleLimit, id_col: str, text_col: str
) -> pa.Array:
    """Sample texts uniformly from the whole corpus."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return labelled_sample(
        texts,
        texts.select("id", F.lit("").alias("label")),
        "label",
        limit,
        "id",
        "text",
    ).texts


def binary_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: SampleLimit,
    id_col: str,
    text_col: str,
) -> Sample:
    """Return a ``labelled_sample`` of the rows labelled 0 or 1 (false or true), with the labels "0" and "1"."""
    label_value = F.col(label_col).try_cast("double")
    binary_labels = labels.where(label_value.isin(0, 1)).select(
        id_col, label_value.cast("int").alias(label_col)
    )
    return labelled_sample(documents, binary_labels, label_col, limit, id_col, text_col)


def span_sample(
    annotated: DataFrame, limit: SampleLimit, text_col: str, spans_col: str
) -> tuple[Sample, list[list[dict]]]:
    """Return a balanced sample of texts with spans (label "1") and without ("0"), plus each text's spans.

    Spans are structs with ``start`` and an exclusive ``end`` in code points, and count towards the limit. Null, empty
    and out-of-bounds spans are dropped, as are rows with a null text or span array.
    """
    text = F.col(text_col).cast("string")
    spans = F.filter(
        spans_col,
        lambda span: (span.start >= 0)
        & (span.start < span.end)
        & (span.end <= F.length(text)),
    )
    record = F.to_json(F.struct("text", "spans"))
    has_spans = (F.size("spans") > 0).cast("int")
    non_null_df = annotated.select(text, spans).toDF("text", "spans").dropna()
    records = non_null_df.select(F.xxhash64(record), record, has_spans).toDF(
        "id", "record", "label"
    )
    sample = labelled_sample(records, records, "label", limit, "id", "record")
    rows = list(map(json.loads, sample.texts.to_pylist()))
    return replace(
        sample, texts=pa.array([row["text"] for row in rows], pa.string())
    ), [row["spans"] for row in rows]
