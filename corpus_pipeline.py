"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Every stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized to shared storage and read back by
the next stage, so losing an executor recomputes at most part of one stage. All stages except the last preserve their
input columns.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftline.llm.decontamination import decontaminate
from liftline.llm.frames import materialize
from liftline.llm.packing import assemble_sequences, pack_documents
from liftline.llm.pii import fit_pii_tagger, redact_pii
from liftline.llm.quality_neighbours import fit_quality_model, filter_by_quality
from liftline.llm.queries import PACKING_TOKENIZER, held_out
from liftline.llm.resumable import run_cached_step, removals
from liftline.llm.simhash import drop_near_duplicates
from liftline.llm.tokens import tokenizer_file
from liftline.runtime import build_session
from liftline.sources.files import fingerprint, temporary_folder
from liftline.sources.store import Store
from liftline.sources.tables import Tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the nearest-neighbour quality classifier, including those with null or blank text."""
    train_labels = Tables(spark, sf_dir).read("labels").where(~held_out())
    return filter_by_quality(docs, fit_quality_model(docs, train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id. Identical rows are also deduplicated."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip isolated benchmark passages from the rest. Null texts pass through."""
    return decontaminate(docs, Tables(spark, sf_dir).read("benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null texts stay null."""
    return redact_pii(docs, fit_pii_tagger(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence, its token ids and their checksum.

    Null text is treated as empty.
    """
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's output is retained."""
    docs = Tables(spark, sf_dir).read("documents")
    with temporary_folder(spark, "stages") as staging_dir:
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), name, staging_dir)
        name, stage = STAGES[-1]
        return materialize(stage(spark, docs, sf_dir), name)


def publish(store: Store, data_dir: str) -> DataFrame:
    """Run the pipeline as a resumable job, restarting from scratch if an input table has changed.

    Writes each stage's output under the stage's name, ``removed_documents`` with the stage that dropped each document,
    and the padded ``sequences``. Returns ``sequences``.
    """
    tables = Tables(store.spark, data_dir)
    lineage = [
        fingerprint(store.spark, tables.path(name))
        for name in ("documents", "labels", "benchmark")
    ]
    df = tables.read("documents")
    stage_outputs = [("documents", df)]
    for name, stage in STAGES:
        df, lineage = run_cached_step(
            store, name, lineage, partial(stage, store.spark, df, data_dir)
        )
        stage_outputs.append((name, df))
    run_cached_step(
        store, "removed_documents", lineage, partial(removals, stage_outputs[:-1])
    )
    return run_cached_step(
        store, "sequences", lineage, partial(assemble_sequences, df)
    )[0]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="the folder for the results; run again with the same one to resume",
    )
    arguments = parser.parse_args()
    publish(Store(build_session(), arguments.output), arguments.data_dir)
