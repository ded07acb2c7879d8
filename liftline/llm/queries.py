"""Corpus queries over a data directory with the tables ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each query takes ``(spark, data_dir)`` and processes its entire table. Models are trained on 80% of the documents;
the rest are flagged ``held_out``, so the results can be used to evaluate each model on unseen texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftline.llm.decontamination import find_contamination
from liftline.llm.language import fit_language_model, identify_languages
from liftline.llm.licenses import fit_license_model, scan_licenses
from liftline.llm.packing import pack_documents
from liftline.llm.pii import find_pii, fit_pii_tagger
from liftline.llm.pii_patterns import PATTERN_KINDS
from liftline.llm.quality_neighbours import MIN_SCORE, fit_quality_model, score_quality
from liftline.llm.quality_rules import apply_quality_rules
from liftline.llm.simhash import find_near_duplicate_groups
from liftline.llm.tokens import tokenizer_file
from liftline.llm.toxicity import fit_toxicity_model, score_toxicity
from liftline.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    extract_redirects,
    create_rule_table,
)
from liftline.sources.tables import Tables

PACKING_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def held_out() -> Column:
    """Flag documents in the 20% holdout set excluded from training; null for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family and the paragraphs that state a licence."""
    documents = Tables(spark, data_dir).read("documents")
    return scan_licenses(documents, fit_license_model(documents)).select(
        "doc_id", "license.*"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(Tables(spark, data_dir).read("documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the spans of its toxic words."""
    tables = Tables(spark, data_dir)
    documents = tables.read("documents")
    scored = score_toxicity(
        documents,
        fit_toxicity_model(documents, tables.read("labels").where(~held_out())),
    )
    predicted = (F.col("toxicity.score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out(),
        "toxicity.score",
        predicted.alias("predicted"),
        "toxicity.spans",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a digest of the matched items, and the spans to remove."""
    tables = Tables(spark, data_dir)
    overlap = find_contamination(
        tables.read("documents"), tables.read("benchmark")
    ).select("doc_id", "contamination.*")
    item_cols = F.size("items").cast("long").alias("n_items"), _digest(
        F.col("items")
    ).alias("items_sha256")
    return overlap.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated", "spans"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of PII pattern matches, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = Tables(spark, data_dir).read("documents")
    pattern_spans = F.filter("pii.spans", lambda span: span["by_pattern"])
    return find_pii(documents, fit_pii_tagger(documents)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        _digest(format_spans(pattern_spans)).alias("base_sha256"),
        F.array_join(format_spans(F.col("pii.spans")), ",").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, replacing each piece's token ids with a checksum."""
    pieces = pack_documents(
        Tables(spark, data_dir).read("documents"), tokenizer_file(PACKING_TOKENIZER)
    )
    return pieces.withColumn("token_ids", F.crc32("token_ids")).withColumnRenamed(
        "token_ids", "ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its posterior probability."""
    documents = Tables(spark, data_dir).read("documents")
    model = fit_language_model(
        documents.where(~held_out()), tokenizer_file(LANGUAGE_VOCABULARY)
    )
    predictions = identify_languages(documents, model)
    return predictions.select(
        "doc_id",
        held_out(),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the weighted quality rules."""
    scored, _ = apply_quality_rules(Tables(spark, data_dir).read("documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "probability")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, by a direct rule match or through one of its aliases."""
    pages = Tables(spark, data_dir).read("pages")
    return apply_url_rules(
        pages, create_rule_table(spark, URL_RULES), extract_redirects(pages)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by a vote of its nearest labelled neighbours."""
    tables = Tables(spark, data_dir)
    documents = tables.read("documents")
    model = fit_quality_model(documents, tables.read("labels").where(~held_out()))
    scored = score_quality(documents, model, output_col="score")
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )
