"""Test all queries and pipeline stages on empty tables and on nulls, duplicates and conflicting column names."""

from __future__ import annotations

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from liftline.llm import queries
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, prose
from tests.made_up import write_tables

PER_DOCUMENT_QUERIES = [
    queries.personal_data,
    queries.document_licenses,
    queries.simhash_components,
    queries.toxicity_scores,
    queries.benchmark_overlap,
    queries.document_languages,
    queries.rule_verdicts,
    queries.quality_scores,
]
QUERIES = [
    corpus_pipeline.run,
    *PER_DOCUMENT_QUERIES,
    queries.packed_pieces,
    queries.url_verdicts,
]
CONFLICTING_COLUMNS = [
    "id",
    "label",
    "turn",
    "KEY",
    "key_",
    "score",
    "spans",
    "pii",
    "contamination",
    "fingerprint",
    "group",
]
CONFLICTING_COLUMNS += [
    "license",
    "language",
    "toxicity",
    "quality",
    "held_out",
    "n_words",
    "start",
    "host",
    "rule",
    "a.b",
]
TEXTS = [*EDGE_CASE_TEXTS[:-1], *map(prose, range(30)), *map(junk, range(8))]
ROWS = [
    *enumerate(TEXTS),
    (20, TEXTS[20]),
    (20, TEXTS[20]),
    (21, prose(99)),
    (None, prose(98)),
    (None, None),
]


def with_conflicting_columns(columns):
    table = pa.table(columns)
    return pa.table(
        columns | {name: [name] * len(table) for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="module", params=["odd", "empty"])
def data(request, tmp_path_factory):
    ids, texts = map(list, zip(*ROWS, strict=True))
    flags = [
        None if index % 9 == 0 else int(len(text or "") > 500)
        for index, text in enumerate(texts)
    ]
    tables = {
        "documents": with_conflicting_columns(
            {
                "doc_id": ids,
                "text": texts,
                "lang": [flag and "en" or None for flag in flags],
            }
        ),
        "labels": pa.table({"doc_id": ids, "quality": flags, "toxic": flags[::-1]}),
        "benchmark": with_conflicting_columns(
            {"item_id": [1, 1, None, 2], "text": [prose(3), prose(3), prose(4), None]}
        ),
        "pages": with_conflicting_columns(
            {
                "page_id": [1, 1, None],
                "url": ["://net/es/"] * 2 + [None],
                "html": ["", None, "<"],
            }
        ),
    }
    if request.param == "empty":
        tables = {name: table.slice(0, 0) for name, table in tables.items()}
    return write_tables(tables, tmp_path_factory.mktemp("corpus")), tables


@pytest.fixture(scope="module")
def results(spark, data):
    with ThreadPoolExecutor(max_workers=2) as pool:
        return {
            query: pool.submit(lambda query: query(spark, data[0]).toArrow(), query)
            for query in QUERIES
        }


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_complete_result_per_input_row(query, data, results):
    result = results[query].result()
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        data[1]["documents"]["doc_id"].to_pylist()
    )
    assert not result.to_pandas().dropna(subset="doc_id").isna().any(axis=None)
    assert "score" not in result.column_names or all(
        0 <= score <= 1 for score in result["score"].to_pylist()
    )


def test_packs_every_document_and_classifies_every_page(data, results):
    packed_doc_ids = [
        piece["doc_id"]
        for piece in results[queries.packed_pieces].result().to_pylist()
        if piece["start"] == 0
    ]
    assert Counter(packed_doc_ids) == Counter(
        data[1]["documents"]["doc_id"].to_pylist()
    )
    assert len(results[queries.url_verdicts].result()) == len(data[1]["pages"])
    assert bool(len(results[corpus_pipeline.run].result())) == bool(packed_doc_ids)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_and_passthrough_columns(spark, data, stage):
    docs = spark.read.parquet(f"{data[0]}/documents.parquet")
    result = stage(spark, docs, data[0])
    assert result.dtypes == docs.dtypes
    table = result.toArrow()
    assert bool(len(table)) == bool(len(data[1]["documents"]))
    assert all(set(table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.packed_pieces, queries.quality_scores]
)
def test_handles_invalid_utf8(spark, query, tmp_path):
    # The text is deliberately invalid UTF-8.
    df = spark.range(1, 4).selectExpr(
        "id AS doc_id", "id AS item_id", "1 AS quality", "string(x'61ff20c3') AS text"
    )
    for name in ("documents", "labels", "benchmark"):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert len(query(spark, str(tmp_path)).collect()) == 3


@pytest.mark.parametrize(
    "query",
    [queries.toxicity_scores, queries.quality_scores, queries.document_languages],
)
def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_data, query, tmp_path
):
    source_dir = sample_data / "sf0.001"
    is_held_out = queries.held_out()
    flipped_labels = {
        name: F.when(is_held_out, 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    masked_metadata = {
        "lang": F.when(is_held_out, "xx").otherwise(F.col("lang")),
        "source": F.lit(""),
    }
    overrides = {"labels": flipped_labels, "documents": masked_metadata}
    for name, columns in overrides.items():
        df = spark.read.parquet(str(source_dir / f"{name}.parquet")).withColumns(
            columns
        )
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(
        *(
            query(spark, str(data_dir)).drop("spans")
            for data_dir in (source_dir, tmp_path)
        )
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.packed_pieces, queries.quality_scores]
)
def test_texts_are_scanned_once_and_never_shuffled(spark, sample_data, query, capsys):
    query(spark, str(sample_data / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert len(re.findall("ArrowEvalPython|MapInArrow", plan)) == 1
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<doc_id:bigint,text:string>"
    ]
