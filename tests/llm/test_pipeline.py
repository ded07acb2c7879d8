from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from liftline.llm.queries import PACKING_TOKENIZER
from liftline.llm.tokens import tokenizer_file
from tests.llm.corpus import junk, prose
from tests.made_up import write_tables

CLEAN = [prose(seed, 150) for seed in range(60)] + [prose(60, 6000)]
ITEM = prose(500, 40)
# The email address is synthetic.
PII_TEXT = f"{prose(70)} ana@example.org {prose(71)}"
DUPLICATE_TEXTS = [CLEAN[0], CLEAN[1].replace(" ", "  "), f"{CLEAN[60]} The end."]


@pytest.fixture
def data_dir(tmp_path):
    texts = [
        *CLEAN,
        PII_TEXT,
        *DUPLICATE_TEXTS,
        f"{prose(72)} {ITEM}",
        *map(junk, range(100, 132)),
    ]
    ids = list(range(len(texts)))
    tables = {
        "documents": pa.table({"doc_id": ids, "text": texts}),
        "labels": pa.table(
            {"doc_id": ids, "quality": [1] * (len(ids) - 32) + [0] * 32}
        ),
        "benchmark": pa.table({"item_id": [0], "text": [ITEM]}),
    }
    return write_tables(tables, tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    chunks_pdf = corpus_pipeline.run(spark, data_dir).toPandas().sort_values("start")
    tokens_by_doc = chunks_pdf.groupby("doc_id")["token_ids"].agg(
        lambda chunks: np.frombuffer(b"".join(chunks), "<u4").tolist()
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    expected_texts = [*CLEAN, PII_TEXT.replace("ana@example.org", "[EMAIL]")]
    expected_tokens = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in expected_texts
    ]
    assert tokens_by_doc.to_dict() == dict(enumerate(expected_tokens))


def test_publish_resumes_records_removals_and_reruns_on_input_change(
    store, data_dir, tmp_path, monkeypatch
):
    stages = {name: Mock(wraps=stage) for name, stage in corpus_pipeline.STAGES}
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
    stages["pii"].side_effect = InterruptedError
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(store, data_dir)
    stages["pii"].side_effect = None
    sequences_pdf = corpus_pipeline.publish(store, data_dir).toPandas()

    assert [stage.call_count for stage in stages.values()] == [1, 1, 1, 2, 1]
    assert (
        sequences_pdf["n_tokens"].sum()
        == store.read("packing").toPandas()["length"].sum()
    )
    reasons = (
        ["simhash_near_dedup"] * 3
        + ["benchmark_decontamination"]
        + ["quality_classifier"] * 32
    )
    assert sorted(store.read("removed_documents").collect()) == list(
        enumerate(reasons, len(CLEAN) + 1)
    )

    write_tables(
        {"benchmark": pa.table({"item_id": [0, 1], "text": [ITEM, CLEAN[2]]})}, tmp_path
    )
    stages["quality_classifier"].side_effect = InterruptedError
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(store, data_dir)
