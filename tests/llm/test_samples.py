from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from liftline.llm.samples import SampleLimit, labelled_sample, span_sample
from liftline.runtime import literal_table


@pytest.fixture(scope="module")
def table(spark):
    label = F.when(F.col("id") % 20 == 0, "rare").otherwise("common")
    return spark.range(10_000).withColumns(
        {"text": F.rpad(F.col("id").cast("string"), 50, "."), "label": label}
    )


def draw(df, limit):
    return labelled_sample(df, df, "label", limit, "id", "text")


@pytest.mark.parametrize(
    "limit", [SampleLimit(rows=400, chars=10**6), SampleLimit(rows=5000, chars=20_000)]
)
def test_sample_respects_row_and_char_limits_and_balances_classes(table, limit):
    sample = draw(table, limit)
    assert len(sample.texts) == 400
    assert Counter(sample.labels)["rare"] == pytest.approx(200, abs=30)
    assert sample.weights[sample.labels == "rare"].sum() == pytest.approx(400 / 20)


def test_sample_is_independent_of_partitioning_and_row_order(table):
    limit = SampleLimit(rows=100, chars=10**6)
    assert (
        draw(table, limit).texts
        == draw(table.repartition(13).sortWithinPartitions("text"), limit).texts
    )


def test_rejects_high_cardinality_labels(table):
    with pytest.raises(ValueError, match="distinct values"):
        draw(table.withColumn("label", F.col("id")), SampleLimit(rows=100, chars=10**6))


def test_span_sample_aligns_spans_with_texts_and_drops_invalid_spans(spark):
    # All spans except the first are intentionally invalid.
    annotated_row = ('é "x"\n', [(0, 6), None, (None, 2), (2, 2), (-1, 3), (4, 7)])
    rows = [
        annotated_row,
        annotated_row,
        ("clean", []),
        ("not annotated", None),
        (None, [(0, 1)]),
    ]
    annotated_df = literal_table(
        spark, rows, "record string, label array<struct<start: int, end: int>>"
    )
    sample, spans = span_sample(
        annotated_df, SampleLimit(rows=100, chars=10**6), "record", "label"
    )
    actual = sorted(zip(sample.labels, sample.texts.to_pylist(), spans, strict=True))
    assert actual == [
        ("0", "clean", []),
        ("1", annotated_row[0], [{"start": 0, "end": 6}]),
    ]
