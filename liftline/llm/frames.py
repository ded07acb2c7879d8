"""Shared DataFrame helpers for corpus operators: text annotation, unique column names and materialization."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from liftline.llm.arrays import iter_batch_slices
from liftline.runtime import new_scratch_path

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 16


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it differs from every lowercased column name in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch folder, or to ``folder/label`` if given, and read it back.

    Like a checkpoint, this survives executor loss. It also gives the planner accurate size statistics and makes a join
    reshuffle this side, which lets adaptive query execution (AQE) split skewed partitions.
    """
    path = f"{folder}/{label}" if folder else new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_text(documents: DataFrame, text_col: str, new_text: Column) -> DataFrame:
    """Replace the text where ``new_text`` is not null, and update ``n_chars`` if that column exists."""
    updates = {text_col: F.coalesce(new_text, text_col)}
    if dict(documents.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = F.coalesce(F.length(new_text), "n_chars")
    return documents.withColumns(updates)


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences with U+FFFD, since Spark strings can contain arbitrary bytes."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [
                text if text is None else text.decode(errors="replace")
                for text in raw_texts
            ],
            texts.type,
        )
    return texts


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return iter_batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes, SLICE_ROWS
    )


def annotate(
    documents: DataFrame,
    text_col: str,
    output_col: str,
    schema: str,
    func: Callable[..., pa.StructArray],
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace ``output_col`` with the struct returned by ``func(texts, *extra_cols)``.

    There is no shuffle and each row gets its own result, so duplicate rows and null ids need no special handling.
    ``func`` is broadcast along with any model it references. It receives whole texts in batches of about
    ``slice_bytes``, so its memory use is bounded by that size or by the longest text.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)
    broadcast_func = documents.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(func)
    )

    @F.arrow_udf(spark_type)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_func = cloudpickle.loads(broadcast_func.value)
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            results = [
                local_func(
                    sanitize_utf8(texts[rows]),
                    *(values[rows] for values in extra_arrays),
                ).cast(arrow_type)
                for rows in text_slices(texts, slice_bytes)
            ]
            yield pa.chunked_array(results, arrow_type).combine_chunks()

    result = annotate_batches(F.struct(F.col(text_col).cast("string"), *extra_cols))
    # Exploding a single-element array stops the optimizer from duplicating the UDF into filters on its result.
    return documents.withColumn(output_col, F.explode(F.array(result)))
