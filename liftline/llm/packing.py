"""Pack tokenised documents into training sequences using Karmarkar-Karp differencing.

Each task tokenises its own partition and packs it one token buffer at a time. No text or tokens are shuffled, memory is
bounded by the buffer size, and a hot source or a group of duplicates causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from liftline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from liftline.llm.differencing import assign_balanced_windows, pack_windows
from liftline.llm.frames import text_slices, sanitize_utf8
from liftline.llm.tokens import TextEncoder

_ENCODE_BYTES = 4 << 20
_FIELDS = "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: tokens per sequence, the end-of-document token id, and the approximate token buffer size.

    With ``cut_overhang``, tokens that overflow a balanced window are split off and repacked, which keeps padding well
    under 1%. Otherwise only documents longer than a sequence are split, at the cost of a few percent of padding.
    """

    capacity: int = 2048
    end_id: int = 1
    pool_tokens: int = 1 << 21
    cut_overhang: bool = True


class DocumentChunks(NamedTuple):
    """Parallel arrays holding each chunk's document index, start token offset, length and assigned window."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    window: np.ndarray

    def take(self, rows: np.ndarray) -> DocumentChunks:
        return DocumentChunks(*(values[rows] for values in self))

    def followed_by(self, other: DocumentChunks) -> DocumentChunks:
        """Concatenate with ``other``, renumbering its windows to follow the existing ones."""
        other = other._replace(window=other.window + self.window.max(initial=-1) + 1)
        return DocumentChunks(*map(np.append, self, other))

    def laid_out(self) -> tuple[DocumentChunks, np.ndarray]:
        """Return the chunks sorted by window and descending length, with each chunk's offset within its window."""
        chunks = self.take(np.lexsort([-self.length, self.window]))
        offsets = lengths_to_offsets(chunks.length)[:-1]
        return chunks, offsets - offsets[np.searchsorted(chunks.window, chunks.window)]


def _split_overflow(chunks: DocumentChunks, capacity: int) -> DocumentChunks:
    """Balance chunks across the minimum number of windows, then move each overflowing part to its own window."""
    windows = assign_balanced_windows(
        chunks.length, math.ceil(chunks.length.sum() / capacity)
    )
    chunks, offsets = chunks._replace(window=windows).laid_out()
    fit_len = np.clip(capacity - offsets, 0, chunks.length)
    excess = chunks._replace(
        start=chunks.start + fit_len, length=chunks.length - fit_len
    ).take(fit_len < chunks.length)
    trimmed = chunks._replace(length=fit_len).take(fit_len > 0)
    return trimmed.followed_by(excess._replace(window=np.arange(len(excess.window))))


def plan_chunks(doc_lengths: np.ndarray, config: PackingConfig) -> DocumentChunks:
    """Split documents with the given token counts into chunks and assign each chunk to a window."""
    chunk_counts = -(-doc_lengths // config.capacity)
    doc_idx = lengths_to_segment_ids(chunk_counts)
    starts = concat_ranges(0, chunk_counts) * config.capacity
    chunks = DocumentChunks(
        doc_idx,
        starts,
        np.minimum(doc_lengths[doc_idx] - starts, config.capacity),
        np.zeros_like(doc_idx),
    )
    full, partial = (
        chunks.take(mask)._replace(window=np.arange(mask.sum()))
        for mask in (chunks.length == config.capacity, chunks.length < config.capacity)
    )
    if config.cut_overhang:
        partial = _split_overflow(partial, config.capacity)
    window_sizes = np.bincount(partial.window, partial.length).astype(np.int64)
    return full.followed_by(
        partial._replace(
            window=pack_windows(window_sizes, config.capacity)[partial.window]
        )
    )


class _TokenBuffer(NamedTuple):
    doc_ids: pa.Array
    doc_tokens: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, buffers: list[_TokenBuffer]) -> _TokenBuffer:
        doc_ids, doc_lengths, tokens = zip(*buffers, strict=True)
        return cls(
            pa.concat_arrays(doc_ids),
            np.concatenate(doc_lengths),
            np.concatenate(tokens),
        )


def _iter_token_buffers(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, config: PackingConfig
) -> Iterator[_TokenBuffer]:
    pending: list[_TokenBuffer] = []
    for batch in batches:
        for rows in text_slices(batch["text"], _ENCODE_BYTES):
            tokens, counts = encoder.encode(sanitize_utf8(batch["text"][rows]))
            pending.append(
                _TokenBuffer(
                    batch["id"][rows],
                    counts + 1,
                    np.insert(tokens, counts.cumsum(), config.end_id),
                )
            )
            if sum(len(part.tokens) for part in pending) >= config.pool_tokens:
                buffer, pending = _TokenBuffer.of(pending), []
                yield buffer
    if pending:
        yield _TokenBuffer.of(pending)


def _pack(
    buffers: Iterator[_TokenBuffer], config: PackingConfig, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    next_seq_id = TaskContext.get().partitionId() << 32
    for buffer in buffers:
        chunks, offsets = plan_chunks(buffer.doc_tokens, config).laid_out()
        tokens = buffer.tokens.astype("<u4", copy=False)
        starts = lengths_to_offsets(buffer.doc_tokens)[chunks.owner] + chunks.start
        ranges = zip(starts.tolist(), (starts + chunks.length).tolist(), strict=True)
        token_ids = pa.array(
            [tokens[start:end].tobytes() for start, end in ranges], pa.binary()
        )
        doc_ids = buffer.doc_ids.take(chunks.owner)
        doc_lengths = buffer.doc_tokens[chunks.owner]
        seq_ids = next_seq_id + chunks.window
        yield pa.record_batch(
            [
                doc_ids,
                chunks.start,
                chunks.length,
                token_ids,
                doc_lengths,
                seq_ids,
                offsets,
            ],
            columns,
        )
        next_seq_id = int(seq_ids[-1]) + 1


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document chunk, with its assigned sequence. Every token belongs to exactly one chunk.

    ``start`` is the chunk's token offset in the document, and ``doc_tokens`` is the document's token count, including
    the end-of-document token. ``token_ids`` holds the chunk's ``length`` ids as little-endian 32-bit integers. Chunks
    within a ``sequence_id`` are contiguous, starting at ``offset`` 0.

    Null or empty text yields only the end-of-document token. Duplicate rows and rows with a null id are packed as
    usual, and other columns are ignored. Each input partition is sorted first so that task retries produce the same
    layout. The last sequence of a partition may be short, so coalesce partitions that have only a few documents.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    text_df = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
    )
    schema = StructType(
        [
            StructField(id_col, text_df.schema["id"].dataType),
            *StructType.fromDDL(_FIELDS),
        ]
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack(
            _iter_token_buffers(batches, TextEncoder(tokenizer_bc.value), config),
            config,
            schema.names,
        )

    return text_df.sortWithinPartitions("id", "text").mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``n_tokens``, the chunk start ``offsets`` and the concatenated ``token_ids``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    token_ids = F.rpad(
        concatenated, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "n_tokens", offsets, token_ids.alias("token_ids")
    )
