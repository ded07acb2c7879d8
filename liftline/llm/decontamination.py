"""Benchmark decontamination: detect and remove passages of benchmark items from a corpus.

Each task splits its documents into shards, builds a word-level FM-index per shard, and runs a backward search for
every benchmark window (word n-gram). Words are compared exactly, never by hash, and the corpus is not shuffled. The
benchmark is broadcast in size-bounded blocks, and each block requires one pass over the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    lengths_to_segment_ids,
    to_struct_array,
    concat_ranges,
)
from liftline.llm.fm_index import FMIndex
from liftline.llm.frames import annotate, unique_column_name, replace_text
from liftline.llm.spans import merge_ranges, rewrite
from liftline.llm.text import ALPHANUMERIC, Words, split_words
from liftline.runtime import materialize

_SCHEMA = """
    n_words long, n_hit long, contaminated boolean, items array<string>,
    spans array<struct<first_word: long, end_word: long, start: long, end: long>>, cleaned string
"""
_DOCUMENT_END, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class MatchingConfig:
    """Settings for matching benchmark items against documents.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document is
    contaminated if matching windows cover at least ``min_percent`` of its words. ``shard_bytes`` is the amount of text
    per index; building an index takes about 25 times that in memory. ``block_bytes`` is the amount of benchmark data
    per broadcast. Neither size affects the result.
    """

    window_words: int = 13
    min_percent: int = 5
    shard_bytes: int = 2 << 20
    block_bytes: int = 16 << 20


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The distinct windows of a benchmark block, stored as ranges of ``words``, with the items that contain each."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    holder_bounds: np.ndarray
    holders: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkWindows:
        words = _words(items["text"].combine_chunks())
        encoded = words.strings().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        widths = np.minimum(words.counts, window_words)
        window_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        lengths = widths.repeat(window_counts)

        group_ids = lengths
        for offset in range(window_words):
            group_keys = (
                group_ids * len(encoded.dictionary)
                + word_ids[starts + np.minimum(offset, lengths - 1)]
            )
            group_ids = np.unique(group_keys, return_inverse=True)[1]
        order = np.argsort(group_ids)
        bounds = lengths_to_offsets(np.bincount(group_ids))
        distinct = order[bounds[:-1]]
        item_indices = lengths_to_segment_ids(window_counts)[order]
        item_ids = items["id"].combine_chunks()
        return cls(
            encoded.dictionary,
            word_ids,
            starts[distinct],
            lengths[distinct],
            bounds,
            item_indices,
            item_ids,
        )

    def occurrences(self, shard: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, document index and shard-relative word offset of every match."""
        encoded = shard.strings().dictionary_encode()
        index = FMIndex(
            np.insert(
                encoded.indices.to_numpy() + _FIRST_WORD,
                shard.bounds[1:],
                _DOCUMENT_END,
            )
        )
        symbols = (
            pc.index_in(self.vocabulary, encoded.dictionary)
            .fill_null(-_FIRST_WORD)
            .to_numpy()
            + _FIRST_WORD
        )
        windows, positions = index.find(symbols[self.words], self.starts, self.lengths)
        doc_indices = (
            np.searchsorted(
                shard.bounds + np.arange(len(shard.bounds)), positions, "right"
            )
            - 1
        )
        return windows, doc_indices, positions - doc_indices

    def items_in(self, windows: np.ndarray, doc_indices: np.ndarray) -> pa.Table:
        doc_indices, windows = np.unique(np.stack([doc_indices, windows]), axis=1)
        item_counts = self.holder_bounds[windows + 1] - self.holder_bounds[windows]
        item_indices = self.holders[
            concat_ranges(self.holder_bounds[windows], item_counts)
        ]
        return pa.table(
            {
                "owner": doc_indices.repeat(item_counts),
                "item": self.item_ids.take(item_indices),
            }
        )


def _search_shard(
    texts: pa.Array,
    earlier: pa.StructArray | None = None,
    *,
    windows: _BenchmarkWindows,
    min_percent: int,
) -> pa.StructArray:
    """Match one shard against a benchmark block and merge in the results of ``earlier`` blocks."""
    words = _words(texts)
    matched_windows, doc_indices, word_starts = windows.occurrences(words)
    word_ends = word_starts + windows.lengths[matched_windows]
    items = windows.items_in(matched_windows, doc_indices)
    if earlier is not None:
        spans = earlier.field("spans")
        prior_item_ids = earlier.field("items")
        span_docs = pc.list_parent_indices(spans).to_numpy()
        doc_indices = np.append(doc_indices, span_docs)
        word_starts = np.append(
            word_starts,
            spans.flatten().field("first_word").to_numpy() + words.bounds[span_docs],
        )
        word_ends = np.append(
            word_ends,
            spans.flatten().field("end_word").to_numpy() + words.bounds[span_docs],
        )
        prior_items = pa.table(
            {
                "owner": pc.list_parent_indices(prior_item_ids),
                "item": prior_item_ids.flatten(),
            }
        )
        items = pa.concat_tables([items, prior_items.cast(items.schema)])

    doc_indices, word_starts, word_ends = merge_ranges(
        doc_indices, word_starts, word_ends
    )
    char_starts, char_ends = words.texts.code_points(
        doc_indices, words.starts[word_starts], words.ends[word_ends - 1]
    )
    offsets = words.bounds[doc_indices]
    spans = to_struct_array(
        first_word=word_starts - offsets,
        end_word=word_ends - offsets,
        start=char_starts,
        end=char_ends,
    )
    items = (
        items.drop_null().group_by(["owner", "item"], use_threads=False).aggregate([])
    )
    items = items.sort_by([("owner", "ascending"), ("item", "ascending")])
    n_hit = np.bincount(doc_indices, word_ends - word_starts, len(texts)).astype(
        np.int64
    )
    return to_struct_array(
        n_words=words.counts,
        n_hit=n_hit,
        contaminated=(n_hit > 0) & (100 * n_hit >= min_percent * words.counts),
        items=to_list_array(
            items["item"].combine_chunks(), items["owner"].to_numpy(), len(texts)
        ),
        spans=to_list_array(spans, doc_indices, len(texts)),
        cleaned=rewrite(
            texts, doc_indices, char_starts, char_ends, [""] * len(doc_indices)
        ),
    )


def _blocks(items: DataFrame, max_bytes: int, depth: int = 0) -> Iterator[pa.Table]:
    """Yield one or more blocks of items, collecting each only once it fits ``max_bytes`` or is a single item."""
    n_items, total_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length(F.concat_ws(" ", "id", "text")))
    ).first()
    if n_items <= 1 or total_bytes <= max_bytes:
        yield items.toArrow()
        return
    n_buckets = min(math.ceil(1.1 * total_bytes / max_bytes), n_items)
    bucket = F.pmod(
        F.xxhash64(F.lit(depth), F.col("id").isNull(), "id", "text"), n_buckets
    )
    for bucket_id in sorted(
        row[0] for row in items.select(bucket).distinct().collect()
    ):
        yield from _blocks(items.where(bucket == bucket_id), max_bytes, depth + 1)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    text_col: str = "text",
    output_col: str = "contamination",
) -> DataFrame:
    """Add a struct column describing each text's overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The struct has ``n_words``;
    ``n_hit``, the number of words covered by a matching window; ``contaminated``; ``items``, the distinct ids of the
    matched items, sorted as strings; ``spans``, the matches merged where they overlap or are adjacent, as end-exclusive
    word and code point offsets; and ``cleaned``, the text with those spans removed, or null if there are none.

    Null and empty texts have no words and are never contaminated, nor is any text if the benchmark is empty. Items
    without words are ignored and duplicate items count once. An item with a null id is matched but not listed.
    """
    text = F.make_valid_utf8(F.col("text").cast("string"))
    items = benchmark.select(
        F.col("item_id").cast("string").alias("id"), text.alias("text")
    )
    prior_cols = []
    for block in _blocks(
        materialize(items.dropna(subset="text").distinct()), config.block_bytes
    ):
        windows = _BenchmarkWindows.of(block, config.window_words)
        search = partial(_search_shard, windows=windows, min_percent=config.min_percent)
        source = materialize(documents) if prior_cols else documents
        documents = annotate(
            source,
            text_col,
            output_col,
            _SCHEMA,
            search,
            *prior_cols,
            slice_bytes=config.shard_bytes,
        )
        prior_cols = [F.col(output_col)]
    return documents


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from those below the contamination threshold.

    Rows without a match, including null and empty texts, are unchanged. Besides the text, only ``n_chars`` is updated.
    """
    temp_col = unique_column_name(documents, "contamination")
    retained = find_contamination(
        documents, benchmark, config, text_col, temp_col
    ).where(~F.col(temp_col)["contaminated"])
    return replace_text(retained, text_col, F.col(temp_col)["cleaned"]).drop(temp_col)
