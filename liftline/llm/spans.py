"""Span operations on a batch of texts. Spans are parallel arrays of text index, start and exclusive end."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa


def merge_ranges(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the ranges and merge overlapping or adjacent ones within each text."""
    if not len(text_ids):
        return text_ids, starts, ends
    order = np.lexsort([starts, text_ids])
    text_ids = text_ids[order]
    starts = starts[order]
    ends = ends[order]
    text_offsets = text_ids * (ends.max() + 1)
    max_ends = np.maximum.accumulate(ends + text_offsets)
    group_starts = np.flatnonzero(
        np.append(True, (starts + text_offsets)[1:] > max_ends[:-1])
    )
    return (
        text_ids[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )


def rewrite(
    texts: pa.Array,
    text_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    replacements: Sequence[str],
) -> pa.Array:
    """Replace code point ranges in each text, returning null for texts with no ranges.

    Overlapping ranges are merged and use the replacement of the earliest range, with ties going to the longest.
    """
    rewritten: list[str | None] = [None] * len(texts)
    ranges = zip(
        text_ids.tolist(), starts.tolist(), ends.tolist(), replacements, strict=True
    )
    for text_id, text_spans in groupby(
        sorted(ranges, key=lambda span: (span[0], span[1], -span[2])), itemgetter(0)
    ):
        text = texts[text_id].as_py()
        parts = []
        cursor = 0
        for _, start, end, replacement in text_spans:
            if start >= cursor:
                parts += [text[cursor:start], replacement]
            cursor = max(cursor, end)
        rewritten[text_id] = "".join([*parts, text[cursor:]])
    return pa.array(rewritten, pa.string())


def overlaps(
    ranges: Sequence[np.ndarray], other_ranges: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a mask of the ``ranges`` that overlap any of ``other_ranges`` in the same text."""
    (text_ids, starts, ends), (other_text_ids, other_starts, other_ends) = (
        ranges,
        other_ranges,
    )
    n_started = np.searchsorted(
        np.sort((other_text_ids << 32) + other_starts), (text_ids << 32) + ends, "left"
    )
    n_ended = np.searchsorted(
        np.sort((other_text_ids << 32) + other_ends), (text_ids << 32) + starts, "right"
    )
    return n_started > n_ended
