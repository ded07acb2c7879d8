"""PII detection and redaction using validated regexes and a character-level BiLSTM-CRF run over each full text.

The regexes match standard formats. The tagger covers what they miss, such as obfuscated addresses, national phone
numbers, IPv6, mistyped card numbers and access tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftline.llm.arrays import to_list_array, to_struct_array
from liftline.llm.char_tagger import Tagger, encode_symbols, train
from liftline.llm.frames import annotate, unique_column_name, replace_text
from liftline.llm.pii_examples import SyntheticExampleGenerator, LabelledText
from liftline.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from liftline.llm.samples import SampleLimit, uniform_sample, span_sample
from liftline.llm.spans import overlaps, rewrite

PII_KINDS = (*PATTERN_KINDS, "secret")
# Minimum character and digit counts for each PII kind. Predicted spans below either minimum are dropped.
MIN_CHARS_AND_DIGITS = {
    "email": (9, 0),
    "ip": (7, 2),
    "card": (13, 13),
    "phone": (9, 9),
    "secret": (16, 1),
}
_SCHEMA = "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>, redacted string"


@dataclass(frozen=True)
class PiiTrainingConfig:
    """Sampling, model size and training settings. Each step uses ``batch`` crops of ``crop`` characters."""

    sample: SampleLimit = SampleLimit(rows=2000, chars=4_000_000)
    hidden: int = 12
    embedding: int = 8
    steps: int = 500
    batch: int = 48
    crop: int = 72
    rate: float = 0.015
    seed: int = 42


def _crop(
    example: LabelledText, width: int, rng: Random
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbols and tags for a window around a random span, or around the text's midpoint if it has no spans."""
    text, spans = example
    centre = sum(rng.choice(spans)[1:]) // 2 if spans else len(text) // 2
    start = centre - width // 2 + rng.randint(-width // 8, width // 8)
    cropped = ("\n" * -start + text[max(start, 0) : start + width]).ljust(width, "\n")
    tags = np.zeros(width, np.int64)
    for kind, span_start, span_end in spans:
        tags[max(span_start - start, 0) : max(span_end - start, 0)] = (
            PII_KINDS.index(kind) + 1
        )
    return encode_symbols(cropped.encode()), tags


def train_tagger(
    texts: Sequence[str], labelled: Sequence[LabelledText], config: PiiTrainingConfig
) -> Tagger:
    """Train on synthetic PII inserted into ``texts``, regex matches in ``texts``, and the ``labelled`` examples."""
    rng = Random(config.seed)
    generator = SyntheticExampleGenerator(texts, config.seed)
    regex_labelled = [
        LabelledText(text, spans)
        for text in texts
        if (spans := find_pattern_spans(text))
    ]

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        examples = rng.choices(labelled, k=config.batch // 3) if labelled else []
        examples += (
            rng.choices(regex_labelled, k=config.batch // 16) if regex_labelled else []
        )
        examples += map(
            generator.example,
            rng.choices([*PII_KINDS, *[None] * 4], k=config.batch - len(examples)),
        )
        symbols, tags = zip(
            *(_crop(example, config.crop, rng) for example in examples), strict=True
        )
        return np.column_stack(symbols), np.column_stack(tags)

    tagger = Tagger.untrained(
        len(PII_KINDS) + 1,
        config.hidden,
        config.embedding,
        np.random.default_rng(config.seed),
    )
    return train(tagger, iter(sample_batch, None), config.steps, config.rate)


def _sample_labelled_texts(
    annotated: DataFrame, limit: SampleLimit, text_col: str, spans_col: str
) -> list[LabelledText]:
    sample, spans_by_doc = span_sample(annotated, limit, text_col, spans_col)
    if unknown_kinds := {
        span.get("kind") for doc_spans in spans_by_doc for span in doc_spans
    }.difference(PII_KINDS):
        raise ValueError(
            f"Spans must be of the kinds {PII_KINDS}, not {sorted(unknown_kinds, key=str)}"
        )
    return [
        LabelledText(
            text, [Span(span["kind"], span["start"], span["end"]) for span in doc_spans]
        )
        for text, doc_spans in zip(sample.texts.to_pylist(), spans_by_doc, strict=True)
    ]


def fit_pii_tagger(
    documents: DataFrame,
    annotated: DataFrame | None = None,
    config: PiiTrainingConfig = PiiTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str = "spans",
) -> Tagger:
    """Train on a bounded sample of the corpus, which may be empty, and on a ``span_sample`` of any ``annotated`` texts.

    Annotated spans must have a ``kind`` from ``PII_KINDS``. Use them to cover locale-specific formats that the tagger
    would otherwise miss.
    """
    labelled = (
        []
        if annotated is None
        else _sample_labelled_texts(annotated, config.sample, text_col, spans_col)
    )
    return train_tagger(
        uniform_sample(documents, config.sample, id_col, text_col).to_pylist(),
        labelled,
        config,
    )


def _is_plausible(kind: str, value: str) -> bool:
    min_chars, min_digits = MIN_CHARS_AND_DIGITS[kind]
    return len(value) >= min_chars and sum(map(str.isdigit, value)) >= min_digits


def _find_spans(texts: pa.Array, tagger: Tagger) -> pa.StructArray:
    strings = texts.fill_null("").to_pylist()
    matches = [
        (doc_idx, PII_KINDS.index(kind), start, end)
        for doc_idx, text in enumerate(strings)
        for kind, start, end in find_pattern_spans(text)
    ]
    predictions = [
        (doc_idx, tag - 1, start, end)
        for doc_idx, tag, start, end in zip(*tagger.find_spans(texts), strict=True)
        if _is_plausible(PII_KINDS[tag - 1], strings[doc_idx][start:end])
    ]
    regex_spans, tagger_spans = (
        np.array(spans, np.int64).reshape(-1, 4).T for spans in (matches, predictions)
    )
    all_spans = np.hstack(
        [
            regex_spans,
            tagger_spans[:, ~overlaps(tagger_spans[[0, 2, 3]], regex_spans[[0, 2, 3]])],
        ]
    )

    order = np.lexsort(all_spans[::-1])
    doc_indices, kind_ids, starts, ends = all_spans[:, order]
    kinds = [PII_KINDS[kind_id] for kind_id in kind_ids]
    spans = to_struct_array(
        kind=pa.array(kinds, pa.string()),
        start=starts,
        end=ends,
        by_pattern=order < len(matches),
    )
    redacted = rewrite(
        texts, doc_indices, starts, ends, [f"[{kind.upper()}]" for kind in kinds]
    )
    return to_struct_array(
        spans=to_list_array(spans, doc_indices, len(texts)), redacted=redacted
    )


def find_pii(
    documents: DataFrame,
    tagger: Tagger,
    text_col: str = "text",
    output_col: str = "pii",
) -> DataFrame:
    """Add a struct column with each document's PII ``spans`` and its ``redacted`` text (null if there are no spans).

    Spans use end-exclusive code point offsets and are sorted by kind (in ``PII_KINDS`` order), then by start. All regex
    matches are included and flagged ``by_pattern``, even when matches of different kinds overlap. Tagger spans are
    included only if they do not overlap a regex match. Null and empty texts have no spans.
    """
    return annotate(
        documents, text_col, output_col, _SCHEMA, partial(_find_spans, tagger=tagger)
    )


def redact_pii(
    documents: DataFrame, tagger: Tagger, text_col: str = "text"
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. Rows without PII are returned unchanged."""
    pii_col = unique_column_name(documents, "pii")
    annotated = find_pii(documents, tagger, text_col, pii_col)
    return replace_text(annotated, text_col, F.col(pii_col)["redacted"]).drop(pii_col)
