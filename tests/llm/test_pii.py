"""All addresses, numbers and keys in these tests are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftline.llm import char_tagger, queries
from liftline.llm.char_tagger import Tagger, decode_tags
from liftline.llm.pii import PII_KINDS, find_pii, fit_pii_tagger, redact_pii
from liftline.llm.pii_examples import SyntheticExampleGenerator
from liftline.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from liftline.runtime import literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(documents(spark, map(prose, range(100))))


def reference_spans(text):
    def is_valid_card_number(digits):
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: is_valid_card_number(re.findall("[0-9]", value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def path_scores(emissions, transitions):
    """Return all possible tag paths and their scores, given emissions of shape (time, tag)."""
    paths = np.array(list(product(range(len(transitions)), repeat=len(emissions))))
    return paths, emissions[np.arange(len(emissions)), paths].sum(1) + transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(1)


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._- +()é٣0",
                "@b.c",
                "1.2",
                ".0255",
                ".256",
                "4111",
                "1111",
                "4111111111111111",
            ]
        )
    )
)
def test_pattern_spans_match_reference(parts):
    assert find_pattern_spans("".join(parts)) == reference_spans("".join(parts))


def test_patterns_avoid_excessive_backtracking_on_long_runs():
    text = f"{'a' * 300_000} {'7' * 300_000}.1.1.1 {'8' * 300_000} me@example.org"
    assert find_pattern_spans(text) == [("email", len(text) - 14, len(text))]


@pytest.mark.parametrize("margin", [0, 3])
def test_emissions_match_reference_lstm(margin):
    rng = np.random.default_rng(margin)
    network = Tagger.untrained(3, 4, 2, rng)
    symbols = rng.integers(32, 129, (11, 5))

    def run_lstm(direction, sequence):
        hidden = cell = np.zeros(4)
        for symbol in sequence:
            gate_inputs = (
                network.cells[direction] @ [*network.embeddings[:, symbol], *hidden, 1]
            ).reshape(4, -1)
            input_gate, forget_gate, output_gate = 1 / (
                1 + np.exp(-2 * gate_inputs[:3])
            )
            cell = forget_gate * cell + input_gate * np.tanh(gate_inputs[3])
            hidden = output_gate * np.tanh(cell)
            yield network.readout[direction] @ [*hidden, 1]

    expected = np.dstack(
        [
            np.add([*run_lstm(0, text)], [*run_lstm(1, text[::-1])][::-1])
            for text in symbols.T
        ]
    )
    np.testing.assert_allclose(
        network.emissions(symbols, margin), expected[margin : 11 - margin], atol=1e-6
    )


def test_spans_are_independent_of_batching(tagger, monkeypatch):
    monkeypatch.setattr(char_tagger, "WINDOWS_AT_ONCE", 16)
    texts = [
        f"1234-5678-9012-3456 {prose(seed, 9 * seed)} 555-010-2345" if seed % 5 else ""
        for seed in range(30)
    ]
    unbatched = [
        (row, *span)
        for row, text in enumerate(texts)
        for _, *span in zip(*tagger.find_spans(pa.array([text])))
    ]
    assert len(unbatched) >= 24
    assert list(zip(*tagger.find_spans(pa.array(texts)), strict=True)) == unbatched


def test_gradient_matches_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(0)
    network = Tagger(
        *(values.astype(float) for values in Tagger.untrained(3, 4, 2, rng))
    )
    symbols = rng.integers(40, 46, (5, 2))
    tags = rng.integers(0, 3, (5, 2))

    def loss(tagger):
        total = 0.0
        for emissions, target_tags in zip(
            tagger.emissions(symbols).transpose(2, 0, 1), tags.T, strict=True
        ):
            for transitions in (tagger.transitions, np.zeros((3, 3))):
                paths, scores = path_scores(emissions, transitions)
                total += (
                    np.logaddexp.reduce(scores)
                    - scores[(paths == target_tags).all(axis=1)].item()
                )
        return total

    for name, gradient in network.gradient(symbols, tags)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


@pytest.mark.parametrize("seed", range(12))
def test_decoding_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(28, 3)) * rng.choice(
        [1, 30], (28, 1), p=[seed / 11, 1 - seed / 11]
    )
    transitions = rng.normal(size=(3, 3))
    segment_starts = np.array([0, 1, 7, 10, 14, 21])
    expected = []
    for segment in np.split(emissions, segment_starts[1:]):
        paths, scores = path_scores(segment, transitions)
        expected += paths[
            np.argmax(
                scores + transitions[0, paths[:, 0]] + transitions[paths[:, -1], 0]
            )
        ].tolist()
    assert decode_tags(emissions, transitions, segment_starts).tolist() == expected


def test_decoding_candidate_segments_matches_full_text_decoding(tagger):
    generator = SyntheticExampleGenerator([prose(500)], seed=5)
    for text in (generator.example(kind).text for kind in [*PII_KINDS, None] * 5):
        symbols = char_tagger.encode_symbols(
            ("\n" * char_tagger.MARGIN + text).ljust(char_tagger.WINDOW, "\n").encode()
        )
        emissions = tagger.emissions(symbols[:, None])[char_tagger.MARGIN :][
            : len(text), :, 0
        ]
        tags = np.zeros(len(text), int)
        for _, tag, start, end in zip(
            *tagger.find_spans(pa.array([text])), strict=True
        ):
            tags[start:end] = tag
        assert (
            tags.tolist()
            == decode_tags(emissions, tagger.transitions, np.array([0])).tolist()
        )


@pytest.mark.parametrize("kind", [*PII_KINDS, None])
def test_detects_held_out_pii_with_exact_offsets(spark, tagger, kind):
    generator = SyntheticExampleGenerator(
        [prose(seed) for seed in range(200, 220)], seed=7
    )
    examples = [generator.example(kind) for _ in range(300)]
    results = collect_sorted_by_id(
        find_pii(documents(spark, (example.text for example in examples)), tagger),
        "pii.spans",
    )
    actual = [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in results
    ]
    assert (
        np.mean(
            [
                set(spans) == set(example.spans)
                for spans, example in zip(actual, examples, strict=True)
            ]
        )
        > 0.85
    )


def test_detects_full_span_across_window_boundaries(spark, tagger):
    value = "1234-5678-9012-3456"
    stride = char_tagger.WINDOW - 2 * char_tagger.MARGIN
    starts = range(stride - 25, stride + 5)
    pii_df = find_pii(
        documents(
            spark, (f"é{prose(1)[: start - 2]} {value} {prose(2)}" for start in starts)
        ),
        tagger,
    )
    expected = [
        [
            {
                "kind": "card",
                "start": start,
                "end": start + len(value),
                "by_pattern": False,
            }
        ]
        for start in starts
    ]
    assert collect_sorted_by_id(pii_df, "pii.spans") == expected


def test_learns_local_phone_format_from_annotated_spans(spark, tagger):
    number = "030 / 12 34 56-78 App. 9"
    contexts = [(prose(seed, 20 + seed % 7), prose(-seed, 20)) for seed in range(120)]
    rows = [
        (f"{left} {number} {right}", [("phone", len(left) + 1, len(left + number) + 1)])
        for left, right in contexts
    ]
    custom_tagger = fit_pii_tagger(
        documents(spark, map(prose, range(100))),
        literal_table(spark, rows[:100], ANNOTATED_SCHEMA),
    )
    test_df = documents(spark, (text for text, _ in rows[100:]))
    expected = [f"{left} [PHONE] {right}" for left, right in contexts[100:]]
    assert (
        collect_sorted_by_id(redact_pii(test_df, custom_tagger), "text")
        == expected
        != collect_sorted_by_id(redact_pii(test_df, tagger), "text")
    )


def test_rejects_unknown_span_kind(spark):
    with pytest.raises(ValueError, match="shoe_size"):
        fit_pii_tagger(
            documents(spark, []),
            literal_table(
                spark, [("size 44", [("shoe_size", 5, 7)])], ANNOTATED_SCHEMA
            ),
        )


def test_redaction_replaces_pii_and_preserves_other_text(spark, tagger):
    secret = "3f9a1c0b7d2e48569a0c1b2d3e4f5a6b7c8d9e0f"
    text = f'Écris à ana.b@example.org or +1 (555) 010-2345, from 10.0.0.12 with token = "{secret}" in 2021.'
    clean_texts = [
        *EDGE_CASE_TEXTS[:10],
        prose(300, 30_000),
        "Version 2.0 costs $1,250.00 since 2021-03-04.",
    ]
    redacted = collect_sorted_by_id(
        redact_pii(documents(spark, [text, *clean_texts]), tagger), "text"
    )
    assert redacted == [
        'Écris à [EMAIL] or [PHONE], from [IP] with token = "[SECRET]" in 2021.',
        *clean_texts,
    ]


def test_pii_query_returns_all_pattern_matches_plus_tagger_spans(spark, corpus_dir):
    texts, tagger_matches = (
        collect_sorted_by_id(
            spark.read.parquet(f"{corpus_dir}/documents.parquet"), "text"
        ),
        [],
    )
    for row in queries.personal_data(spark, corpus_dir).collect():
        text = texts[row["doc_id"]]
        pattern_spans, spans = [
            ":".join(map(str, span)) for span in reference_spans(text)
        ], re.findall("[^,]+", row["spans"])
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PATTERN_KINDS] == [
            "".join(pattern_spans).count(kind) for kind in PATTERN_KINDS
        ]
        assert [span for span in spans if span in pattern_spans] == pattern_spans
        tagger_matches += [
            text[slice(*map(int, span.split(":")[1:]))]
            for span in spans
            if span not in pattern_spans
        ]
    assert tagger_matches
    assert all(re.search("[0-9]", value) for value in tagger_matches)
