from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liftline.llm import queries
from liftline.llm.differencing import assign_balanced_windows, pack_windows
from liftline.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    plan_chunks,
)
from liftline.llm.tokens import TextEncoder, tokenizer_file
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.PACKING_TOKENIZER)


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def reference_window_loads(sizes, n_windows):
    partitions = [[size] + [0] * (n_windows - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: max(loads) - min(loads))
        first = sorted(partitions.pop())
        second = sorted(partitions.pop(), reverse=True)
        partitions.append(np.add(first, second).tolist())
    return sorted(filter(None, partitions[0]))


def assert_contiguous(pieces, group_col, offset_col, max_length):
    pieces = pieces.sort_values([group_col, offset_col])
    ends = pieces.groupby(group_col)["length"].cumsum()
    assert (pieces[offset_col] == ends - pieces["length"]).all()
    assert ends.max() <= max_length


@pytest.mark.parametrize("n_windows", [1, 2, 3, 7, 20, 80])
def test_differencing_matches_reference_karmarkar_karp(n_windows):
    sizes = np.random.default_rng(n_windows).integers(1, 10**9, 60)
    assert sorted(
        np.bincount(assign_balanced_windows(sizes, n_windows), sizes)
    ) == reference_window_loads(sizes.tolist(), n_windows)


def test_window_count_increases_when_capacity_is_exceeded():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(pack_windows(sizes, 16), sizes)) == [14, 16]
    assert len(set(pack_windows(sizes, 15))) == 3
    with pytest.raises(ValueError, match="does not fit"):
        pack_windows(sizes, 7)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 70), min_size=1), st.booleans())
def test_plan_chunks_covers_each_token_once_within_capacity(lengths, cut_overhang):
    pieces = plan_chunks(
        np.array(lengths), PackingConfig(capacity=16, cut_overhang=cut_overhang)
    )
    tokens = [
        (doc_index, start + pos)
        for doc_index, start, length, _ in zip(*pieces, strict=True)
        for pos in range(length)
    ]
    assert sorted(tokens) == [
        (doc_index, pos)
        for doc_index, length in enumerate(lengths)
        for pos in range(length)
    ]
    assert pieces.length.min() > 0
    assert set(np.bincount(pieces.window, pieces.length)) <= set(range(1, 17))
    assert cut_overhang or not (pieces.start % 16).any()


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(queries.PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_encoder_matches_tokenizer_on_arbitrary_text(name, by_word):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json, max_words=40)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [*" \t\n\x1c\u00a0.,'aAIjJsΣİ\u0301\u0307\u030c1", "'re", "<|endoftext|>"]
    )
    fragments |= st.text(max_size=3)

    @settings(deadline=None, database=None, derandomize=True, max_examples=500)
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=4)
    )
    def assert_matches_tokenizer(texts):
        ids, counts = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert encoder.by_word == by_word
    assert_matches_tokenizer()


def test_documents_round_trip_through_assembled_sequences(spark, path):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 3 * seed) for seed in range(80))]
    packed = pack_documents(
        documents(spark, texts), path, PackingConfig(capacity=256, pool_tokens=3000)
    )
    pieces = packed.toPandas().sort_values("start")
    restored = [[] for _ in texts]
    sequences = {
        row["sequence_id"]: row for row in assemble_sequences(packed, 256).collect()
    }
    for piece in pieces.itertuples():
        ids = np.frombuffer(sequences[piece.sequence_id]["token_ids"], "<u4")
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == reference_token_ids(path, texts)
    assert_contiguous(pieces, "sequence_id", "offset", 256)
    for row in sequences.values():
        assert len(row["token_ids"]) == 4 * (
            row["n_tokens"] if row["n_tokens"].bit_count() == 1 else 256
        )


def test_packing_is_independent_of_row_order_within_partition(spark, path):
    docs = documents(spark, [prose(seed) for seed in range(50)])
    assert_same_rows(
        *(
            pack_documents(df.coalesce(1), path)
            for df in (docs, docs.orderBy("text").limit(50))
        )
    )


def test_packed_pieces_have_correct_token_ids_and_minimal_padding(
    spark, corpus_dir, path
):
    expected_ids = reference_token_ids(
        path,
        collect_sorted_by_id(
            spark.read.parquet(f"{corpus_dir}/documents.parquet"), "text"
        ),
    )
    pieces = queries.packed_pieces(spark, corpus_dir).toPandas()
    for piece in pieces.itertuples():
        doc_token_ids = np.array(expected_ids[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(doc_token_ids),
            zlib.crc32(doc_token_ids[piece.start :][: piece.length]),
        )
    assert pieces.groupby("doc_id")["length"].sum().tolist() == list(
        map(len, expected_ids)
    )
    assert_contiguous(pieces, "doc_id", "start", np.inf)
    assert_contiguous(pieces, "sequence_id", "offset", 2048)
    assert pieces["length"].sum() > 0.99 * 2048 * pieces["sequence_id"].nunique()
