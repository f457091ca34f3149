from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from siftgate.llm.packing import assemble_sequences, pack_pieces
from siftgate.llm.packing_plan import PackingPattern, plan_packing, solve_repeats
from siftgate.llm.queries import TOKENIZER, packed_pieces
from siftgate.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from siftgate.sources.datasets import read_dataset
from tests.llm.corpora import (
    make_documents,
    make_dataframe,
    make_numbered_documents,
    generate_text,
    with_extra_columns,
)


def encode_texts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def assert_valid_packing(pieces, window):
    """Assert that sequences are numbered consecutively, have no gaps or overlaps and fit `window`. Return their count."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= window
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize("seed", range(5))
def test_repeats_satisfy_nnls_optimality_conditions(seed):
    exact_fit_patterns = np.array(
        [
            sizes
            for sizes in combinations_with_replacement(range(41), 3)
            if sum(sizes) == 40
        ]
    )
    histogram = np.random.default_rng(seed).integers(0, 1000, 41) * np.linspace(
        2, 0.1, 41
    )
    packing_matrix = np.array(
        [np.bincount(sizes, minlength=41)[1:] for sizes in exact_fit_patterns]
    ).T
    repeats = solve_repeats(exact_fit_patterns, histogram)
    neg_gradient = packing_matrix.T @ (histogram[1:] - packing_matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.01
        and abs(neg_gradient[repeats > 0]).max() < 0.01
    )


def test_least_squares_finds_perfect_packing_missed_by_greedy_largest_first():
    patterns = plan_packing({11: 600, 7: 1200, 6: 600, 5: 600, 4: 600}, capacity=20)
    assert set(patterns) == {
        PackingPattern((11, 5, 4), 600, True),
        PackingPattern((7, 7, 6), 600, True),
    }


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 32), st.integers(0, 20) | st.integers(0, 10**13)),
    st.integers(1, 4),
)
def test_plan_allocates_exactly_one_slot_per_piece(histogram, depth):
    slot_counts = Counter()
    for pattern in plan_packing(histogram, 32, depth):
        assert sum(pattern.sizes) <= 32 and pattern.repeats > 0
        for size in pattern.sizes:
            slot_counts[size] += pattern.repeats
    assert slot_counts == +Counter(histogram)


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(shuffling_spark, name):
    edge_cases = [
        None,
        "",
        " \n",
        "It's  ΟΔΟΣ\u00a0e\u0301 \u0301x <|endoftext|>'s\x1c12😀",
        "a " * 63,
        "b " * 64,
    ]
    texts = [
        *edge_cases,
        generate_text(0, 20_000),
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    pieces_df = tokenize_and_chunk(
        with_extra_columns(
            make_numbered_documents(shuffling_spark, texts), "ids start"
        ),
        resolve_tokenizer_path(name),
        2,
        64,
    )
    packed_df = pack_pieces(pieces_df, window=64, max_sizes=20)
    assert_valid_packing(packed_df.collect(), 64)
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df, 64, pad_id=7).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert token_ids[sequence.n_tokens :] == [7] * (
            0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        )
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = token_ids[
                piece.offset : piece.offset + piece.length
            ]
    reconstructed = [
        [
            token
            for _, token_ids in sorted(pieces_by_doc[doc_id].items())
            for token in token_ids
        ]
        for doc_id in range(len(texts))
    ]
    assert reconstructed == encode_texts(name, texts)


@pytest.mark.parametrize(
    ("length", "min_fill", "n_sequences"),
    [(25, 0.97, 750), (51, 0, 3000), (51, 0.97, 1530)],
)
def test_equal_length_pieces_are_split_only_when_below_min_fill(
    shuffling_spark, length, min_fill, n_sequences
):
    token_ids = np.arange(length, dtype="<u4")
    schema_ddl = "doc_id bigint, start bigint, length bigint, ids binary"
    pieces_df = make_dataframe(
        shuffling_spark, [(None, 0, length, token_ids.tobytes())] * 3000, schema_ddl
    )
    packed_rows = pack_pieces(
        with_extra_columns(pieces_df, "size rank offset _piece"),
        window=100,
        min_fill=min_fill,
    ).collect()
    assert assert_valid_packing(packed_rows, 100) == n_sequences and (
        len(packed_rows) == 3000
    ) == (n_sequences != 1530)
    assert all(
        piece.ids == token_ids[piece.start : piece.start + piece.length].tobytes()
        for piece in packed_rows
    )
    assert set(
        Counter(
            np.frombuffer(b"".join(piece.ids for piece in packed_rows), "<u4")
        ).values()
    ) == {3000}
    assert {(piece.size, piece.rank, piece["_piece"]) for piece in packed_rows} == {
        ("extra",) * 3
    }


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces_df = tokenize_and_chunk(
        make_documents(spark, [(None, None), (None, "")]),
        resolve_tokenizer_path(TOKENIZER),
        2,
        64,
    )
    assert (
        assemble_sequences(pack_pieces(pieces_df, 64), 64).first().ids
        == b"\2\0\0\0" * 2
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_and_chunk(
                make_numbered_documents(spark, []),
                resolve_tokenizer_path(TOKENIZER),
                2,
                64,
            ),
            64,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_dataframe(spark, [(0,), (65,), (None,), (64,)], "length int"), 64
        )


def test_query_packs_all_documents_with_under_one_percent_padding(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    doc_ids, texts = zip(
        *read_dataset(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    tokens_by_doc = dict(zip(doc_ids, encode_texts(TOKENIZER, texts)))
    pieces = sorted(packed_pieces(spark, data_dir).collect())
    packed_token_counts = dict.fromkeys(tokens_by_doc, 0)
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (
            packed_token_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        ) and length > 0
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        packed_token_counts[doc_id] += length
    assert packed_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sum(piece.start % 4096 > 0 for piece in pieces) < 0.02 * len(pieces)
    assert sum(map(len, tokens_by_doc.values())) > 0.99 * 4096 * assert_valid_packing(
        pieces, 4096
    )
