"""Tests for sequence packing: lossless token ID round trips and minimal unused capacity."""

import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from policylake.llm.packing import Piece, solve_subset_sum, pack, pack_documents
from policylake.llm.tokens import CachingEncoder, load_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer_ids(name):
    rng = random.Random(1)
    tokenizer = load_tokenizer(get_tokenizer_path(name))
    fragments = [
        *"    \n\n\t.,!?:;'12",
        "the",
        "It",
        "'s",
        "'ll",
        "é",
        "語",
        "😀",
        "...",
        "\r\n",
        "\x00",
    ]
    fragments += [" ", " ", "　", "\x85", "\x1c", "<|endoftext|>", "<|", "—"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    encoder = CachingEncoder(tokenizer, {})
    for batch in (texts[:2000], texts[2000:], [""], ["", " ", ""]):
        actual = [ids.tolist() for ids in encoder.encode(pa.array(batch))]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_every_token_is_packed_exactly_once(spark):
    rows = [*((n, prose(n, n * 7 % 300)) for n in range(300)), *EDGE_CASE_ROWS]
    pieces = pack_documents(
        documents(spark, rows), get_tokenizer_path(), 0, capacity=256
    ).collect()
    tokenizer = load_tokenizer(get_tokenizer_path())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) == 256 and sum(length < 252 for length in lengths) <= 3


def test_subset_sum_matches_brute_force_optimum():
    rng = random.Random(2)
    for _ in range(300):
        counts_by_length = {
            length: rng.randint(1, 3) for length in rng.sample(range(1, 40), 4)
        }
        capacity = rng.randrange(90)
        candidates = product(
            *(
                range(0, length * n + 1, length)
                for length, n in counts_by_length.items()
            )
        )
        selected_lengths = solve_subset_sum(counts_by_length.items(), capacity)
        assert sum(selected_lengths) == max(
            total for total in map(sum, candidates) if total <= capacity
        )
        assert Counter(selected_lengths) <= Counter(counts_by_length)


def get_packed_lengths(lengths, capacity, most_slack, pool_tokens=10**6):
    unsplit_pieces = (
        Piece(n, length, 0, np.zeros(length)) for n, length in enumerate(lengths)
    )
    sequences = pack(unsplit_pieces, capacity, most_slack, pool_tokens)
    return [[len(piece.ids) for piece in sequence] for sequence in sequences]


def test_fills_sequences_without_splitting_where_greedy_packing_fails():
    assert get_packed_lengths([5, 4, 4, 3, 2, 2], 10, most_slack=0) == [
        [5, 2, 3],
        [4, 2, 4],
    ]


@pytest.mark.parametrize("pool_tokens", [1024, 10**6])
def test_splits_pieces_that_do_not_fit_together_unless_slack_is_allowed(pool_tokens):
    split_lengths = get_packed_lengths([600] * 128, 1024, 4, pool_tokens)
    assert list(map(sum, split_lengths)) == [1024] * 75
    assert get_packed_lengths([600] * 128, 1024, 1024, pool_tokens) == [[600]] * 128
