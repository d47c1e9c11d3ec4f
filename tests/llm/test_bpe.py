"""Tests for the streaming BPE tokenizer, using the ``tokenizers`` library as the reference."""

import hashlib
import os
import random
import sys
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from grantlake.llm import queries
from grantlake.llm.bpe import decode_tokens, encode_texts, round_trip
from grantlake.llm.bpe_transducer import (
    StreamDecoder,
    StreamEncoder,
    Tokenizer,
    compute_lookahead,
)
from grantlake.llm.datasets import TOKENIZER_FILE, load_corpus_tokenizer
from grantlake.llm.tokenizer_file import load_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    assert_rows,
    make_documents_df,
    random_text,
    read_table_rows,
)

FRAGMENTS = [
    *"'rselv1.é東🙂𝐀 \n\t\x1c\x85",
    "'re",
    "'ll",
    " " * 12,
    "!" * 11,
    "abcdefghijkl",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return load_corpus_tokenizer(tokenizer_dir)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir, TOKENIZER_FILE))


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def expected_ids(library, text):
    return packed(library.encode(text or "", add_special_tokens=False).ids)


def encode_in_chunks(tokenizer, text, chunk_size):
    encoder = StreamEncoder(tokenizer)
    return b"".join(
        encoder.feed(text[offset : offset + chunk_size])
        for offset in range(0, len(text), chunk_size)
    ) + encoder.feed("", True)


def small_tokenizer(merges):
    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in merges
    ]
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    return Tokenizer(vocab, merges, {}, lambda text: [text] if text else []), vocab


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), st.integers(1, 30)
)
def test_chunked_encoding_matches_library(tokenizer, library, text, chunk_size):
    assert encode_in_chunks(tokenizer, text, chunk_size) == expected_ids(library, text)


def test_pre_tokenization_matches_library_across_unicode_planes(tokenizer, library):
    text = "".join(
        f"a{chr(code_point)}1"
        for code_point in (*range(0xD800), *range(0xE000, sys.maxunicode, 7))
    )
    expected = [
        stop - start
        for _, (start, stop) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [len(pre_token) for pre_token in tokenizer.split(text)] == expected


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "=-", " ", "0123456789", "東京é"]
)
def test_encoder_buffer_stays_bounded_for_long_pre_token(tokenizer, library, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=20_000))
    encoder, ids = StreamEncoder(tokenizer), b""
    for offset in range(0, len(text), 100):
        ids += encoder.feed(text[offset : offset + 100])
        assert encoder.n_held < 3 * tokenizer.merges.lookahead
    assert ids + encoder.feed("", True) == expected_ids(library, text)


def test_lookahead_equals_longest_merge_chain():
    assert compute_lookahead([]) == 0
    assert compute_lookahead([(b"a", b"b"), (b"b", b"c"), (b"c", b"d")]) == 1
    assert compute_lookahead([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]) == 3


@pytest.mark.parametrize("seed", range(40))
def test_lookahead_suffices_for_random_merge_lists(seed):
    rng = random.Random(seed)
    known_tokens, merges = [b"a", b"b", b"c"], []
    while len(merges) < 12:
        left, right = rng.choices(
            known_tokens, [1 / len(token) ** 2 for token in known_tokens], k=2
        )
        if left + right not in known_tokens:
            known_tokens.append(left + right)
            merges.append((left, right))
    tokenizer, vocab = small_tokenizer(merges)
    text = "".join(rng.choices("abc", k=3000))
    tokens = b"".join(b"<%c>" % byte for byte in text.encode())
    for left, right in merges:
        tokens = tokens.replace(b"<%s><%s>" % (left, right), b"<%s>" % (left + right))
    assert encode_in_chunks(tokenizer, text, 7) == packed(
        [vocab[token] for token in tokens[1:-1].split(b"><")]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.integers(90, 260) | st.integers(50_250, 50_260) | st.integers(0, 50_000)
    )
)
def test_incremental_decoding_matches_library(tokenizer, library, ids):
    decoder = StreamDecoder(tokenizer)
    text = "".join(decoder.feed(packed([token_id])) for token_id in ids) + decoder.feed(
        b"", True
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizers(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(Path(tokenizer_dir, "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="earlier"):
        small_tokenizer([(b"ab", b"c"), (b"a", b"b")])


def test_round_trip_handles_edge_cases_and_long_text(spark, tokenizer, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, random_text(random.Random(1), 30_000)),
        (2, "a<|endoftext|>b"),
    ]
    expected = [
        (
            doc_id,
            expected_ids(library, text),
            len(expected_ids(library, text)) // 4,
            text or "",
        )
        for doc_id, text in rows
    ]
    docs = make_documents_df(spark, rows)
    for result in (
        round_trip(docs, tokenizer),
        decode_tokens(encode_texts(docs, tokenizer), tokenizer),
    ):
        assert_rows(
            result.select("doc_id", "token_ids", "n_tokens", "decoded"), expected
        )
        assert_extra_columns_kept(result)
    assert round_trip(make_documents_df(spark, []), tokenizer).collect() == []


def test_query_returns_expected_digests(spark, sample, library):
    def build_expected_row(doc_id, text):
        ids = expected_ids(library, text)
        return (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(*row)
        for row in read_table_rows(sample, "documents", "doc_id", "text")
    ]
    assert_rows(queries.bpe_round_trip(spark, sample.path), expected)
