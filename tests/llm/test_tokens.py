"""Tests that fragment-based token counts and IDs match the tokenizer libraries on full texts."""

import os
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS
from tests.support import collect_multiset
from tillvoice.llm.batches import slice_by_bytes
from tillvoice.llm.tokens import build_fragment_encoder, token_count
from tillvoice.llm.vocabularies import load_vocabulary

VOCABULARY_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [*"ab Z.,!\n\t'1é日😀ΣßЖ▁\u00a0\u0301\u2003\u3000\x85"]
TEXT_FRAGMENTS += [" ", "  ", "'s", "the", "<|endoftext|>", "<s>"]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
TEXT_BATCH_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1, max_size=20)


@cache
def whole_text_encoder(file: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder_of(file: str):
    return build_fragment_encoder(load_vocabulary(file))


@pytest.mark.parametrize("file", VOCABULARY_FILES)
@given(TEXT_BATCH_STRATEGY)
def test_fragment_encoding_matches_full_text_encoding(file, texts):
    expected = [whole_text_encoder(file)(text) for text in texts]
    token_ids, offsets = encoder_of(file).ids(pa.array(texts))
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected
    assert encoder_of(file).lengths(pa.array(texts)).tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("file", VOCABULARY_FILES)
def test_splits_long_text_into_short_fragments(file):
    fragments = encoder_of(file).split(pa.array([LONG_TEXT]))[0].to_pylist()
    assert "".join(fragments) == LONG_TEXT and max(map(len, fragments)) < 50


def test_encodes_full_text_when_tokens_span_spaces(tmp_path):
    vocabulary = {"x": 0, " ": 1, "y": 2, "x ": 3, "x y": 4}
    Tokenizer(models.BPE(vocabulary, [("x", " "), ("x ", "y")])).save(
        str(tmp_path / "wide.json")
    )
    encoder = build_fragment_encoder(load_vocabulary("wide.json", str(tmp_path)))
    assert encoder.ids(pa.array(["x y y"]))[0].tolist() == [4, 1, 2]


def test_batches_are_sliced_by_byte_size():
    texts = pa.array(["é" * 3, "abcd", "x" * 50, "", "abc"])
    assert list(slice_by_bytes(texts, 10)) == [slice(0, 2), slice(2, 3), slice(3, 5)]


@pytest.mark.parametrize("file", VOCABULARY_FILES[::2])
def test_edge_case_rows(odd_docs, no_docs, file):
    token_count_col = token_count("text", load_vocabulary(file))
    expected = Counter(
        (doc_id, len(whole_text_encoder(file)(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_multiset(odd_docs.select("doc_id", token_count_col)) == expected
    assert no_docs.select(token_count_col).isEmpty()


def test_rejects_missing_or_unsupported_vocabulary_file(tmp_path):
    with pytest.raises(FileNotFoundError):
        load_vocabulary("missing.json", str(tmp_path))
    with pytest.raises(ValueError, match="neither"):
        load_vocabulary("words.txt")
