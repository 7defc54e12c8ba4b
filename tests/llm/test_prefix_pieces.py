"""Prefix-wise encoding against the tokenizers library."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from indicio.llm import prefix_pieces

ODD = [None, "", "  ", "It's  the\tcat's\x1cpaw", "x" * 5000, "aaaa aaaaa", "ab " * 3000, "É é ΣΑΣ İ 漢字 🙂", "a<|endoftext|>B<|startoftext|>",
       "1234 ###, <|endoftext", "\x00\x7f​", "nonbreaking space"]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder(file):
    with open(file, encoding="utf-8") as content:
        return prefix_pieces.PrefixEncoder(content.read())


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(file)


def same(encoder, library, text):
    ids = encoder.encode(text)
    expected = library.encode(text or "", add_special_tokens=False).ids
    return np.frombuffer(ids, "<u4").tolist() == expected and encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_encode_and_decode_as_the_library_does(encoder, library, text):
    assert same(encoder, library, text)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("abeinrst'é ", max_size=60)))
def test_any_text_encodes_as_the_library_does(encoder, library, text):
    assert same(encoder, library, text)


def test_two_tokens_are_compatible_when_their_joined_text_encodes_to_them(encoder, library):
    own = encoder.vocabulary
    inner = [i for i, piece in enumerate(own.pieces[:3000]) if piece.isascii() and piece.isalpha() and piece.islower()]
    whole = [i for i, piece in enumerate(own.pieces[:3000]) if piece.endswith("</w>") and piece[:-4].isascii() and piece[:-4].isalpha() and piece.islower()]
    for left, right in zip(inner * 3, whole + whole[7:] + whole[31:]):
        text = own.pieces[left] + own.pieces[right].removesuffix("</w>")
        assert own.compatible(left, right) == (library.encode(text, add_special_tokens=False).ids == [left, right])


def test_documents_keep_their_rows(spark, file, library):
    rows = [(i, t, b"x") for i, t in enumerate(ODD)] + [(None, "no id", b"x"), (3, ODD[3], b"x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    found = prefix_pieces.encode_documents(docs, file).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is not None:
            expected = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
            assert np.frombuffer(row.ids, "<u4").tolist() == expected
    assert prefix_pieces.encode_documents(docs.limit(0), file).count() == 0
