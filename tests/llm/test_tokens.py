"""Piece encoding against the sentencepiece library, and packing against its own limits."""

import json
import os
import zlib

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from indicio.llm import merge_pieces, packing

ODD = [None, "", " ", "  a   b ", "a\tb\n\nc", "x" * 5000, "ab " * 3000, " " * 70 + "word", "▁a▁ b", "é é ß 漢字 🙂", "<s> </s> <0x41>",
       "\x00\x7f​", "supercalifragilisticexpialidociousantidisestablishment" * 3]


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return merge_pieces.MergeEncoder(file.read())


@pytest.fixture(scope="module")
def byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_encode_as_the_library_does(encoder, text):
    assert encoder.encode(text) == encoder.library.encode(text or "")


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80))
def test_any_text_encodes_as_the_library_does(encoder, text):
    assert encoder.encode(text) == encoder.library.encode(text)


def test_both_agendas_merge_alike(encoder):
    for text in ("internationalization", "aaaaaaaabaaaa", "▁▁▁▁▁the"):
        assert encoder._short(list(text)) == encoder._long(list(text))


def test_words_in_use_are_merged_once(encoder, monkeypatch):
    monkeypatch.setattr(merge_pieces, "KEPT_STRETCHES", 2)
    fresh, merged = merge_pieces.MergeEncoder(encoder.library.serialized_model_proto()), []
    merge = fresh._short
    monkeypatch.setattr(fresh, "_short", lambda parts: merged.append("".join(parts)) or merge(parts))
    for word in ("one", "two", "three", "four", "five", "six"):
        text = f"often {word}"
        assert fresh.encode(text) == encoder.library.encode(text)
    assert merged.count("▁often") == 1 and len(merged) == 7


def test_encoded_documents_decode_to_their_texts(spark, encoder, byte_file):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (1, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = merge_pieces.encode_documents(docs, byte_file.replace("byte_bpe_50k.json", "piece_bpe_32k.model")).collect()
    assert len(found) == len(rows) and all(r.agrees for r in found)
    assert {r.doc_id: r.decoded for r in found}[5] == "x" * 5000
    assert merge_pieces.encode_documents(docs.limit(0), byte_file.replace("byte_bpe_50k.json", "piece_bpe_32k.model")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_byte_level_ids_equal_the_tokenizers_library(byte_file, text):
    if not hasattr(test_byte_level_ids_equal_the_tokenizers_library, "both"):
        with open(byte_file, encoding="utf-8") as file:
            test_byte_level_ids_equal_the_tokenizers_library.both = (
                packing.byte_level_encoder(json.load(file)), tokenizers.Tokenizer.from_file(byte_file))
    fast, library = test_byte_level_ids_equal_the_tokenizers_library.both
    text += " <|endoftext|>" + text
    assert fast.encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=60), st.sampled_from(["residual", "product"]),
       st.sampled_from([None, 3]), st.sampled_from([None, 2500]))
def test_sequences_keep_every_capacity(lengths, rule, documents, cost):
    lengths = np.array([n for n in lengths if not cost or n * n <= cost], np.int64)
    bins, offsets = packing.best_fit(lengths, packing.Limits(64, documents, cost, rule=rule))
    for b in set(bins.tolist()):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert (offsets[own] == np.cumsum(lengths[own]) - lengths[own]).all()
        assert lengths[own].sum() <= 64 and len(own) <= (documents or 64)
        assert (lengths[own] ** 2).sum() <= (cost or 64**2)


def test_packed_documents_hold_every_token_once(spark, byte_file):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = packing.pack_documents(docs, byte_file, end_id=2).toPandas()
    library = tokenizers.Tokenizer.from_file(byte_file)
    assert found.groupby("sequence_id")["length"].sum().max() <= 1024
    for doc, text in rows[:-1]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for p in found[found["doc_id"] == doc].itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
            assert p.length == 1024 or p.piece == 0
    assert (found["doc_id"] == 0).sum() == 2  # the repeated row is packed too
    assert packing.pack_documents(docs.limit(0), byte_file, end_id=2).count() == 0
