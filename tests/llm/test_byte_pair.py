"""Encoding equals the tokenizers library's, and decoding gives the text back."""

from __future__ import annotations

from pathlib import Path

import pytest
from odd_texts import documents, odd_texts
from tokenizers import Tokenizer

from roadlens.llm.byte_pair import CACHED_PIECES, TextEncoder, Vocabulary, decode, default_vocabulary, encode, id_lists


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def test_ids_and_text_of_documents(spark, library):
    coded = decode(encode(documents(spark), default_vocabulary()), default_vocabulary(), text="decoded")
    assert coded.columns == ["doc_id", "n_words", "hit", "token_ids", "decoded"]
    rows, texts = coded.collect(), odd_texts()
    assert len(rows) == len(texts)
    got = sorted((r.token_ids, r.decoded) for r in rows)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert got == sorted((ids, library.decode(ids, skip_special_tokens=False)) for ids in want)


def test_long_words_and_forgotten_pieces(library, monkeypatch):
    vocabulary = Vocabulary(Path(default_vocabulary()).read_text())
    monkeypatch.setattr("roadlens.llm.byte_pair.CACHED_PIECES", 8)
    encoder = TextEncoder(vocabulary.merge, vocabulary.added)
    assert CACHED_PIECES > 8
    for text in ["ab" * 3000 + " end", "aaaaaaa " * 9, *filter(None, odd_texts(60, seed=3))]:
        assert id_lists(encoder.encode([text]))[0].as_py() == library.encode(text, add_special_tokens=False).ids


def test_empty_table(spark):
    coded = encode(documents(spark).limit(0), default_vocabulary())
    assert decode(coded, default_vocabulary()).collect() == []
