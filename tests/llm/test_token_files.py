"""Ids read back from files equal those that the tokenizers library gives."""

from __future__ import annotations

import numpy as np
from odd_texts import documents, odd_texts
from tokenizers import Tokenizer

from roadlens.llm import token_files
from roadlens.llm.byte_pair import default_vocabulary
from roadlens.llm.token_files import BLOCK_IDS, Code, WordEncoder, code_lengths, read, write


def test_files_give_all_ids_back_in_order(spark, out_dir):
    write(documents(spark), f"{out_dir}/ids", default_vocabulary())
    rows = sorted(read(spark, f"{out_dir}/ids").collect(), key=lambda r: r.start)
    library, texts, start = Tokenizer.from_file(default_vocabulary()), odd_texts(), 0
    for row, i in zip(rows, [5, *(i for i in range(len(texts)) if i != 5)], strict=True):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_ids) == (None if i == 5 else i, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_limited_code_is_a_full_prefix_code():
    counts = np.array([0, *(2**k for k in range(30)), 0, 5])
    lengths = code_lengths(counts, longest=7)
    assert lengths.max() == 7 and (lengths[counts == 0] == 0).all()
    assert sum(2.0 ** -lengths[counts > 0]) == 1
    code, ids = Code(lengths), np.random.default_rng(1).choice(np.flatnonzero(counts), 3 * BLOCK_IDS + 5)
    bits, blocks = code.pack(ids)
    assert code.unpack([bits], np.array([len(ids)]), [blocks])[0].tolist() == ids.tolist()


def test_empty_table(spark, out_dir):
    write(documents(spark).limit(0), f"{out_dir}/none", default_vocabulary())
    assert read(spark, f"{out_dir}/none").collect() == []


def test_words_with_marks_need_no_pattern(monkeypatch):
    split = []
    monkeypatch.setattr(token_files, "split_words", lambda piece: split.append(piece))
    with open(default_vocabulary(), encoding="utf-8") as f:
        ids = WordEncoder(f.read()).encode([" plain, größer... words!"])[0]
    library = Tokenizer.from_file(default_vocabulary())
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(" plain, größer... words!", add_special_tokens=False).ids
    assert split == []
