"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into words as the vocabulary's splitter does. A word's symbols
start as single bytes; again and again the adjacent pair of lowest rank is
merged, the leftmost one first, until no pair of the vocabulary is left. A
segment tree over the ranks of adjacent pairs keeps that pair at its root,
and a merge updates three leaves, so a word of n bytes takes O(n log n)
steps, however long it is. Short words advance side by side as rows of one
array of trees; a long word has a tree to itself.

Words repeat, so each Python worker keeps the ids of up to :data:`CACHED_PIECES` pieces
of text and forgets those not seen lately.

Defined results: null and empty texts have no ids, and no ids decode to the
empty text. Strings of the vocabulary's added tokens become those tokens.
Ids without a token decode to nothing; bytes that are no UTF-8 decode to U+FFFD.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.common import read_columns, slices, text_blocks

CACHED_PIECES = 400_000
LONGEST_CACHED = 64
BLOCK_BYTES = 1 << 20
IDS_AT_ONCE = 1 << 17
TREE_CELLS = 1 << 15
WIDEST_SHARED = 6
VOCABULARY_FILE = "byte_bpe_50k.json"

# The splitter of byte-level vocabularies: contractions, letters, digits, other marks, white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_word = regex.compile(WORD_PATTERN)
_space_before_word = regex.compile(r" (?=\S)")
# White space that a splitter treats apart from single spaces and line ends: the rest of Unicode's White_Space, and runs.
_UNUSUAL_SPACE = [*"\t\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B)), "  ", " \n", "\n ", "\n\n"]
_NONE = 1 << 62
_NO_PAIR = np.iinfo(np.int32).max


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and ranked merges of a byte-level BPE vocabulary in ``tokenizers`` JSON."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        splitter = parsed.get("pre_tokenizer") or {}
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or parsed.get("normalizer"):
            raise ValueError("only byte-level vocabularies without a normalizer or prefix space are supported")
        ids = parsed["model"]["vocab"]
        letters = byte_letters()
        back = {c: bytes([b]) for b, c in letters.items()}
        added = {t["content"]: t["id"] for t in parsed.get("added_tokens", ())}
        self.added = {t: np.uint32(i).tobytes() for t, i in added.items()}
        self.first_ids = np.array([ids[letters[b]] for b in range(256)], np.int32)
        self.tokens = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for token, i in [*ids.items(), *added.items()]:
            self.tokens[i] = b"".join(back.get(c) or c.encode() for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.ranks = {ids[a] * len(self.tokens) + ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        self.pairs = np.array([*sorted(self.ranks), _NONE])
        self.pair_ranks = np.array([*map(self.ranks.get, self.pairs[:-1].tolist()), -1])

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        out = [b""] * len(words)
        widths = np.array([max(1, len(w) - 1).bit_length() for w in words], np.int64)
        for width in np.unique(widths).tolist():
            group = np.flatnonzero(widths == width).tolist()
            if width > WIDEST_SHARED:
                for i in group:
                    out[i] = self._merge_long(words[i])
                continue
            step = TREE_CELLS >> width
            for k in range(0, len(group), step):
                part = group[k : k + step]
                for i, ids in zip(part, self._merge_short([words[i] for i in part], 1 << width)):
                    out[i] = ids
        return out

    def _leaves(self, left: np.ndarray, right: np.ndarray, column: np.ndarray, width: int) -> np.ndarray:
        """Leaves of a tree: rank * width + column, so that a root is the leftmost pair of lowest rank."""
        pair = left * np.int64(len(self.tokens)) + right
        at = np.searchsorted(self.pairs, pair)
        known = (self.pairs[at] == pair) & (right >= 0)
        return np.where(known, self.pair_ranks[at] * width + column, _NO_PAIR).astype(np.int32)

    def _merge_short(self, words: list[bytes], width: int) -> list[bytes]:
        """Merges words of at most ``width`` bytes, a power of two, each in a tree of its own."""
        n, lengths = len(words), np.array([len(w) for w in words])[:, None]
        column = np.arange(width, dtype=np.int32)
        used = column < lengths
        symbol = np.full((n, width + 1), -1, np.int32)  # the last column stands for "no neighbour"
        symbol[:, :width][used] = self.first_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.where(column + 1 < lengths, column + 1, width).ravel()
        before = np.tile(np.where(column > 0, column - 1, width), n)
        tree = np.full((n, 2 * width), _NO_PAIR, np.int32)
        tree[:, width:] = self._leaves(symbol[:, :width], symbol[:, 1:], column, width)
        for level in range(width.bit_length() - 2, -1, -1):
            low = 1 << level
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
        tree, symbol = tree.ravel(), symbol.ravel()
        rows = np.flatnonzero(tree[1 :: 2 * width] < _NO_PAIR)
        while len(rows):
            best = tree[rows * (2 * width) + 1]
            left, cells, ids = best % width, rows * width, rows * (width + 1)
            gone = after[cells + left]
            following = after[cells + gone]
            earlier = before[cells + left]
            symbol[ids + left] = self.merged[best // width]
            symbol[ids + gone] = -1
            after[cells + left] = following
            inner = following < width
            before[(cells + following)[inner]] = left[inner]
            first = earlier < width
            # Three leaves change: the merged pair's, that of the symbol that went, and the pair before.
            row = np.concatenate([rows, rows, rows[first]])
            start = np.concatenate([left, gone, earlier[first]])
            end = np.concatenate([following, np.full(len(rows), width), left[first]])
            at = row * (width + 1)
            node, base = start + width, row * (2 * width)
            tree[base + node] = self._leaves(symbol[at + start], symbol[at + end], start, width)
            for _ in range(width.bit_length() - 1):
                below = base + node
                node = node >> 1
                tree[base + node] = np.minimum(tree[below], tree[below ^ 1])
            rows = rows[tree[rows * (2 * width) + 1] < _NO_PAIR]
        symbol = symbol.reshape(n, width + 1)
        kept = symbol >= 0
        flat, ends = symbol[kept].astype("<u4").tobytes(), (np.cumsum(kept.sum(axis=1)) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, word: bytes) -> bytes:
        """Merges one word of any length in a tree of its own."""
        ids, last = self.first_ids[np.frombuffer(word, np.uint8)].tolist(), len(word) - 1
        rank_of, merged, tokens = self.ranks.get, self.merged, len(self.tokens)
        size = 1 << last.bit_length()
        tree = [_NONE] * (2 * size)
        for i, pair in enumerate([a * tokens + b for a, b in zip(ids, ids[1:])], size):
            rank = rank_of(pair)
            if rank is not None:
                tree[i] = rank * size + i - size
        for k in range(size - 1, 0, -1):
            a, b = tree[2 * k], tree[2 * k + 1]
            tree[k] = a if a < b else b
        after, before = list(range(1, last + 2)), list(range(-1, last))
        while (best := tree[1]) < _NONE:
            rank, left = divmod(best, size)
            gone = after[left]
            following, earlier = after[gone], before[left]
            ids[left], ids[gone] = int(merged[rank]), -1
            after[left] = following
            changed = [(left, None)]
            if gone < last:
                changed.append((gone, None))
            if following <= last:
                before[following] = left
                changed[0] = left, rank_of(ids[left] * tokens + ids[following])
            if earlier >= 0:
                changed.append((earlier, rank_of(ids[earlier] * tokens + ids[left])))
            for i, rank in changed:
                k = size + i
                tree[k] = _NONE if rank is None else rank * size + i
                while k > 1:
                    a, b, k = tree[k], tree[k ^ 1], k >> 1
                    if b < a:
                        a = b
                    if tree[k] == a:
                        break
                    tree[k] = a
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()


def cut_at_spaces(text: str) -> list[str]:
    """The text cut at single spaces before visible characters, and before line ends; no word reaches over a cut."""
    if any(space in text for space in _UNUSUAL_SPACE):
        return _space_before_word.split(text)
    return text.replace("\n", " \n").split(" ")


def split_words(piece: str) -> list[str]:
    """The words of a piece of text, as the vocabulary's splitter cuts them."""
    return _word.findall(piece)


class TextEncoder:
    """Ids of whole texts from a function that encodes single words.

    A word never reaches over a space that a visible character follows, so a
    text is cut there first, and the ids of each piece are looked up or made
    once. ``spaced`` has pieces by their text after the space, and lines'
    first pieces with their line end.
    """

    def __init__(self, merge: Callable[[list[bytes]], list[bytes]], added: dict[str, bytes]) -> None:
        self.merge, self.added, self.cached_pieces = merge, added, CACHED_PIECES
        self.spaced: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        sections: list[str] = []
        owner: list[tuple[int, bytes]] = []  # of each section: its text, and the added token before it
        for k, text in enumerate(texts):
            if not text:
                continue
            parts = [text]
            if self.added_pattern and any(t in text for t in self.added):
                parts = self.added_pattern.split(text)
            for i in range(0, len(parts), 2):
                sections.append(parts[i])
                owner.append((k, self.added[parts[i - 1]] if i else b""))
        out = [[] for _ in texts]
        for (k, token), ids in zip(owner, self._sections(sections)):
            out[k] += (token, ids)
        return [b"".join(x) for x in out]

    def _sections(self, sections: list[str]) -> list[bytes]:
        if len(self.spaced) > self.cached_pieces // 2:
            self.spaced, self.older = {}, self.spaced
        firsts, rests, missing = [], [], set()
        for text in sections:
            first, *pieces = cut_at_spaces(text)
            firsts.append(first)
            rests.append(pieces)
            missing |= set(pieces).difference(self.spaced)
        new = [p for p in missing if p not in self.older]
        found = self._pieces([p if p[:1] == "\n" else f" {p}" for p in new] + firsts)
        self.spaced.update((p, self.older[p]) for p in missing.difference(new))
        self.spaced.update(zip(new, found))
        known = self.spaced.__getitem__
        out = [first + b"".join(map(known, pieces)) for first, pieces in zip(found[len(new) :], rests)]
        for p in new:
            if len(p) > LONGEST_CACHED:
                del self.spaced[p]
        return out

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        # Letters alone, or after one space, are a single word; no piece has more spaces before a letter.
        cut = {p: split_words(p) for p in pieces if not p.lstrip(" ").isalpha()}
        distinct = list(set(pieces).difference(cut).union(*cut.values()))
        ids = dict(zip(distinct, self.merge([w.encode() for w in distinct])))
        ids |= {p: b"".join(map(ids.__getitem__, words)) for p, words in cut.items()}
        return [*map(ids.__getitem__, pieces)]


def _definition(vocabulary: str) -> str:
    with open(vocabulary, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def _text_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, so that words stay known between them."""
    vocabulary = Vocabulary(definition)
    return TextEncoder(vocabulary.merge, vocabulary.added)


def id_lists(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32)))


def encode(
    documents: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids", cached_pieces: int = CACHED_PIECES
) -> DataFrame:
    """``documents`` with a column ``ids`` in place of ``text``: the text's token ids.

    Each worker keeps the ids of at most ``cached_pieces`` pieces of text, some 250 bytes each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_definition(vocabulary))
    rest = [c for c in documents.columns if c not in (text, ids)]
    rows = documents.select(*[F.col(f"`{c}`") for c in rest], F.col(text).cast("string").alias(ids))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what this worker's earlier tasks have left
        encoder = _text_encoder(shared.value)
        encoder.cached_pieces = cached_pieces
        for batch in batches:
            for block in text_blocks(batch, ids, BLOCK_BYTES):
                coded = id_lists(encoder.encode(block.column(ids).to_pylist()))
                yield pa.RecordBatch.from_arrays([*block.columns[:-1], coded], [*rest, ids])

    return rows.mapInArrow(task, T.StructType([*rows.schema.fields[:-1], T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(coded: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``coded`` with a further column ``text``: the text that its token ids stand for."""
    shared = coded.sparkSession.sparkContext.broadcast(Vocabulary(_definition(vocabulary)).tokens)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = dict(enumerate(shared.value))
        for batch in batches:
            sizes = batch.column(ids).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for block in slices(batch, sizes, IDS_AT_ONCE):
                lists = block.column(ids).to_pylist()
                texts = [b"".join([tokens.get(i, b"") for i in x or ()]).decode(errors="replace") for x in lists]
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    return coded.mapInArrow(task, T.StructType([*coded.schema.fields, T.StructField(text, T.StringType())]))


def round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of ids, and digests of ids and text."""
    vocabulary = vocabulary or default_vocabulary()
    coded = encode(read_columns(spark, data_dir, "documents", "doc_id", "text"), vocabulary)
    joined = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode(coded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
