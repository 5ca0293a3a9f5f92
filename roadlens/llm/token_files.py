"""Token ids of a corpus as compact files.

Documents are encoded, end with an end-of-text id, and are laid out in
ascending order of their ids. The token ids are written in a canonical Huffman
code of limited length, made from how often each id occurs in the whole
corpus. A folder holds

* ``codebook``: the code length of every token id (the code follows from it);
* ``documents``: Parquet files, one row per document with its number of ids,
  its code bits and, for each block of :data:`BLOCK_IDS` ids, the bit at which
  it begins. Blocks are decoded independently of each other, each step looking
  up one code of every block in a table.

Defined results: null and empty texts hold the end id alone. Documents without
an id come first. Documents that share an id lie side by side.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from roadlens.llm.byte_pair import BLOCK_BYTES, LONGEST_CACHED, TextEncoder, byte_letters, cut_at_spaces, default_vocabulary, split_words
from roadlens.llm.common import read_columns, slices, text_blocks, written
from roadlens.store import fresh_output_folder

LONGEST_CODE = 18
BLOCK_IDS = 1_024
END_ID = 0
PACKED_AT_ONCE = 1 << 18
DECODED_AT_ONCE = 1 << 20
KNOWN_PIECES = 1_000_000
REPEATED_WORDS = 1 << 15


class _KnownPieces(dict):
    """Ids of pieces of text that follow a space, each made when it is first looked up."""

    def __init__(self, make: Callable[[str], bytes], older: dict[str, bytes]) -> None:
        super().__init__()
        self.make, self.older = make, older

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.make(piece if piece[:1] == "\n" else " " + piece)
        if len(piece) <= LONGEST_CACHED:
            self[piece] = ids
        return ids


class WordEncoder(TextEncoder):
    """Encodes texts with the ``tokenizers`` library, each word once.

    The library takes single words about as fast as many, so unlike its base class
    this one needs no list of a block's new words: a text costs one look-up for each of its pieces.
    """

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        letters, tokenize, id_of = byte_letters(), tokenizer.model.tokenize, attrgetter("id")
        space = letters[ord(" ")]

        def word_ids(word: str) -> bytes:
            shown = word.encode().decode("latin-1").translate(letters)
            return array("I", map(id_of, tokenize(shown))).tobytes()

        def letters_ids(word: str) -> bytes:
            """:func:`word_ids` for a space and letters; those of ASCII stand for themselves."""
            return array("I", map(id_of, tokenize(space + word[1:]))).tobytes() if word.isascii() else word_ids(word)

        repeated = lru_cache(maxsize=REPEATED_WORDS)(word_ids)

        def piece_ids(piece: str) -> bytes:
            known = self.spaced
            if piece[0] == " ":
                if piece[1:].isalpha():  # a single word
                    return letters_ids(piece)
                word = piece.rstrip(string.punctuation)
                if word[1:].isalpha():  # a word and the marks after it, which are one word too
                    return known[word[1:]] + repeated(piece[len(word) :])
            return b"".join([known[w[1:]] if w[0] == " " and w[1:].isalpha() and w != piece else repeated(w) for w in split_words(piece)])

        super().__init__(list, {t.content: np.uint32(i).tobytes() for i, t in tokenizer.get_added_tokens_decoder().items()})
        self.piece_ids, self.spaced = piece_ids, _KnownPieces(piece_ids, {})

    def _sections(self, sections: list[str]) -> Iterator[bytes]:
        if len(self.spaced) > KNOWN_PIECES // 2:
            self.spaced.older = {}
            self.spaced = _KnownPieces(self.piece_ids, self.spaced)
        known = self.spaced.__getitem__
        for text in sections:
            first, *pieces = cut_at_spaces(text)
            yield self.piece_ids(first) + b"".join(map(known, pieces)) if first else b"".join(map(known, pieces))


@lru_cache(maxsize=1)
def _text_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that words stay known between them."""
    return WordEncoder(definition)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal lengths of a prefix code with at most ``longest`` bits, by package-merge; 0 for absent ids."""
    present = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(present) < 2:
        lengths[present] = 1
        return lengths
    if len(present) > 1 << longest:
        raise ValueError(f"{len(present)} ids don't fit codes of {longest} bits")
    order = present[np.argsort(counts[present], kind="stable")]
    single = counts[order].astype(np.int64)
    # Each list holds single ids and packages of two from the list before, lightest first.
    kinds, merged = [], single
    kinds.append(np.ones(len(single), bool))
    for _ in range(longest - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, packages])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        kinds.append(by_weight < len(single))
    taken = 2 * len(single) - 2
    for is_single in reversed(kinds):
        own = int(is_single[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class Code:
    """A canonical code: shorter codes first, equally long ones in the order of their ids."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        width = int(lengths.max(initial=1))
        room = np.int64(1) << (width - lengths[order])
        first = np.concatenate([[0], np.cumsum(room)]).astype(np.int64)
        self.codes = np.zeros(len(lengths), np.uint32)
        self.codes[order] = first[:-1] >> (width - lengths[order])
        # For every string of ``width`` bits the id that it begins with, and that id's length.
        self.width, self.table = width, np.zeros(1 << width, np.uint32)
        self.table[: first[-1]] = np.repeat(order, room)
        self.table_lengths = lengths[self.table].astype(np.uint8)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The code bits of ``ids``, and the bit at which each block begins."""
        return self.pack_all(ids, np.array([len(ids)]))[0]

    def pack_all(self, ids: np.ndarray, counts: np.ndarray) -> list[tuple[bytes, np.ndarray]]:
        """:meth:`pack` for documents of ``counts`` ids each, none of them 0, whose ``ids`` lie side by side."""
        sizes = self.lengths[ids]
        ends, last = np.cumsum(sizes), np.cumsum(counts)
        bits = np.diff(ends[last - 1], prepend=0)
        starts = np.concatenate([[0], np.cumsum(bits + 7 >> 3)])  # each document begins with a byte of its own
        own = ends - sizes - np.repeat(ends[last - 1] - bits, counts)
        at = own + np.repeat(starts[:-1] * 8, counts)
        # Each code within the 32 bits from its first byte on; codes that begin in the same byte add up.
        placed = self.codes[ids].astype(np.int64) << (32 - sizes - (at & 7))
        byte = at >> 3
        new = np.flatnonzero(np.diff(byte, prepend=-1))
        placed, byte = np.add.reduceat(placed, new), byte[new]
        out = np.zeros(int(starts[-1]) + 4, np.uint8)
        for k in range(4):
            out[byte + k] += (placed >> (24 - 8 * k) & 255).astype(np.uint8)
        data, edges = out.tobytes(), starts.tolist()
        return [(data[i:j], own[m - n : m : BLOCK_IDS]) for i, j, m, n in zip(edges, edges[1:], last.tolist(), counts.tolist())]

    def unpack(self, payloads: list[bytes], counts: np.ndarray, blocks: list[np.ndarray]) -> list[np.ndarray]:
        """The ids of each payload; all blocks advance together, one id at a time."""
        data = np.frombuffer(b"".join(payloads) + bytes(4), np.uint8).astype(np.uint32)
        words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        starts = np.cumsum([0, *map(len, payloads[:-1])]) * 8
        bit = np.concatenate([b + s for b, s in zip(blocks, starts)])
        target = np.concatenate([c + np.arange(len(b)) * BLOCK_IDS for c, b in zip(np.cumsum(counts) - counts, blocks)])
        left = np.concatenate([np.minimum(BLOCK_IDS, n - np.arange(len(b)) * BLOCK_IDS) for n, b in zip(counts, blocks)])
        order = np.argsort(-left, kind="stable")
        bit, target, left = bit[order], target[order], left[order]
        active = np.searchsorted(-left, -np.arange(int(left[0])), side="left")
        ids = np.zeros(int(counts.sum()), np.uint32)
        for step, n in enumerate(active.tolist()):
            now = bit[:n]
            prefix = words[now >> 3] << (now & 7).astype(np.uint32) >> np.uint32(32 - self.width)
            ids[target[:n] + step] = self.table[prefix]
            now += self.table_lengths[prefix]
        return np.split(ids, np.cumsum(counts)[:-1])


def _planes(ids: bytes) -> bytes:
    """The lowest bytes of all ids, then the next ones: together they compress well."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def write(documents: DataFrame, folder: str, vocabulary: str, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Writes the token ids of ``documents`` to ``folder``; ``doc_id`` is an integer column."""
    spark = documents.sparkSession
    with open(vocabulary, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    end = np.uint32(end_id).tobytes()

    names = ["doc_id", "ids", "used", "n"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of each document, and at last one row with how often the task has used each id."""
        encoder, total = _text_encoder(definition.value), np.zeros(1, np.int64)
        for batch in batches:
            for block in text_blocks(batch, "text", BLOCK_BYTES):
                ids = [x + end for x in encoder.encode(block.column("text").to_pylist())]
                found = np.bincount(np.frombuffer(b"".join(ids), "<u4"))
                if len(found) > len(total):
                    total, found = found, total
                total[: len(found)] += found
                none = pa.nulls(len(ids), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(map(_planes, ids), pa.binary()), none, none], names)
        used = np.flatnonzero(total)
        counts = [pa.array([x], pa.list_(pa.int64())) for x in (used, total[used])]
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), *counts], names)

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    stored = written(rows.mapInArrow(encode, "doc_id long, ids binary, used array<long>, n array<long>"), "token-ids")
    coded = stored.where("ids IS NOT NULL").select("doc_id", "ids")
    # The vocabulary bounds the number of rows.
    used = stored.where("used IS NOT NULL").select(F.inline(F.arrays_zip(F.col("used").alias("id"), "n")))
    counts = used.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(max(counts["id"].to_pylist(), default=0) + 1, np.int64)
    found[counts["id"].to_numpy()] = counts["n"].to_numpy()
    lengths = code_lengths(found)
    code = spark.sparkContext.broadcast(Code(lengths))
    spark.createDataFrame(pa.table({"id": np.flatnonzero(lengths), "bits": lengths[lengths > 0]})).coalesce(1).write.parquet(f"{folder}/codebook")

    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = coded.agg(F.percentile_approx("doc_id", [k / files for k in range(1, files)], 10_000)).first()[0] if files > 1 else None
    edges = np.unique(np.array(edges or [], np.int64))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch, pc.binary_length(batch.column("ids")).to_numpy(), 4 * PACKED_AT_ONCE):
                ids = [_from_planes(x) for x in block.column("ids").to_pylist()]
                packed = code.value.pack_all(np.concatenate(ids), np.array([*map(len, ids)]))
                file = [0 if x is None else int(np.searchsorted(edges, x, side="left")) for x in block.column("doc_id").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file, pa.int32()), block.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array([b for _, b in packed], pa.list_(pa.int64())), pa.array([d for d, _ in packed], pa.binary())],
                    ["file", "doc_id", "n_ids", "blocks", "bits"],
                )

    packed = coded.mapInArrow(pack, "file int, doc_id long, n_ids long, blocks array<long>, bits binary")
    ordered = packed.repartitionById(files, F.col("file")).sortWithinPartitions("doc_id", "n_ids", "bits")
    # The partitions are sorted by now, so this running sum keeps their order and moves no rows.
    earlier = Window.partitionBy("file").orderBy("doc_id", "n_ids", "bits").rowsBetween(Window.unboundedPreceding, -1)
    placed = ordered.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    placed.write.option("compression", "zstd").parquet(f"{folder}/documents")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (ids of all documents before it), ``n_ids`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers in one binary value.
    """
    book = spark.read.parquet(f"{folder}/codebook").toArrow()
    lengths = np.zeros(max(book["id"].to_pylist(), default=0) + 1, np.int64)
    lengths[book["id"].to_numpy()] = book["bits"].to_numpy()
    code = spark.sparkContext.broadcast(Code(lengths))
    documents = spark.read.parquet(f"{folder}/documents")
    # One row per file; the ids before each are few enough for the plan.
    sizes = documents.groupBy("file").agg(F.sum("n_ids").alias("n")).orderBy("file").collect()
    before, total = {}, 0
    for row in sizes:
        before[row.file], total = total, total + row.n
    offsets = F.lit([before.get(k, 0) for k in range(max(before, default=0) + 1)]).cast("array<long>")

    kept = ["doc_id", "start", "n_ids"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column("n_ids").to_numpy(), DECODED_AT_ONCE):
                blocks = [np.array(x) for x in part.column("blocks").to_pylist()]
                ids = code.value.unpack(part.column("bits").to_pylist(), part.column("n_ids").to_numpy(), blocks)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array([x.tobytes() for x in ids], pa.binary())], [*kept, "ids"])

    placed = documents.withColumn("start", F.get(offsets, F.col("file")) + F.col("before")).select(*kept, "blocks", "bits")
    return placed.mapInArrow(unpack, "doc_id long, start long, n_ids long, ids binary")


def written_corpus(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Writes all documents' token ids and reads them back: place, number and checksum of each document's ids."""
    folder = fresh_output_folder(spark, "token-files")
    write(read_columns(spark, data_dir, "documents", "doc_id", "text"), folder, vocabulary or default_vocabulary())
    return read(spark, folder).select("doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
