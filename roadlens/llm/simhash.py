"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where over half of its shingles'
64-bit hashes have it set, so similar texts differ in few bits. Documents
whose fingerprints differ in at most ``max_bits`` bits are linked, and
linked documents form groups.

Links are found by a self-join of binary tries. Two nodes of a trie are
visited together with the number of bits in which their paths differ, and
the pair is given up as soon as that exceeds ``max_bits``. To spread the work,
a fingerprint is cut into ``max_bits + 2`` blocks: two fingerprints within
reach agree in at least two of them. For each choice of two blocks there is
one trie that begins with them, where only equal paths need a visit; Spark
deals its subtrees out by those leading blocks. A subtree that many
fingerprints share is split further into the node pairs one byte below.

Equal fingerprints are joined before any of this, so a group of copies costs
no more than one document.

Defined results: texts without words have fingerprint zero and are linked
like any other. A text shorter than a shingle is one shingle. A document
without an id is linked, but cannot name its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import read_columns, text_blocks, written

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
CROWDED = 200_000
PAIRS_AT_ONCE = 1 << 20


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1 :]
    hashed, total, size = xxhash.xxh64_intdigest, np.zeros(64, np.int64), 1 << 15
    for k in range(0, len(last), size):
        part = [hashed(joined[a:b], HASH_SEED) for a, b in zip(starts[k : k + size].tolist(), last[k : k + size].tolist())]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(total * 2 > len(last), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id`` and ``fingerprint`` (bigint)."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                found = [text_fingerprint(t, shingle) for t in block.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    kind = documents.schema[doc_id].dataType.simpleString()
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(task, f"doc_id {kind}, fingerprint long")


def _block_edges(max_bits: int) -> list[int]:
    return [round(64 * k / (max_bits + 2)) for k in range(max_bits + 3)]


def trie_orders(max_bits: int) -> list[tuple[list[tuple[int, int]], int]]:
    """For each trie the bit ranges of a fingerprint in the order of its levels, and the bits that lead."""
    edges = _block_edges(max_bits)
    blocks = list(zip(edges, edges[1:]))
    orders = []
    for chosen in combinations(range(len(blocks)), 2):
        lead = [blocks[k] for k in chosen]
        orders.append((lead + [b for k, b in enumerate(blocks) if k not in chosen], sum(b - a for a, b in lead)))
    return orders


def _reordered(value: Column, ranges: list[tuple[int, int]]) -> Column:
    """The bit ranges of ``value`` joined, the first one at the top."""
    out = F.lit(0).cast("long")
    for a, b in ranges:
        piece = F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
        out = F.shiftleft(out, b - a).bitwiseOR(piece)
    return out


def close_pairs(keys: np.ndarray, lead: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the sorted distinct ``keys`` that agree in ``lead`` top bits and differ in at most ``max_bits``.

    The trie's nodes at a depth are the distinct prefixes of that length. A
    node pair is the positions of two nodes and the bits that differ so far.
    At most :data:`PAIRS_AT_ONCE` pairs are expanded together.
    """
    levels = {64: keys}
    for depth in range(63, lead - 1, -1):
        levels[depth] = np.unique(levels[depth + 1] >> np.uint64(1))
    # Of each node: where its first child stands on the next level, and which children there are.
    first = {d: np.searchsorted(levels[d + 1], levels[d] << np.uint64(1)) for d in range(lead, 64)}
    ends = {d: np.concatenate([first[d][1:], [len(levels[d + 1])]]) for d in first}
    roots = np.arange(len(levels[lead]))
    waiting = [(lead, roots, roots, np.zeros(len(roots), np.int8))]
    while waiting:
        depth, a, b, bits = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            waiting += [(depth, a[:half], b[:half], bits[:half]), (depth, a[half:], b[half:], bits[half:])]
            continue
        if depth == 64:
            yield a[a != b], b[a != b]
            continue
        below, parts = levels[depth + 1], []
        for i in (0, 1):
            for j in (0, 1):
                x, y = first[depth][a] + i, first[depth][b] + j
                kept = (x < ends[depth][a]) & (y < ends[depth][b]) & (x <= y)
                x, y, n = x[kept], y[kept], bits[kept]
                n = n + ((below[x] ^ below[y]) & np.uint64(1)).astype(np.int8)
                near = n <= max_bits
                parts.append((x[near], y[near], n[near]))
        a, b, bits = (np.concatenate(x) for x in zip(*parts))
        if len(a):
            waiting.append((depth + 1, a, b, bits))


def smallest_in_reach(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the pairs connect it with."""
    root = np.arange(n)
    for a, b in pairs:
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(root, b, a)
            while not np.array_equal(root, up := root[root]):
                root = up
    return root


def links(distinct: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has one row per ``fingerprint``. Within a task, a connected
    set is given as a star around one member rather than as all its pairs.
    """
    orders = trie_orders(max_bits)
    value = F.col("fingerprint")
    tries = [F.struct(F.lit(k).alias("trie"), _reordered(value, ranges).alias("path")) for k, (ranges, _) in enumerate(orders)]
    rows = distinct.select("fingerprint", F.explode(F.array(*tries)).alias("t")).select("fingerprint", "t.*")
    leads = F.element_at(F.array(*[F.lit(64 - lead) for _, lead in orders]), F.col("trie") + 1)
    rows = rows.withColumn("subtree", F.call_function("shiftrightunsigned", F.col("path"), leads))
    full = rows.groupBy("trie", "subtree").count().where(F.col("count") > crowded).select("trie", "subtree", F.lit(True).alias("split"))
    # Below a crowded subtree, a node meets itself and those that differ in few enough of the next eight bits.
    near = F.array(*[F.lit(m) for m in range(256) if m.bit_count() <= max_bits])
    node = F.call_function("shiftrightunsigned", F.col("path"), leads - 8).bitwiseAND(F.lit(255))
    pairs = F.transform(near, lambda m: F.least(node, node.bitwiseXOR(m)) * 256 + F.greatest(node, node.bitwiseXOR(m)))
    dealt = rows.join(full, ["trie", "subtree"], "left").withColumn("nodes", F.explode(F.when(F.col("split"), pairs).otherwise(F.array(F.lit(-1).cast("long")))))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[x.to_numpy(zero_copy_only=False) for x in batch.columns] for batch in batches]
        if not parts:
            return
        trie, path, value = (np.concatenate(x) for x in zip(*parts))
        for k in np.unique(trie):
            keys, at = np.unique(path[trie == k].view(np.uint64), return_index=True)
            found = value[trie == k][at]
            root = smallest_in_reach(len(keys), close_pairs(keys, orders[k][1], max_bits))
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(found[root[linked]]), pa.array(found[linked])], ["a", "b"])

    return dealt.repartition("trie", "subtree", "nodes").select("trie", "path", "fingerprint").mapInArrow(task, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """For each ``node`` of the links (``a``, ``b``) the smallest node it is connected with, ``root``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. Each round
    is stored, and its edges never outnumber the first ones.
    """
    def directed(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    edges, before = written(directed(edges), "links"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = directed(large)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = written(directed(small), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """For each document its ``fingerprint`` and ``component_id``, the smallest id of its group."""
    marked = written(fingerprints(documents, doc_id, text, shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = components(links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one document of each group: the one with the smallest id.

    Ids may repeat or be missing: of equal ids the smallest hash of the text
    decides, and a document without an id stays only if its whole group has none.
    """
    rows = documents.withColumn("_row", F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.md5(F.col(text).cast("binary")).alias("hash")))
    kept = groups(rows, "_row", text, shingle, max_bits).select(F.col("component_id").alias("_row")).distinct()
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*[F.col(f"`{c}`") for c in documents.columns])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    found = groups(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
