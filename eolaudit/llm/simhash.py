"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Equal fingerprints are merged first, so a group of copies is one entry however
large it is. Two fingerprints that differ in at most r of 64 bits agree in two
of r + 2 bit blocks at least. Every pair of blocks therefore deals the
fingerprints out into shards, and near ones meet in some shard. Each shard gets
a BK-tree, whose children hang below their parent by their Hamming distance to
it, and every fingerprint of the shard follows only the edges within r of its
own distance. A shard leaves with as many links as join its near fingerprints,
not with all their pairs, and the links are merged into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eolaudit.llm.batches import bound_batches
from eolaudit.operators.components import components
from eolaudit.session import staged

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints that one shard's tree holds; larger shards are split into such parts.
TREE_SIZE = 8192
#: Query and node pairs looked at together, which bounds a task's memory.
_FRONT = 1 << 18


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set if it is in over half the shingles' XXH64 hashes.

    ASCII letters count in lower case and words end at ASCII white space. A text
    of fewer words than a shingle is one shingle; one without words has 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> F.Column:
    """The fingerprint of a text column as a signed long; a null text counts as empty."""

    def prints(texts: pa.Array) -> pa.Array:
        found = [simhash(t.as_py() or b"", shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return F.arrow_udf(prints, "bigint")(F.col(text).cast("binary"))


class BKForest:
    """A BK-tree for each group of distinct fingerprints; groups are numbered, equal ones stand together."""

    def __init__(self, prints: np.ndarray, group: np.ndarray):
        self.prints = prints
        n = len(prints)
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        self.root = dict(zip(group[first].tolist(), first.tolist()))
        parent, edge = np.full(n, -1), np.zeros(n, np.int64)
        rows = np.setdiff1d(np.arange(n), first)
        at = np.repeat(first, np.diff(np.r_[first, n]))[rows]
        while len(rows):  # one level of all trees at a time
            away = np.bitwise_count(prints[rows] ^ prints[at]).astype(np.int64)
            _, child, same = np.unique(at * 65 + away, return_index=True, return_inverse=True)
            parent[rows[child]], edge[rows[child]] = at[child], away[child]
            below = rows[child][same]
            left = below != rows
            rows, at = rows[left], below[left]
        nodes = np.flatnonzero(parent >= 0)
        code = parent[nodes] * 65 + edge[nodes]
        order = np.argsort(code)
        self.children, self.code = nodes[order], code[order]

    def near(self, queries: np.ndarray, roots: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of queries and of the tree entries within the radius of them."""
        query, node = np.arange(len(queries)), roots
        while len(query):
            away = np.bitwise_count(queries[query] ^ self.prints[node]).astype(np.int64)
            hit = away <= radius
            yield query[hit], node[hit]
            start = np.searchsorted(self.code, node * 65 + np.maximum(away - radius, 0))
            count = np.searchsorted(self.code, node * 65 + np.minimum(away + radius, 64), "right") - start
            query = np.repeat(query, count)
            step = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
            node = self.children[np.repeat(start, count) + step]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of a[i] and b[i]; root[x] is the least member of x's set."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]


def link_shards(shard: np.ndarray, in_tree: np.ndarray, asks: np.ndarray, prints: np.ndarray,
                radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near fingerprints of each shard; equal shards stand together."""
    rows = np.arange(len(prints))
    root = rows.copy()
    held, asking = rows[in_tree], rows[asks]
    forest = BKForest(prints[held], shard[held])
    tops = np.array([forest.root.get(s, -1) for s in shard[asking].tolist()], np.int64)
    asking, tops = asking[tops >= 0], tops[tops >= 0]
    sizes = np.bincount(shard[held], minlength=int(shard[-1]) + 1)[shard[asking]]
    block = np.cumsum(sizes) // _FRONT
    for cut in np.split(np.arange(len(asking)), np.flatnonzero(np.diff(block)) + 1):
        for query, node in forest.near(prints[asking[cut]], tops[cut], radius):
            root = _join(root, asking[cut][query], held[node])
    linked = root != rows
    return prints[linked], prints[root[linked]]


def _links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(rows: np.ndarray) -> pa.RecordBatch:
            new = np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)]
            shard = np.cumsum(new) - 1
            several = np.bincount(shard)[shard] > 1
            rows, shard = rows[several], np.unique(shard[several], return_inverse=True)[1]
            if not len(rows):
                return pa.record_batch({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
            _, one, two, part, prints = rows.T
            a, b = link_shards(shard, part == one, (one == two) | (part == two), prints.view(np.uint64), radius)
            return pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

        held = np.empty((0, 5), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            held = np.concatenate((held, rows))
            if len(held):
                last = np.flatnonzero((held[:, :3] != held[-1, :3]).any(axis=1))
                if len(last):  # the last shard may go on in the next batch
                    yield done(np.ascontiguousarray(held[: last[-1] + 1]))
                    held = held[last[-1] + 1 :]
        if len(held):
            yield done(np.ascontiguousarray(held))

    return run


def near_links(prints: DataFrame, column: str = "fingerprint", max_bits: int = MAX_BITS,
               tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) whose components are those of all pairs within max_bits; values must be distinct."""
    edges = [64 * k // (max_bits + 2) for k in range(max_bits + 3)]
    blocks = [F.shiftrightunsigned(column, low).bitwiseAND((1 << (high - low)) - 1)
              for low, high in zip(edges, edges[1:])]
    keys = [F.struct(F.lit(k).cast("bigint").alias("pair"), (F.shiftleft(x, 32) + y).alias("value"))
            for k, (x, y) in enumerate(combinations(blocks, 2))]
    dealt = (prints.select(F.col(column).alias("fp"), F.explode(F.array(*keys)).alias("k"))
             .select((F.col("k.value") * len(keys) + F.col("k.pair")).alias("shard"), "fp"))
    large = staged(dealt.groupBy("shard").count().filter(F.col("count") > tree_size)
                   .select("shard", F.ceil(F.col("count") / tree_size).alias("parts")))
    parts = F.coalesce("parts", F.lit(1)).cast("bigint")
    split = (dealt.join(large, "shard", "left")
             .withColumn("part", F.pmod(F.xxhash64("fp"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
             .select("shard", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
                     "part", "fp"))
    order = ["shard", "one", "two"]
    return split.repartition(*order).sortWithinPartitions(*order).mapInArrow(_links(max_bits), "a bigint, b bigint")


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id) for every row of docs."""
    bound_batches(docs.sparkSession)
    prints = staged(docs.select(F.col(doc_id).alias("doc_id"), F.hash(text).alias("text_hash"),
                                fingerprint(text, shingle_words).alias("fingerprint")))
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = components(near_links(distinct, max_bits=max_bits)).withColumnRenamed("node", "fingerprint")
    members = staged(groups.join(distinct, "fingerprint"))
    least = staged(members.groupBy("root").agg(F.min("first_id").alias("least_id")))
    merged = members.join(least, "root").select("fingerprint", "least_id")
    # Written out, so that Spark can split the rows of a very common fingerprint when it joins them.
    table = staged(distinct.join(merged, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least_id", "first_id").alias("component_id")))
    return prints.join(table, "fingerprint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of docs.

    component_id is the least id that can be reached over fingerprints within
    max_bits of each other, the document's own included. Texts without words
    share fingerprint 0 and link like others. Rows without an id get one of
    their component, or null if it has none; repeated rows stay repeated.
    """
    return _grouped(docs, doc_id, text, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
             shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """docs with only the least id of each group of near-duplicates.

    Rows without an id stay. An id that stands on several texts goes only with
    those of them that repeat another document.
    """
    found = _grouped(docs, doc_id, text, shingle_words, max_bits)
    others = staged(found.filter("doc_id != component_id").select(
        F.col("doc_id").alias("__other"), F.col("text_hash").alias("__hash")).distinct())
    return docs.join(others, (docs[doc_id] == others["__other"]) & (F.hash(docs[text]) == others["__hash"]), "left_anti")
