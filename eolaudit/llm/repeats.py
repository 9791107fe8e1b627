"""Passages that stand in several documents, found by the hashes of their windows.

A passage is shared if a window of MIN_WORDS words stands in two documents. Of
the word groups in every window the one with the least hash is its mark, so equal
windows have equal marks. Only marks that occur elsewhere can belong to shared
windows. The neighbouring windows of one mark form its context; equal contexts are
counted once, then their windows are compared by hash among those of equal marks.
Every shared window is found, whatever stands around it and however the rows are
partitioned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eolaudit.llm.batches import bound_batches
from eolaudit.session import staged

MIN_WORDS = 50
#: Words whose hash picks a mark; a passage of MIN_WORDS holds MIN_WORDS - GROUP + 1 such groups.
GROUP = 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CONTEXT = {"start": pa.int64(), "context": pa.int64(), "at": pa.int32(), "n": pa.int32()}


class Hashes:
    """Hashes of any stretches of a text's words."""

    def __init__(self, words: list[bytes]):
        n = len(words)
        codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
        self.up = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)])
        down = np.cumprod(np.r_[np.uint64(1), np.full(n, _INVERSE, np.uint64)])
        self.sums = np.r_[np.uint64(0), np.cumsum(codes * down[:n])]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        hashes = (self.sums[end] - self.sums[start]) * self.up[start]
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return hashes ^ (hashes >> np.uint64(29))


def contexts(words: list[bytes], min_words: int = MIN_WORDS, group: int = GROUP) -> tuple[np.ndarray, ...]:
    """For each mark of a text: its hash, its context's hash, the first window that has it and their number."""
    n = len(words)
    if n < min_words:
        return tuple(np.empty(0, kind.to_pandas_dtype()) for kind in _CONTEXT.values())
    hashes = Hashes(words)
    groups = np.arange(n - group + 1)
    starts = hashes.of(groups, groups + group)
    least = np.lib.stride_tricks.sliding_window_view(starts, min_words - group + 1).argmin(axis=1)
    mark, first, count = np.unique(least + np.arange(len(least)), return_index=True, return_counts=True)
    context = hashes.of(first, first + count + min_words - 1)
    return starts[mark].view(np.int64), context.view(np.int64), first.astype(np.int32), count.astype(np.int32)


def _contexts(texts: pa.Array) -> pa.Array:
    rows = [contexts((text.as_py() or b"").split()) for text in texts]
    columns = [pa.array(np.concatenate(c), kind) for c, kind in zip(zip(*rows), _CONTEXT.values())] or [pa.array([], k) for k in _CONTEXT.values()]
    offsets = np.cumsum([0, *(len(r[0]) for r in rows)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, names=list(_CONTEXT)))


def _windows(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Of each text, for each of its places, the hashes of the windows there."""
    counts, windows = [], []
    for text, held in zip(texts, places):
        at, n = held.values.field("at").to_numpy(), held.values.field("n").to_numpy()
        first = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
        windows.append(Hashes(text.as_py().split()).of(first, first + MIN_WORDS).view(np.int64))
        counts.append(n)
    ends = np.cumsum(np.concatenate([[0], *counts]))
    by_place = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(windows or [[]]), pa.int64()))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, counts)]), pa.int32()), by_place)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, start, end, other_id, passage): passages of MIN_WORDS words or more that another document has too.

    Positions count words, split at ASCII white space, from 0; end is exclusive.
    passage names the first copy, in the document with the least id, as
    "document:start"; all its copies, whole or in part, have the same. other_id is
    that document, or for the document itself the greatest that has a part too.
    So one copy of every passage is left when spans with other_id < doc_id are
    removed. Spans of different passages can overlap. Null texts have no words;
    documents are told apart by their ids, so rows without an id, or with the
    same, are one document, and no id comes before all others.
    """
    bound_batches(docs.sparkSession)
    kind = "bigint" if docs.schema[doc_id].dataType.simpleString() in ("bigint", "int") else "string"
    texts = docs.select(F.col(doc_id).cast(kind).alias("doc_id"), F.col(text).cast("binary").alias("text")).filter("text IS NOT NULL")
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    found = F.arrow_udf(_contexts, "array<struct<start:bigint,context:bigint,at:int,n:int>>")
    marked = staged(texts.select("doc_id", "text_hash", F.inline(found("text"))))
    # Tables are written out before joins, so that these can split the rows of a very common passage.
    repeated = staged(marked.groupBy("start").count().filter("count > 1").select("start"))
    places = staged(marked.join(repeated, "start"))

    none = F.col("doc_id").isNull().alias("none")  # sorts rows without an id last
    distinct = places.groupBy("start", "context", "n").agg(
        F.min(F.struct(none, "doc_id", "at", "text_hash")).alias("first"), F.max(F.struct(none, "doc_id")).alias("last"))
    by_text = distinct.groupBy(F.col("first.doc_id").alias("of_id"), F.col("first.text_hash").alias("of_hash")).agg(
        F.collect_list(F.struct("start", "context", "first.at", "n", "last")).alias("places"))
    hashes = F.arrow_udf(_windows, "array<array<bigint>>")
    held = (texts.join(by_text, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")))
            .withColumn("windows", hashes("text", "places"))
            .select("doc_id", F.inline(F.arrays_zip("places", "windows"))))
    windows = staged(held.select("doc_id", "places.*", "windows")).select(
        "doc_id", "start", "context", "at", "last", F.posexplode("windows").alias("k", "window"))

    shared = staged(windows.groupBy("start", "window").agg(
        F.min(F.struct(none, "doc_id", (F.col("at") + F.col("k")).alias("at"))).alias("first"), F.max("last").alias("last"))
        .filter(~F.col("first.doc_id").eqNullSafe(F.col("last.doc_id"))))
    parts = staged(windows.select("start", "context", "k", "window").join(shared, ["start", "window"])
                   .groupBy("start", "context", F.col("first.doc_id").alias("first_id"), (F.col("first.at") - F.col("k")).alias("first_at"))
                   .agg(F.min("k").alias("low"), F.max("k").alias("high"), F.max("last").alias("last")))
    spans = places.select("doc_id", "at", "start", "context").join(parts, ["start", "context"]).select(
        "doc_id", "first_id", (F.col("first_at") - F.col("at")).alias("shift"), (F.col("at") + F.col("low")).alias("start"),
        (F.col("at") + F.col("high") + MIN_WORDS).alias("end"), "last")

    # Spans that copy the same stretch of the first document and meet are one.
    copy = Window.partitionBy("doc_id", "first_id", "shift").orderBy("start")
    before = F.max("end").over(copy.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("apart", F.when(F.col("start") <= before, 0).otherwise(1))
    merged = staged(apart.withColumn("part", F.sum("apart").over(copy.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("doc_id", "first_id", "shift", "part")
              .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("last").alias("last")))
    own = F.col("doc_id").eqNullSafe(F.col("first_id"))
    other = F.when(own, F.col("last.doc_id")).otherwise(F.col("first_id"))
    firsts = merged.filter(own & (F.col("shift") == 0)).groupBy(F.col("doc_id").alias("of_id")).agg(F.collect_list("start").alias("firsts"))
    first = F.array_max(F.filter("firsts", lambda at: at <= F.col("start") + F.col("shift")))
    return merged.join(firsts, F.col("first_id").eqNullSafe(F.col("of_id"))).select(
        F.col("doc_id").cast(docs.schema[doc_id].dataType), "start", "end", other.alias("other_id"),
        F.concat(F.coalesce(F.col("first_id").cast("string"), F.lit("")), F.lit(":"), first).alias("passage"))
