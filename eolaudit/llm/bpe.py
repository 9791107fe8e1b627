"""Byte-pair encoding of a corpus through a table of its distinct words.

White space ends every word for the tokenizers used here, so a text's ids are its
words' ids in order. Spark splits and counts the words of all documents, encodes
each distinct frequent word once and sends the table to all tasks, where every
word position takes its ids from it. The table's size is bounded. Words too rare
for it occur about once a task; each task encodes its own, a batch at a time.
So the documents themselves are never shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eolaudit.llm.batches import bound_batches

#: Words in the table, at most; each has up to MAX_WORD bytes.
TABLE_WORDS = 100_000
MAX_WORD = 64
#: A counting task forgets the words it has seen once when it holds this many.
_HELD_WORDS = 100_000
#: Words encoded in one call, which bounds what the tokenizer holds.
_CALL_WORDS = 5_000


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Vocabulary:
    """A tokenizer file's definition, shared with the tasks as text, so that they need no file."""

    def __init__(self, spark: SparkSession, path: str):
        bound_batches(spark)
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _tokenizer(definition)
        self.size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.width = "<u2" if self.size <= 1 << 16 else "<u4"
        self.definition: Broadcast = spark.sparkContext.broadcast(definition)
        self.pieces: Broadcast = spark.sparkContext.broadcast([tokenizer.id_to_token(i) or "" for i in range(self.size)])


def _encoder(vocabulary: Vocabulary):
    definition, width = vocabulary.definition, vocabulary.width

    def encode(words: list[bytes]) -> Iterator[bytes]:
        tokenizer = _tokenizer(definition.value)
        for at in range(0, len(words), _CALL_WORDS):
            texts = [w.decode() for w in words[at : at + _CALL_WORDS]]
            for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                yield np.array(found.ids, width).tobytes()

    return encode


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def frequent() -> pa.RecordBatch:
        several = {w: n for w, n in counts.items() if n > 1 and len(w) <= MAX_WORD}
        return pa.record_batch({"word": pa.array(several.keys(), pa.binary()), "n": pa.array(several.values(), pa.int64())})

    for batch in batches:
        for text in batch.column(0):
            counts.update((text.as_py() or b"").split())
            if len(counts) > _HELD_WORDS:
                yield frequent()
                counts.clear()
    yield frequent()


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", most: int = TABLE_WORDS) -> dict[bytes, bytes]:
    """Ids of the corpus's most frequent words, `most` at the most.

    All words from some number of occurrences on are taken, the lowest of a few
    steps for which they fit. Which words these are changes the work, never the result.
    """
    counts = (docs.select(F.col(text).cast("binary")).mapInArrow(_count_words, "word binary, n bigint")
              .groupBy("word").agg(F.sum("n").alias("n")).withColumn("step", F.floor(4 * F.log2("n"))))
    counts = counts.persist()
    try:
        least, total = 256, 0
        for row in counts.groupBy("step").count().orderBy(F.desc("step")).collect():
            total += row["count"]
            if total > most:
                break
            least = row["step"]
        encode = _encoder(vocabulary)
        ids = F.arrow_udf(lambda words: pa.array(list(encode(words.to_pylist())), pa.binary()), "binary")
        rows = counts.filter(F.col("step") >= least).select("word", ids("word").alias("ids")).toArrow()
    finally:
        counts.unpersist()
    return dict(zip(rows["word"].to_pylist(), rows["ids"].to_pylist()))


def _decoder(vocabulary: Vocabulary):
    shared = vocabulary.pieces

    def decode(lists: pa.Array) -> pa.Array:
        pieces = pa.array(shared.value, pa.string())
        ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(), dtype=np.int32)))
        words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(lists.flatten()))
        return pc.if_else(lists.is_valid(), pc.binary_join(words, " "), None)

    return decode


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "ids",
           decoded: str | None = None, table_words: int = TABLE_WORDS) -> DataFrame:
    """docs with the tokenizer's ids for the whole text in array column `into`, which is replaced if it exists.

    The tokenizer must treat white space as the end of a word and drop it. A null
    or empty text has no ids. With `decoded`, a column of that name gets the text
    that the ids decode to; this takes one pass where a later decode() takes two.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, vocabulary, text, table_words))
    encode_words, width, read_back = _encoder(vocabulary), vocabulary.width, _decoder(vocabulary)

    def run(texts: pa.Array) -> pa.Array:
        known = table.value
        rare = list({w for t in texts for w in (t.as_py() or b"").split() if w not in known})
        own = dict(zip(rare, encode_words(rare)))
        found = [b"".join([known.get(w) or own.get(w, b"") for w in (t.as_py() or b"").split()]) for t in texts]
        ends = np.cumsum([0, *map(len, found)]) // np.dtype(width).itemsize
        ids = np.frombuffer(b"".join(found), width).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))

    content = F.col(text).cast("binary")
    if decoded is None:
        return docs.withColumn(into, F.arrow_udf(run, "array<int>")(content))

    def run_both(texts: pa.Array) -> pa.Array:
        ids = run(texts)
        return pa.StructArray.from_arrays([ids, read_back(ids)], ["ids", "decoded"])

    both = docs.withColumn("__tokens", F.arrow_udf(run_both, "struct<ids:array<int>,decoded:string>")(content))
    return both.withColumns({into: F.col("__tokens.ids"), decoded: F.col("__tokens.decoded")}).drop("__tokens")


def decode(ids: str, vocabulary: Vocabulary) -> F.Column:
    """The text of an array column of ids: every id fetches its piece, and spaces join the pieces.

    This is how the tokenizer decodes when its file names no decoder. Null gives null.
    """
    read_back = _decoder(vocabulary)
    return F.arrow_udf(read_back, "string")(F.col(ids))
