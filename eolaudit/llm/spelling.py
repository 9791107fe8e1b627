"""Group the spelling variants of a corpus's words with full-text indexes over its vocabulary.

Two words that differ by one letter agree in the first half of the shorter one or
in its last half. Words are therefore dealt out by either half, and those that
share one meet. There the vocabulary, closed word by word with a delimiter, is kept
as a suffix-sorted index in which every string that words begin with is one interval
of ranks. A search matches the shared half exactly, then goes on letter by letter
with one error allowed. The last halves are searched in the same way, in an index of
the words read backwards.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eolaudit.llm.batches import bound_batches
from eolaudit.session import staged

MIN_CHARS = 7
MIN_COUNT = 2
#: A variant belongs to a near word that is so many times as frequent.
TIMES = 10
#: Words that share a half and are searched together; larger groups are cut into blocks.
BLOCK_WORDS = 16_384

_HELD = 1 << 17  # words that a task holds before it hands on their counts, or indexes at once
_FRONT = 1 << 20  # intervals and letters looked at together
_BACK = "<"  # begins words that are read backwards, so that they match only each other
#: Letters of Latin-1, capitals of ASCII in lower case; all else parts words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def _count(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def done() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.record_batch({"word": words, "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                letters = (text.as_py() or "").encode("latin-1", "replace").translate(_FOLD)
                counts.update(w for w in letters.split() if len(w) >= least)
                if len(counts) > _HELD:
                    yield done()
                    counts.clear()
        yield done()

    return run


def count_words(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): all words of letters up to U+00FF, with ASCII letters in lower case and their number of occurrences."""
    bound_batches(docs.sparkSession)
    return (docs.select(F.col(text).cast("string")).mapInArrow(_count(min_chars), "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


class Words:
    """Words as ranges of one array of bytes."""

    def __init__(self, words: pa.Array):
        words = pa.concat_arrays([words])  # starts at offset 0
        self.size = np.diff(np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)).astype(np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(words.buffers()[2] or b"", np.uint8, int(self.size.sum()))


class VocabularyIndex:
    """Suffix ranks of delimited words; an interval of them holds the words that begin with what was read."""

    def __init__(self, words: Words):
        ends = np.cumsum(words.size + 1)
        self.first = ends - words.size - 1
        self.length = n = int(ends[-1])
        # Reading goes from the delimiter backwards, so the words stand reversed before it.
        text = np.zeros(n, np.uint8)
        back = np.arange(len(words.data)) - np.repeat(words.start, words.size)
        text[np.repeat(ends - 2, words.size) - back] = words.data
        self.suffix = self._sort(text)
        self.before = text[self.suffix - 1]
        self.letters = np.unique(words.data)
        self.steps = np.sort(self.before.astype(np.int64) * (n + 1) + np.arange(n))

    @staticmethod
    def _sort(text: np.ndarray) -> np.ndarray:
        """Suffixes up to their delimiter in order, equal ones by place; the compared length doubles each time."""
        n, width = len(text), 8
        padded, key, goes_on = np.r_[text, np.zeros(width, np.uint8)], np.zeros(n, np.uint64), np.ones(n, bool)
        for k in range(width):
            letter = np.where(goes_on, padded[k : k + n], 0).astype(np.uint64)
            key, goes_on = key << np.uint64(8) | letter, goes_on & (letter > 0)
        while True:
            order = np.argsort(key, kind="stable")
            if not goes_on.any():
                return order
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.r_[0, key[order[1:]] != key[order[:-1]]])
            after = np.minimum(np.arange(n) + width, n - 1)
            key = rank * (n + 1) + np.where(goes_on, rank[after] + 1, 0)
            goes_on, width = goes_on & goes_on[after], 2 * width

    def read(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter each; 0 is the delimiter."""
        base = letter.astype(np.int64) * (self.length + 1)
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def near(self, words: Words, exact: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, found): words that lack one letter of a query or have another in its place, after `exact` equal ones."""
        query = np.arange(len(exact))
        low, high = np.zeros(len(exact), np.int64), np.full(len(exact), len(self.first))
        for at in range(int(exact.max(initial=0))):
            reads = at < exact[query]
            low[reads], high[reads] = self.read(low[reads], high[reads], words.data[words.start[query[reads]] + at])
            there = low < high
            query, low, high = query[there], low[there], high[there]
        load = np.cumsum(np.minimum(high - low, len(self.letters)))
        for cut in np.split(np.arange(len(query)), np.flatnonzero(np.diff(load // _FRONT)) + 1):
            yield from self._one_error(words, query[cut], exact[query[cut]], low[cut], high[cut])

    def _other_letters(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval with every letter that follows in it, but for its own and the delimiter."""
        width, every = high - low, len(self.letters)
        count = np.minimum(width, every)
        of = np.repeat(np.arange(len(low)), count)
        k = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        there = np.where(width[of] <= every, self.before[np.minimum(low[of] + k, self.length - 1)], self.letters[np.minimum(k, every - 1)])
        pair = np.unique(of[(there != letter[of]) & (there > 0)] * 256 + there[(there != letter[of]) & (there > 0)])
        return pair // 256, pair % 256

    def _one_error(self, words: Words, query, at, low, high) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        after = np.empty((4, 0), np.int64)  # query, place, low and high after the error
        while len(query) or after.shape[1]:
            ended = after[1] == words.size[after[0]]
            row = np.searchsorted(self.steps, after[2, ended])  # the next row with a delimiter before it
            is_word = self.steps[np.minimum(row, self.length - 1)] < after[3, ended]
            place = self.suffix[self.steps[row[is_word]]]
            yield after[0, ended][is_word], np.searchsorted(self.first, place)
            q, p, a, b = after[:, ~ended]
            a, b = self.read(a, b, words.data[words.start[q] + p])
            after = np.stack((q, p + 1, a, b))[:, a < b]

            more = at < words.size[query]
            query, at, low, high = query[more], at[more], low[more], high[more]
            letter = words.data[words.start[query] + at]
            of, other = self._other_letters(low, high, letter)
            a, b = self.read(low[of], high[of], other)
            after = np.concatenate((after, (query, at + 1, low, high), (query[of], at[of] + 1, a, b)), axis=1)
            low, high = self.read(low, high, letter)
            there = low < high
            query, at, low, high = query[there], at[there] + 1, low[there], high[there]


_LINKS = "a binary, n_a bigint, b binary, n_b bigint"


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index and search some blocks at a time; equal ones stand together. A match in another block is right too."""

    def done(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        held, asks = rows.filter(rows["exact"].is_null()), rows.filter(rows["exact"].is_valid())
        if not held.num_rows or not asks.num_rows:
            return
        words, queries = (Words(t["text"].combine_chunks()) for t in (held, asks))
        exact = asks["exact"].to_numpy().astype(np.int64)
        for query, found in VocabularyIndex(words).near(queries, exact):
            if len(query):
                a, b = asks.take(pa.array(query)), held.take(pa.array(found))
                columns = [a["text"], a["n"], b["text"], b["n"]]
                yield from pa.table(columns, names=["a", "n_a", "b", "n_b"]).combine_chunks().to_batches()

    parts, total = [], 0
    for batch in batches:
        parts.append(batch)
        total += batch.num_rows
        if total > _HELD:
            rows = pa.Table.from_batches(parts)
            keys = np.stack([rows[c].to_numpy() for c in ("shard", "one", "two")])
            new = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
            if len(new):  # the last block may go on in the next batch
                yield from done(rows.slice(0, new[-1] + 1))
                parts = rows.slice(new[-1] + 1).to_batches()
                total = sum(p.num_rows for p in parts)
    if parts:
        yield from done(pa.Table.from_batches(parts))


def near_words(vocabulary: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(a, n_a, b, n_b): each pair of words that differ by one letter, once; b is not the longer one.

    Words must be distinct, have two letters or more and none beyond U+00FF.
    """
    half = lambda size: F.floor(size / 2).cast("int")
    size = F.length("word")

    def dealt(text: F.Column, lead: int) -> F.Column:
        """A word waits under its own half; it looks for words of its length and of one less."""
        def at(exact: F.Column, holds: bool) -> F.Column:
            return F.struct(F.xxhash64(F.substring(text, F.lit(1), exact + lead)).alias("shard"),
                            F.encode(text, "ISO-8859-1").alias("text"),
                            (F.lit(None) if holds else exact + lead).cast("int").alias("exact"))

        asks = F.array_distinct(F.array(at(half(size), False), at(half(size - 1), False)))
        return F.concat(F.array(at(half(size), True)), asks)

    both = F.concat(dealt(F.col("word"), 0), dealt(F.concat(F.lit(_BACK), F.reverse("word")), 1))
    rows = vocabulary.select("n", F.inline(both))
    large = staged(rows.groupBy("shard").count().filter(F.col("count") > block_words)
                   .select("shard", F.ceil(F.col("count") / block_words).cast("int").alias("parts")))
    parts, holds = F.coalesce("parts", F.lit(1)), F.col("exact").isNull()
    blocks = (rows.join(large, "shard", "left").withColumn("part", F.pmod(F.hash("text"), parts))
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("shard", F.when(holds, F.col("part")).otherwise(F.col("other")).alias("one"),
                      F.when(holds, F.col("other")).otherwise(F.col("part")).alias("two"), "text", "exact", "n"))
    keys = ["shard", "one", "two"]
    found = blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_search, _LINKS)

    def word(c: str) -> F.Column:
        text = F.decode(F.col(c), "ISO-8859-1")
        return F.when(text.startswith(_BACK), F.reverse(F.substring(text, 2, 1 << 30))).otherwise(text).alias(c)

    once = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))  # words of one length find each other
    return found.select(word("a"), "n_a", word("b"), "n_b").filter(once).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: the last one on the way from form to form, found by doubling the steps."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(roots.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if moved.filter("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def group_variants(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                   times: int = TIMES, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for all words of min_chars letters or more and min_count occurrences.

    n_near counts the words that differ by one inserted, deleted or replaced
    letter. form is the most frequent of them (of equal ones the least in
    code-point order) if it is `times` times as frequent or more, else null.
    root follows the forms to the last and is the word itself without one. Null
    texts have no words, repeated rows count each time, and an empty table gives
    no rows.
    """
    words = staged(count_words(docs, text, min_chars, min_count))
    links = staged(near_words(words, block_words))
    near = (links.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("form")).alias("near"))
            .unionByName(links.select(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("n"), F.col("a").alias("form")).alias("near")))
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near")))
    frequent = -F.col("near.n") >= times * F.col("n")
    found = staged(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(frequent, F.col("near.form")).alias("form"), F.when(frequent, -F.col("near.n")).alias("form_n")))
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
