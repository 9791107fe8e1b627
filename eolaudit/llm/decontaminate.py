"""Find and remove benchmark passages in training documents.

The benchmark's items go into one generalised suffix automaton over words. A
document's words are streamed through it, which gives at every word the length
of the longest run ending there that also stands in some item. Runs of `window`
words or more are benchmark passages, and so are whole items shorter than that.

The automaton is sent to every task, so its size is bounded: a benchmark of more
than `shard_words` words is cut into several automata, and the documents pass
them one after another with the findings written out in between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eolaudit.llm.batches import bound_batches
from eolaudit.session import staged

WINDOW = 13
COVERAGE = 0.05
SHARD_WORDS = 200_000

FINDINGS = "struct<n_words:bigint,spans:array<struct<start:int,end:int,from:int,to:int>>,items:array<string>>"
_SPAN = pa.struct([(name, pa.int32()) for name in ("start", "end", "from", "to")])
_FINDINGS = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FOLD = bytes(
    (b + 32 if 65 <= b <= 90 else b) if _WORD.fullmatch(bytes([b])) else 32 for b in range(256)
)


def normal_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, ASCII letters in lower case."""
    return text.translate(_FOLD).split()


class PassageIndex:
    """Suffix automaton of all items' word sequences, with the items of each window."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        self.window = window
        self.vocab: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.owners: dict[int, set[str]] = {}
        self.whole: dict[int, list[tuple[int, str | None]]] = {}
        coded = []
        for item, text in items:
            ids = [self.vocab.setdefault(w, len(self.vocab)) for w in normal_words(text)]
            if ids:
                coded.append((item, ids))
                last = 0
                for c in ids:
                    last = self._extend(last, c)
        self.shortest = min([window, *(len(ids) for _, ids in coded)])
        for item, ids in coded:
            for i, state, length in self._walk(ids):
                if length >= window:
                    owners = self.owners.setdefault(self._window_state(state), set())
                    if item is not None:
                        owners.add(item)
            if len(ids) < window:
                self.whole.setdefault(state, []).append((len(ids), item))
        # For each state, itself or the nearest shorter suffix that ends a whole short item.
        self.whole_up = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.whole_up[state] = state if state in self.whole else self.whole_up[self.link[state]]

    def _new(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, c: int) -> int:
        """The state for the word run of p followed by c, cut off its longer namesakes if need be."""
        q = self.next[p][c]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._new(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = clone
        while p != -1 and self.next[p].get(c) == q:
            self.next[p][c] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, c: int) -> int:
        if c in self.next[last]:
            return self._split(last, c)
        state, p = self._new(self.length[last] + 1, {}, 0), last
        while p != -1 and c not in self.next[p]:
            self.next[p][c] = state
            p = self.link[p]
        if p != -1:
            self.link[state] = self._split(p, c)
        return state

    def _walk(self, ids: list[int]) -> Iterator[tuple[int, int, int]]:
        """Position, state and length of the longest known run ending at each word."""
        follow, link, length = self.next, self.link, self.length
        state = run = 0
        for i, c in enumerate(ids):
            while c not in follow[state] and state:
                state = link[state]
                run = length[state]
            if c in follow[state]:
                state = follow[state][c]
                run += 1
            yield i, state, run

    def _window_state(self, state: int) -> int:
        """The state of the last `window` words of a run in `state`."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside benchmark passages, and the items they come from.

        A run of matches cannot cross a word that no item has, so only stretches
        of known words at least as long as the shortest passage are walked.
        """
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        if len(words) < self.shortest or not self.vocab:
            return spans, found
        known = self.vocab.get
        ids = np.fromiter((known(w, -1) for w in words), np.int64, len(words))
        gaps = np.concatenate(([-1], np.flatnonzero(ids < 0), [len(ids)]))
        for k in np.flatnonzero(np.diff(gaps) > self.shortest):
            first = int(gaps[k]) + 1
            for i, state, run in self._walk(ids[first : gaps[k + 1]].tolist()):
                end = first + i + 1
                if run >= self.window:
                    spans.append((end - run, end))
                    found |= self.owners[self._window_state(state)]
                whole = self.whole_up[state]
                while whole:
                    for n, item in self.whole[whole]:
                        if n <= run:
                            spans.append((end - n, end))
                            if item is not None:
                                found.add(item)
                    whole = self.whole_up[self.link[whole]]
        return merge_spans(spans), found


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as separate spans in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _shards(benchmark: DataFrame, item_id: str, text: str, shard_words: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in blocks of about shard_words words; one block at a time is held here."""
    block, size, blocks = [], 0, 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).filter(F.col(text).isNotNull())
    for item, content in rows.toLocalIterator():
        block.append((item, bytes(content)))
        size += len(normal_words(content))
        if size >= shard_words:
            yield block
            block, size, blocks = [], 0, blocks + 1
    if block or not blocks:
        yield block


def _finder(spark: SparkSession, index: PassageIndex):
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf(FINDINGS)
    def findings(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, earlier in zip(texts, before):
            content = text.as_py() or b""
            words = normal_words(content)
            spans, items = shared.value.find(words)
            if earlier.is_valid:
                past = earlier.as_py()
                spans = merge_spans(spans + [(s["start"], s["end"]) for s in past["spans"]])
                items = items.union(past["items"])
            places = [m.span() for m in _WORD.finditer(content)] if spans else []
            out.append({"n_words": len(words), "items": sorted(items), "spans": [
                {"start": s, "end": e, "from": places[s][0], "to": places[e - 1][1]} for s, e in spans]})
        return pa.array(out, _FINDINGS)

    return findings.asNondeterministic()  # else a filter on the findings would search every text again


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, shard_words: int = SHARD_WORDS,
                  into: str = "contamination") -> DataFrame:
    """docs with column `into`: word count, spans of hit words, and the items hit.

    Spans count words from 0 and end before `end`; `from` and `to` are the same
    places in bytes of UTF-8. Items are ids as text, in text order. A null or empty text has no words and no hits, items without a
    text are ignored, items without an id hit words but are not listed, and an
    empty benchmark hits nothing. A column already named `into` is replaced.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    found = docs.withColumn(into, F.lit(None).cast(FINDINGS))
    for k, items in enumerate(_shards(benchmark, item_id, item_text, shard_words)):
        if k:
            found = staged(found)
        findings = _finder(spark, PassageIndex(items, window))
        found = found.withColumn(into, findings(F.col(text).cast("binary"), F.col(into)))
    return found


def hit_words(findings: str = "contamination") -> F.Column:
    """Number of words inside benchmark passages."""
    return F.aggregate(f"{findings}.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(findings: str = "contamination", coverage: float = COVERAGE) -> F.Column:
    """Whether the hit words are at least the given share of a document's words."""
    hits = hit_words(findings)
    return (hits > 0) & (hits >= F.col(f"{findings}.n_words") * F.lit(coverage).cast("decimal(9,6)"))


def _without_spans(text: F.Column, spans: F.Column) -> F.Column:
    """A text without its spans, cut by their places in bytes."""
    content = text.cast("binary")

    def cut(done: F.Column, span: F.Column) -> F.Column:
        gap = F.substring(content, done["at"] + 1, span["from"] - done["at"])
        return F.struct(span["to"].alias("at"), F.concat(done["kept"], gap).alias("kept"))

    start = F.struct(F.lit(0).alias("at"), F.lit(b"").alias("kept"))
    return F.aggregate(spans, start, cut, lambda done: F.concat(
        done["kept"], F.substring(content, done["at"] + 1, F.octet_length(content)))).cast("string")


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", coverage: float = COVERAGE,
                  **options) -> DataFrame:
    """docs without benchmark passages.

    A document that reaches the coverage limit is dropped. In any other, the
    passages themselves are cut out and the rest of the text stays as it is.
    Documents without a text stay. `options` are those of find_passages.
    """
    into = "__contamination"
    found = find_passages(docs, benchmark, text, into=into, **options)
    clean = found.filter(~is_contaminated(into, coverage))
    spans = F.col(f"{into}.spans")
    return clean.withColumn(text, F.when(F.size(spans) > 0, _without_spans(F.col(text), spans))
                            .otherwise(F.col(text))).drop(into)
