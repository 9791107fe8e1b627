"""Phrases of two or three words that stand together far more often than their parts.

The most frequent words get numbers by their rank. A pair of numbers is a cell of
a square that is cut into tiles; a tile that many of a task's pairs fall into is
counted by direct address in a dense array, the others by sorting their cells. The
frequent pairs are then ranked in turn, and two pairs that overlap in a word make a
triple, counted in the same way. A phrase can only be frequent if its parts are, so
nothing is lost by leaving rare parts out.

The table of ranked parts is sent to every task, so its size is bounded. Frequent
parts beyond it are recognised by a bitmap of fixed size, and phrases with such a
part are counted under their text.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eolaudit.llm.batches import bound_batches
from eolaudit.session import staged

LEAST = 10
TOP = 2000
#: A phrase goes if a longer one covers this share of its occurrences.
COVERED = 50
#: Words or pairs in the table of ranks, at most.
TABLE_SIZE = 200_000

_SIDE = 9  # a tile has 2**_SIDE rows and columns
_CELLS = 1 << 2 * _SIDE
_HELD = 1 << 20  # numbers or phrases that a task holds before it hands on their counts
_BITS = 24  # the bitmap has 2**_BITS bits
_COUNTS = pa.schema([("pair", pa.int64()), ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
_FOLD = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of each stretch of a UTF-8 text between punctuation or line ends, ASCII letters in lower case."""
    return map(bytes.split, text.translate(_FOLD).split(b"\n"))


def count_tiles(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each number is followed by each other: first << 32 | second, and counts; -1 parts the numbers."""
    both = (ids[:-1] >= 0) & (ids[1:] >= 0)
    first, second = ids[:-1][both].astype(np.int64), ids[1:][both].astype(np.int64)
    if not len(first):
        return first, second
    low, across = (1 << _SIDE) - 1, (int(ids.max()) >> _SIDE) + 1
    tile = (first >> _SIDE) * across + (second >> _SIDE)
    cell = (first & low) << _SIDE | second & low
    dense = np.bincount(tile, minlength=across * across) >= _CELLS // 16
    there = dense[tile]
    codes, counts = map(lambda x: [x], np.unique(tile[~there] * _CELLS + cell[~there], return_counts=True))
    order = np.argsort(tile[there], kind="stable")
    tiles, cells = tile[there][order], cell[there][order]
    for t in np.flatnonzero(dense):
        n = np.bincount(cells[np.searchsorted(tiles, t) : np.searchsorted(tiles, t, "right")], minlength=_CELLS)
        codes.append(t * _CELLS + np.flatnonzero(n))
        counts.append(n[n > 0])
    code = np.concatenate(codes)
    tile, cell = code // _CELLS, code % _CELLS
    first, second = tile // across << _SIDE | cell >> _SIDE, tile % across << _SIDE | cell & low
    return first << 32 | second, np.concatenate(counts)


def _by_text(counts: dict[str, Counter[bytes]]) -> pa.RecordBatch:
    rows = [(None, lang, phrase.decode(), n) for lang, found in counts.items() for phrase, n in found.items()]
    counts.clear()
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, _COUNTS)], schema=_COUNTS)


def _by_pair(ids: array) -> pa.RecordBatch:
    codes, counts = count_tiles(np.frombuffer(ids, np.int32))
    none = pa.nulls(len(codes), pa.string())
    return pa.record_batch([pa.array(codes), none, none, pa.array(counts)], schema=_COUNTS)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter[bytes]] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(*batch.columns):
            found = counts[lang.as_py()]
            for words in pieces(text.as_py() or b""):
                found.update(words)
            if sum(map(len, counts.values())) > _HELD // 4:
                yield _by_text(counts)
    yield _by_text(counts)


class _Ranks:
    """The most frequent parts by rank, and a bitmap of the frequent parts beyond them, both sent to every task."""

    def __init__(self, parts: DataFrame, most: int):
        """All parts from some number of occurrences on are ranked, the lowest of a few steps for which they fit."""
        context = parts.sparkSession.sparkContext
        step = F.floor(4 * F.log2("n"))
        least, total = 256, 0
        for row in parts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
            total += row["count"]
            if total > most:
                break
            least = row["step"]
        table = parts.filter(step >= least).select("lang", "phrase", "n").toArrow().sort_by([("n", "descending")])
        numbers: dict[str, dict[bytes, int]] = defaultdict(dict)
        for k, (lang, phrase) in enumerate(zip(table["lang"].to_pylist(), table["phrase"].to_pylist())):
            numbers[lang][phrase.encode()] = k
        bit = (F.crc32(F.col("phrase").cast("binary")).bitwiseAND((1 << _BITS) - 1) + 1).alias("bit")
        maps = parts.filter(step < least).select(bit).groupBy(F.bitmap_bucket_number("bit").alias("k")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
        beyond = bytearray(1 << _BITS - 3 if maps else 0)
        for row in maps:
            beyond[(row["k"] - 1) * 4096 : row["k"] * 4096] = row["bits"]
        self.numbers, self.beyond = context.broadcast(dict(numbers)), context.broadcast(bytes(beyond))
        self.names = context.broadcast(table.select(["lang", "phrase"]).combine_chunks())


def _count_phrases(ranks: _Ranks, size: int):
    """Counts phrases of `size` words, whose parts are all but the last and all but the first of them."""
    numbers, beyond = ranks.numbers, ranks.beyond

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, rare, ids = beyond.value, defaultdict(Counter), array("i")

        def frequent(part: bytes) -> int:
            at = crc32(part) & (1 << _BITS) - 1
            return bits[at >> 3] >> (at & 7) & 1

        for batch in batches:
            for lang, text in zip(*batch.columns):
                known = numbers.value.get(lang.as_py(), {})
                for words in pieces(text.as_py() or b""):
                    if len(words) < size:
                        continue
                    parts = words if size == 2 else [x + b" " + y for x, y in zip(words, words[1:])]
                    row = [known.get(part, -1) for part in parts]
                    ids.extend(row)
                    ids.append(-1)
                    if bits and -1 in row:
                        may = [k >= 0 or frequent(part) for k, part in zip(row, parts)]
                        rare[lang.as_py()].update(
                            b" ".join(words[k : k + size]) for k in range(len(row) - 1)
                            if may[k] and may[k + 1] and (row[k] < 0 or row[k + 1] < 0))
                if len(ids) > _HELD:
                    yield _by_pair(ids)
                    ids = array("i")
                if sum(map(len, rare.values())) > _HELD // 4:
                    yield _by_text(rare)
        yield _by_pair(ids)
        yield _by_text(rare)

    return run


def _phrases(texts: DataFrame, parts: DataFrame, size: int, least: int, most: int) -> DataFrame:
    """(lang, phrase, n) of all phrases of `size` words that occur `least` times or more."""
    ranks = _Ranks(parts, most)
    names = ranks.names

    def name(pairs: pa.Array) -> pa.Array:
        codes = pairs.fill_null(0).to_numpy(zero_copy_only=False)
        first, second = (names.value.take(pa.array(k)) if names.value.num_rows else None for k in (codes >> 32, codes & (1 << 32) - 1))
        if first is None:
            return pa.nulls(len(pairs), pa.struct([("lang", pa.string()), ("phrase", pa.string())]))
        text = [f"{a} {b.rpartition(' ')[2]}" for a, b in zip(first["phrase"].to_pylist(), second["phrase"].to_pylist())]
        return pa.StructArray.from_arrays([first["lang"].combine_chunks().cast(pa.string()), pa.array(text, pa.string())], ["lang", "phrase"])

    counts = (texts.mapInArrow(_count_phrases(ranks, size), "pair bigint, lang string, phrase string, n bigint")
              .groupBy("pair", "lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))
    named = counts.withColumn("named", F.arrow_udf(name, "struct<lang:string,phrase:string>")("pair"))
    return staged(named.select(*[F.when(F.col("pair").isNull(), F.col(c)).otherwise(F.col(f"named.{c}")).alias(c)
                                 for c in ("lang", "phrase")], "n"))


def _score(a: str, left: str, right: str) -> F.Column:
    """floor(1000000 a^2 / (left right)), exact for counts below 10^16."""
    a, left, right = (F.col(c).cast("decimal(16,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = TOP,
                 covered: int = COVERED, table_size: int = TABLE_SIZE) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` strongest phrases of each language.

    a counts a phrase, l and r the two parts at its weakest cut, n all words of the
    language. score is the millionth part of a * a / (l * r), rounded down. Of
    equal scores the more frequent phrase comes first, then the lesser text.
    Phrases don't cross punctuation or line ends. A pair is left out if a triple
    of `least` occurrences or more makes up `covered` percent of its own. Rows
    without a language count as "und", null texts as empty; repeated rows count
    each time, and an empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    words = staged(texts.mapInArrow(_count_words, "pair bigint, lang string, phrase string, n bigint")
                   .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.filter(F.col("n") >= least)

    def part(of: DataFrame, key: str, *columns: F.Column) -> DataFrame:
        return of.select("lang", F.col("phrase").alias(key), *columns)

    cut = lambda n: F.substring_index("phrase", " ", n)
    found = _phrases(texts, words, 2, least, table_size).withColumns({"first": cut(1), "last": cut(-1)})
    pairs = staged(found.join(part(words, "first", F.col("n").alias("l")), ["lang", "first"])
                   .join(part(words, "last", F.col("n").alias("r")), ["lang", "last"]).select("lang", "phrase", "n", "l", "r"))
    triples = staged(_phrases(texts, pairs, 3, least, table_size).withColumns({"head": cut(2), "tail": cut(-2)}))

    def at(k: int, left: str, right: str) -> F.Column:
        return F.struct(_score("n", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    cuts = (triples.join(part(pairs, "head", F.col("l").alias("first"), F.col("n").alias("head_n")), ["lang", "head"])
            .join(part(pairs, "tail", F.col("r").alias("last"), F.col("n").alias("tail_n")), ["lang", "tail"])
            .select("lang", "phrase", F.col("n").alias("a"), F.least(at(1, "first", "tail_n"), at(2, "head_n", "last")).alias("cut")))
    longer = (triples.select("lang", F.explode(F.array("head", "tail")).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    alone = pairs.join(longer, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True)))
    scored = cuts.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").unionByName(
        alone.select("lang", "phrase", F.col("n").alias("a"), "l", "r", _score("n", "l", "r").alias("score")))

    # The best of each of many parts first, so that no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
