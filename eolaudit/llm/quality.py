"""Quality rules whose thresholds follow each language and source.

A first pass measures every document and summarises each measure per language
and source in a mergeable quantile sketch. A measure's limit is the group's
median plus a multiple of the spread below it, so that junk in a group, which
lies above the median, does not lift the limit. Groups with few documents take
the merged sketches of their language, and rare languages those of all
documents. The second pass joins the limits to the documents and judges them.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eolaudit.llm.batches import bound_batches
from eolaudit.session import staged

SYMBOLS = b"#*$%&|<>"
MEASURES = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint," \
           "n_capitals:bigint,n_letters:bigint,n_lines:bigint>"
_MEASURES = pa.struct([(name.split(":")[0], pa.int64()) for name in MEASURES[7:-1].split(",")])
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))
_ASCII = bytes(range(128))


@dataclass(frozen=True)
class Rule:
    """A share that must not exceed median + reach * max(median - low quantile, least)."""

    share: str
    of: str
    least: float


#: least is the smallest spread a group counts with; it keeps groups whose
#: documents are all alike from rejecting a slightly different one.
RULES = (
    Rule("n_symbols", "word_chars", 0.01),
    Rule("n_capitals", "n_letters", 0.05),
    Rule("n_dup_lines", "n_lines", 0.08),
    Rule("n_repeat_words", "n_words", 0.06),
)
LOW_QUANTILE = 0.1
REACH = 6.0
MIN_GROUP = 200
MIN_WORDS = 50
MAX_REPEATS = 0.5


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside windows of `size` words that occur twice or more."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    code = ids[:n]
    for k in range(1, size):
        if k > 1 and len(numbers) > 2_000_000:  # keeps the next product within 64 bits
            code = np.unique(code, return_inverse=True)[1]
        code = code * len(numbers) + ids[k : k + n]
    order = np.argsort(code, kind="stable")
    same = code[order[1:]] == code[order[:-1]]
    if not same.any():
        return 0
    starts = np.concatenate((order[1:][same], order[:-1][same]))
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[starts + k] = True
    return int(covered.sum())


def _letters(text: bytes) -> tuple[int, int]:
    """Capitals and letters of every script; those of scripts without capitals are letters too."""
    capitals, letters = len(text) - len(text.translate(None, _CAPITALS)), len(text) - len(text.translate(None, _LETTERS))
    for char, n in Counter(text.translate(None, _ASCII).decode(errors="replace")).items():
        capitals += n * char.isupper()
        letters += n * char.isalpha()
    return capitals, letters


def measure_text(text: bytes) -> tuple[int, ...]:
    """The counts of MEASURES for one UTF-8 text; words are split at ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        *_letters(text),
        len(lines),
    )


def _measures(texts: pa.Array) -> pa.Array:
    columns = zip(*(measure_text(t.as_py() or b"") for t in texts))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(_MEASURES))


def measure(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """docs with the counts of MEASURES in column `into`; a null text counts as empty.

    Spark is told not to repeat the function, or a filter on the counts would
    move below it and measure every text a second time.
    """
    bound_batches(docs.sparkSession)
    return docs.withColumn(into, F.arrow_udf(_measures, MEASURES).asNondeterministic()(F.col(text).cast("binary")))


def _share(rule: Rule, of: str) -> F.Column:
    part, whole = F.col(f"{of}.{rule.share}"), F.col(f"{of}.{rule.of}")
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def limits(measured: DataFrame, lang: str = "lang", source: str = "source", of: str = "quality",
           rules: tuple[Rule, ...] = RULES, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per language and source (both may be null) with the limit of every rule.

    The sketches are built once per group and merged for the wider groups, so
    the documents are read once and no group's rows meet in one task.
    """
    names = [f"s{i}" for i in range(len(rules))]
    groups = staged(
        measured.select(F.col(lang).alias("lang"), F.col(source).alias("source"),
                        *[_share(r, of).alias(n) for r, n in zip(rules, names)])
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in names])
    )
    merged = [F.kll_merge_agg_double(n).alias(n) for n in names]
    by_lang = groups.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = groups.agg(F.sum("n").alias("n"), *merged).filter("n > 0")

    def limit(sketch: F.Column, rule: Rule) -> F.Column:
        median = F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
        low = F.kll_sketch_get_quantile_double(sketch, F.lit(LOW_QUANTILE))
        return median + F.lit(REACH) * F.greatest(median - low, F.lit(rule.least))

    def limited(df: DataFrame, keys: list[str], into: str) -> DataFrame:
        return df.select(*keys, F.when(F.col("n") >= min_group, F.struct(
            *[limit(F.col(n), r).alias(n) for n, r in zip(names, rules)])).alias(into))

    whole = overall.select(F.struct(*[limit(F.col(n), r).alias(n) for n, r in zip(names, rules)]).alias("c"))
    own, wider = limited(groups, ["lang", "source"], "a"), limited(by_lang, ["lang"], "b")
    joined = own.alias("o").join(wider.alias("w"), F.col("o.lang").eqNullSafe(F.col("w.lang")), "left")
    fallback = whole.head()
    most = fallback["c"].asDict() if fallback else dict.fromkeys(names, 0.0)
    return joined.select("o.lang", "o.source",
                         *[F.coalesce(F.col(f"a.{n}"), F.col(f"b.{n}"), F.lit(most[n])).alias(n) for n in names])


def base_failed(of: str = "quality") -> F.Column:
    """Too few words, or too many of them in repeated windows: such a text fails in any source."""
    n, repeats = F.col(f"{of}.n_words"), F.col(f"{of}.n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeats > int(100 * MAX_REPEATS) * n)


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          into: str = "quality", kept: str = "kept", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """docs with their measures in `into` and the verdict in `kept`.

    A document is kept if it passes the base rule and no share exceeds the
    limit of its language and source. Null languages and sources are groups of
    their own, a null text counts as empty and fails. Columns already named
    `into` or `kept` are replaced. An empty table gives an empty result.
    """
    measured = measure(docs, text, into)
    table = staged(limits(measured, lang, source, into, rules))
    names = [f"s{i}" for i in range(len(rules))]
    bounds = table.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"),
                          F.struct(*names).alias("__limits"))
    within = F.lit(True)
    for rule, name in zip(rules, names):
        within &= _share(rule, into) <= F.col(f"__limits.{name}")
    joined = measured.join(bounds, measured[lang].eqNullSafe(bounds["__lang"])
                           & measured[source].eqNullSafe(bounds["__source"]), "left")
    return joined.withColumn(kept, ~base_failed(into) & within).drop("__lang", "__source", "__limits")


def keep_good(docs: DataFrame, **columns: str) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    marked = judge(docs, into="__quality", kept="__kept", **columns)
    return marked.filter("__kept").drop("__quality", "__kept")
