"""Find credentials in texts with column functions only.

Known forms (assignments to a telling name, access keys, long hexadecimal
strings) are found by pattern. Beyond them, strings of characters that keys are
made of are candidates: a window slides over each, its Shannon entropy is kept
up to date from the counts of the character that enters and the one that leaves,
and the largest value is compared with the limit of the candidate's character
class. An allow-list keeps identifiers and placeholders out.

Positions are code points from 0, and a span ends before `end`.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


@dataclass(frozen=True)
class Form:
    """A known form: a match counts if its given group has `least` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


FORMS = (
    Form("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Form("access", r"AKIA[A-Z0-9]{12,}"),
    Form("hex", r"[0-9a-f]{32,}"),
)
ENTROPY = "entropy"


@dataclass(frozen=True)
class CharClass:
    """Strings that match `pattern` are suspicious from `bits` of entropy a character."""

    pattern: str
    bits: float


WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-"
_KEY = "A-Za-z0-9+/=_-"
#: WINDOW or more characters of the alphabet, from the first of them on.
CANDIDATE = rf"(?<![{_KEY}])[{_KEY}]{{{WINDOW},}}"
#: A random window has about 3.4 bits with 16 characters and 4.1 with 52 or more; words stay near 3, joined ones below 4.
CLASSES = (CharClass("^[0-9a-fA-F]+$", 3.0), CharClass("^[^0-9]+$", 3.9), CharClass(".", 3.75))
#: Identifiers in their usual grouping, lower-case words joined by separators, words joined by capitals, placeholders.
#: Loops give nothing back, so that they take no stack on very long strings.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^/?+[a-z]++(?:[/_=-]++[a-z]*+[0-9]{0,4}+)++$",
    r"^(?:[/_=-]*+(?:[A-Z]?[a-z]{1,2}(?=[A-Z][a-z]{2}|[/_=-]|$)|[A-Z]++|[a-z]{3,}+))*+[/_=-]*+$",
    r"(?i)(example|sample|dummy|placeholder|changeme|x{6})",
)
#: The part of a path that is named so is a name itself, and clears no key beside it.
EXAMPLE_NAME = "^[a-z_-]*(example|sample|dummy|placeholder)[a-z_-]*$"


def _matches(text: Column, form: Form, rank: int) -> Column:
    """All matches from left to right.

    The pieces between the matches and the matches themselves cover the text, so
    their lengths give the positions.
    """
    regex = F.lit(form.pattern)
    pieces = F.arrays_zip(
        F.split(text, form.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("all"),
        F.regexp_extract_all(text, regex, F.lit(form.group)).alias("part"),
    )

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["all"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(form.kind).alias("kind"))
        found = F.when(F.length(piece["part"]) >= form.least, F.concat(done["found"], F.array(span)))
        return F.struct(F.coalesce(end, done["at"]).alias("at"), F.coalesce(found, done["found"]).alias("found"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(form.pattern), F.aggregate(pieces, start, add, lambda done: done["found"])).otherwise(none)


def largest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits a character, of any window of a string over ALPHABET.

    The sum of n * log2(n) over a window's counts changes only by the character
    that enters and the one that leaves, so every step costs the same. Strings
    shorter than the window have 0.
    """

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    codes = F.transform(F.split(text, ""), lambda c: F.position(c, F.lit(ALPHABET)))
    moves = F.arrays_zip(codes.alias("enter"), F.slice(
        F.concat(F.array_repeat(F.lit(0), window), codes), F.lit(1), F.size(codes)).alias("leave"))

    def slide(state: Column, move: Column) -> Column:
        enter, leave, counts = move["enter"], move["leave"], state["counts"]
        more = F.get(counts, enter)
        less = F.get(counts, leave) + (enter == leave).cast("int")
        total = (state["total"] + weight(more + 1) - weight(more)
                 + F.when(leave > 0, weight(less - 1) - weight(less)).otherwise(F.lit(0.0)))
        return F.struct(
            (state["n"] + 1).alias("n"),
            F.transform(counts, lambda n, k: n + (k == enter).cast("int") - (k == leave).cast("int")).alias("counts"),
            total.alias("total"),
            F.when(state["n"] + 1 >= window, F.greatest(state["best"], F.lit(log2(window)) - total / window))
            .otherwise(state["best"]).alias("best"))

    start = F.struct(F.lit(0).alias("n"), F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(moves, start, slide, lambda state: state["best"])


def _suspicious(string: Column, classes: tuple[CharClass, ...], allowed: tuple[str, ...]) -> Column:
    """Whether a string may be a key; those of digits or of letters in one case alone are taken for numbers and words."""
    limit = F.lit(None).cast("double")
    for c in reversed(classes):
        limit = F.when(string.rlike(c.pattern), F.lit(c.bits)).otherwise(limit)
    mixed = string.rlike("[A-Za-z]") & (string.rlike("[0-9]") | (string.rlike("[A-Z]") & string.rlike("[a-z]")))
    for pattern in allowed:
        mixed &= ~string.rlike(pattern)
    return F.when(mixed, largest_entropy(string) >= limit).otherwise(F.lit(False))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", forms: tuple[Form, ...] = FORMS,
                 classes: tuple[CharClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """docs with column `into`: the spans of all secrets by start, then by form as listed.

    Entropy only adds spans that no known form covers. A null or empty text has
    none. A column already named `into` is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    known, strings = f"__{into}_known", f"__{into}_strings"
    candidates = _matches(content, Form(ENTROPY, CANDIDATE), len(forms))
    with_known = docs.withColumns({
        known: F.flatten(F.array(*[_matches(content, form, rank) for rank, form in enumerate(forms)])),
        strings: candidates,
    })

    def parts(s: Column) -> Column:
        string = F.substring(content, s["start"] + 1, s["end"] - s["start"])
        return F.array_join(F.filter(F.split(string, "/"), lambda part: ~part.rlike(EXAMPLE_NAME)), "/")

    added = F.filter(strings, lambda s: ~F.exists(known, lambda k: (k["start"] <= s["start"]) & (k["end"] >= s["end"]))
                     & F.exists(F.array(parts(s)), lambda string: _suspicious(string, classes, allowed)))
    return with_known.withColumn(into, F.array_sort(F.concat(known, added))).drop(known, strings)


def redact(docs: DataFrame, text: str = "text", mask: str = "[SECRET]", **options) -> DataFrame:
    """docs with every secret in `text` replaced by the mask; overlapping spans share one. Nulls stay null."""
    spans = "__secrets"
    found = find_secrets(docs, text, spans, **options)

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])
        new = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(done["kept"], F.array(gap, F.lit(mask)))).otherwise(done["kept"]).alias("kept"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    masked = F.aggregate(spans, start, cut, lambda done: F.concat(
        F.array_join(done["kept"], ""), F.substring(F.col(text), done["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(F.col(text))).drop(spans)


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
