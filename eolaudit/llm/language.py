"""The language of web pages from several witnesses at once.

The text's words have a likelihood in every language, learned from labelled
documents. The language that the page declares, the last part of its host name
and the host itself add what they usually go with: their tables come from counts
over all pages, and a host with few pages leans on its domain, that on all pages.
Bayes' rule joins the witnesses into one probability for each language. A page may
declare a language that no labelled document has; it is believed unless the page's
words are as familiar as those of the labelled languages.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eolaudit.llm.batches import bound_batches
from eolaudit.llm.samples import sample_texts
from eolaudit.llm.url_rules import split_url
from eolaudit.session import staged

#: Labelled documents that each language is learned from, and words kept of each, at most.
TRAINING_DOCS = 2000
WORDS = 5000
#: Words of evidence in a text count as this many at most: neighbours in a text depend on each other.
MOST_EVIDENCE = 20.0
#: Pages' worth of belief that a table row starts with.
PRIOR = 5.0
#: Share of familiar words in a text of a language without labelled documents.
STRANGE = 0.2
#: How often a declared language is the right one.
TRUST = 0.9

_WORD = re.compile(r"[^\W\d_]+")
_MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<[^>]*>|&[#\w]+;?", re.I | re.S)


class WordModel:
    """Log-likelihoods of frequent words in each language; other words say nothing."""

    def __init__(self, counts: dict[str, Counter], words: dict[str, int] | None = None):
        """words: the number of all words that each language was learned from."""
        self.languages = sorted(counts)
        vocabulary = {w for c in counts.values() for w, _ in c.most_common(WORDS)}
        totals = np.array([sum(counts[x][w] for w in vocabulary) + len(vocabulary) for x in self.languages], float)
        self.words: dict[str, np.ndarray] = {w: np.log((np.array([counts[x][w] for x in self.languages]) + 1) / totals) for w in vocabulary}
        familiar = [totals[i] / max((words or {}).get(x, 0), totals[i], 1) for i, x in enumerate(self.languages)]
        self.familiar = np.clip(np.array(familiar), 0.05, 0.95)

    def strangeness(self, text: str) -> float:
        """How much better the words go with a language that nobody labelled than with the likeliest labelled one."""
        words = _WORD.findall(text.lower())
        if not words or not self.languages:
            return 0.0
        known = sum(w in self.words for w in words)
        share = self.familiar[self.scores(text).argmax()]
        total = known * np.log(STRANGE / share) + (len(words) - known) * np.log((1 - STRANGE) / (1 - share))
        return float(total * min(1.0, MOST_EVIDENCE / len(words)))

    def scores(self, text: str) -> np.ndarray:
        """Log-likelihood in each language, no more than MOST_EVIDENCE words strong."""
        known = [self.words[w] for w in _WORD.findall(text.lower()) if w in self.words]
        if not known:
            return np.zeros(len(self.languages))
        total = np.sum(known, axis=0) * min(1.0, MOST_EVIDENCE / len(known))
        return total - total.max()


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", most: int = TRAINING_DOCS) -> WordModel:
    """Learn from at most `most` labelled documents of each language; null labels and texts are left out."""
    usable = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts: dict[str, Counter] = {}
    totals: dict[str, int] = {}
    for row in usable.select(lang).distinct().collect():
        words = F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0)))
        sample = sample_texts(usable.filter(F.col(lang) == row[0]), text, most)
        found = staged(sample.select(words.alias("w")).groupBy("w").count())
        top = found.orderBy(F.desc("count"), "w").limit(2 * WORDS)
        totals[row[0]] = found.agg(F.sum("count")).head()[0] or 0
        counts[row[0]] = Counter({r["w"]: r["count"] for r in top.collect()})
    return WordModel(counts, totals)


def text_scores(html: str, model: WordModel) -> Column:
    """Log-likelihood of a page's readable words in each language, then their strangeness; all 0 for null and wordless pages."""

    def run(pages: pa.Array) -> pa.Array:
        texts = [_MARKUP.sub(" ", p.as_py() or "") for p in pages]
        return pa.array([[*model.scores(t).tolist(), model.strangeness(t)] for t in texts], pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(F.col(html))


def _shares(counts: Column, prior: Column, weight: float = PRIOR) -> Column:
    """Counts of each language as shares, drawn towards the prior shares."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    return F.zip_with(F.coalesce(counts, F.transform(prior, lambda p: F.lit(0.0))), prior,
                      lambda n, p: (n + weight * p) / (F.coalesce(total, F.lit(0.0)) + weight))


def identify(pages: DataFrame, model: WordModel, html: str = "html", url: str = "url") -> DataFrame:
    """pages with declared, text_lang, lang and lang_probability; columns of those names are replaced.

    declared is the primary part of the html element's lang attribute. text_lang
    is what the words alone say, null if they say nothing. A page without words,
    declaration and address gets the most frequent language of all pages. If no
    document was labelled, lang is what the page declares, without a probability.
    """
    bound_batches(pages.sparkSession)
    languages = model.languages
    host, _ = split_url(url)
    names = F.array(*map(F.lit, languages))
    declared = F.lower(F.nullif(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1), F.lit("")))
    if not languages:
        return pages.withColumns({"declared": declared, "text_lang": F.lit(None).cast("string"), "lang": declared,
                                  "lang_probability": F.lit(None).cast("double")})
    seen = pages.withColumns({
        "__words": text_scores(html, model),
        "declared": declared,
        "__host": host,
    }).withColumns({
        "__scores": F.slice("__words", 1, len(languages)),
        "__strange": F.element_at("__words", -1),
    }).withColumns({
        "__domain": F.regexp_extract("__host", r"([^.]+\.[^.]+)$", 1),
        "__suffix": F.regexp_extract("__host", r"([^.]+)$", 1),
        "text_lang": F.when(F.array_min("__scores") < 0, F.get(names, F.array_position("__scores", F.array_max("__scores")).cast("int") - 1)),
    })
    keys = ["declared", "__suffix", "__domain", "__host"]
    counts = staged(seen.filter("text_lang IS NOT NULL").groupBy(*keys).agg(
        *[F.count_if(F.col("text_lang") == x).cast("double").alias(f"n{i}") for i, x in enumerate(languages)]))
    sums = F.array(*[F.coalesce(F.sum(f"n{i}"), F.lit(0.0)) for i in range(len(languages))])
    even = F.array(*[F.lit(1.0 / len(languages))] * len(languages))
    overall = F.array(*map(F.lit, counts.select(_shares(sums, even)).head()[0]))

    def table(key: str, name: str) -> DataFrame:
        return counts.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"{name}_key")).agg(sums.alias(name))

    domains, hosts = table("__domain", "__by_domain"), staged(
        counts.groupBy("__domain", "__host").agg(sums.alias("__by_host"))
        .join(table("__domain", "__of_domain"), F.col("__domain") == F.col("__of_domain_key"))
        .select(F.col("__host").alias("__host_key"), _shares(F.col("__by_host"), _shares(F.col("__of_domain"), overall)).alias("__prior")))
    domains = staged(domains.select("__by_domain_key", _shares(F.col("__by_domain"), overall).alias("__domain_prior")))
    witnesses = [staged(table("declared", "__by_declared")), staged(table("__suffix", "__by_suffix"))]
    joined = (seen.join(hosts, seen["__host"] == hosts["__host_key"], "left")
              .join(domains, seen["__domain"] == domains["__by_domain_key"], "left")
              .join(witnesses[0], seen["declared"] == witnesses[0]["__by_declared_key"], "left")
              .join(witnesses[1], seen["__suffix"] == witnesses[1]["__by_suffix_key"], "left"))
    prior = F.coalesce("__prior", "__domain_prior", overall)
    # A witness adds how much more often a language goes with it than with pages in general.
    lifts = [F.zip_with(_shares(F.col(c), overall), overall, lambda p, q: F.log(p / q)) for c in ("__by_declared", "__by_suffix")]
    evidence = F.transform(prior, lambda p: F.log(p))
    for part in ("__scores", *lifts):
        evidence = F.zip_with(evidence, part, lambda a, b: a + b)
    best = F.array_max("__evidence")
    extra = [c for c in joined.columns if c.startswith("__")]
    # The declared language against all labelled ones, for pages that declare none of these.
    other = F.when(~F.col("declared").isin(languages), 1 / (1 + F.exp(-F.col("__strange")) * (1 - TRUST) / TRUST))
    other = F.coalesce(other, F.lit(0.0))
    likeliest = F.get(names, F.array_position("__evidence", best).cast("int") - 1)
    share = 1 / F.aggregate("__evidence", F.lit(0.0), lambda a, e: a + F.exp(e - best))
    return joined.withColumn("__evidence", evidence).withColumns({
        "lang": F.when(other > (1 - other) * share, F.col("declared")).otherwise(likeliest),
        "lang_probability": F.greatest(other, (1 - other) * share),
    }).drop(*extra, "__evidence")
