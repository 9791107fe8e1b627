"""The package's jobs over the tables of one folder.

Each function takes a session and the folder that holds `<table>.parquet`, reads
the whole table and returns one row for each of its rows, unless it says
otherwise. Long results are also given as SHA-256 digests, so that two runs can be
compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eolaudit.llm import (bpe, chat, collocations, decontaminate, html_text, language, licenses, quality, repeats, secrets,
                          simhash, url_rules)

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials: counts of the known forms, and all spans."""
    found = secrets.find_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    kinds = [form.kind for form in secrets.FORMS]
    kind_of = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.filter(kind_of, F.lit(k).__eq__)).cast("bigint").alias(f"n_{k}") for k in kinds]
    known = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *counts, _digest(secrets.span_text(known)).alias("base_sha256"),
                        secrets.span_text(F.col("secrets")).alias("spans"))


def vocabulary(spark: SparkSession, tokenizer: str | None = None) -> bpe.Vocabulary:
    """The tokenizer file at the given path, by default TOKENIZER in the folder that TOKENIZER_DIR names."""
    return bpe.Vocabulary(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text they decode to."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    tokens = bpe.encode(docs, vocabulary(spark, tokenizer), decoded="decoded")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                         _digest(ids).alias("ids_sha256"), _digest(F.col("decoded")).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """A row for each passage of 50 words or more that a document shares with another."""
    return repeats.repeated_passages(_table(spark, root, "documents"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, from which items, and whether that is too much."""
    found = decontaminate.find_passages(_table(spark, root, "documents").select("doc_id", "text"),
                                        _table(spark, root, "benchmark"))
    items = F.col("contamination.items")
    return found.select("doc_id", "contamination.n_words", decontaminate.hit_words().alias("n_hit"),
                        F.size(items).cast("bigint").alias("n_items"),
                        _digest(F.array_join(items, ",")).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measures and whether it is kept among its language and source."""
    judged = quality.judge(_table(spark, root, "documents").select("doc_id", "text", "lang", "source"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"quality.{m}" for m in measures], quality.base_failed().alias("base_failed"), "kept")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the least id of its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each web page; the words' likelihoods are learned from the labelled documents."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    found = language.identify(pages, language.train(_table(spark, root, "documents")))
    return found.select("page_id", "url", "declared", "text_lang", "lang", "lang_probability")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, and the site rule that says so."""
    judged = url_rules.judge_urls(_table(spark, root, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "url")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the training examples of each conversation hold, read back from their text.

    The last example has all turns. The trainable parts follow each other in the
    order of the examples.
    """
    examples = chat.format_conversations(turns).withColumn("reply", chat.read_reply())
    by_conv = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"))
    read = by_conv.select("conv_id", chat.read_turns().alias("turns"), "formatted_chars",
                          F.array_join(F.transform("replies", lambda r: r["reply"]), "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), _digest(lines).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"), _digest(F.col("loss")).alias("loss_sha256"),
                       "formatted_chars")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page and its length."""
    pages = html_text.extract_pages(_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which licences each document names or quotes, and where the names stand."""
    found = licenses.find_licenses(_table(spark, root, "documents").select("doc_id", "text"))
    named = F.filter("licenses.hits", lambda h: h["named"])

    def labels(hits: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["label"]))), ",")

    starts = F.transform(named, lambda h: h["start"].cast("bigint"))
    shares = F.transform("licenses.hits", lambda h: h["share"])
    return found.select("doc_id", "licenses.n_words", F.size(named).cast("bigint").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(named).alias("base_labels"), labels(F.col("licenses.hits")).alias("labels"),
                        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two or three words in each language's documents."""
    return collocations.collocations(_table(spark, root, "documents"))
