"""Find licence notices in texts through an index of their rarest words.

A notice may miss a share of its words. So of its rarest words, one more than it
may miss are looked up: at least one of them stands in every such notice. Each place of
such a word in a text gives the place where the notice would begin, and the other
words are compared there by their relative positions. The notice counts if enough
of them are in place and its key phrases stand among them. How rare words are is counted
in the documents themselves.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eolaudit.llm.batches import bound_batches
from eolaudit.llm.decontaminate import normal_words
from eolaudit.session import staged


@dataclass(frozen=True)
class Notice:
    """A licence's wording: `share` of its words must be in place, and all key phrases word by word."""

    label: str
    text: str
    keys: tuple[str, ...] = ()
    share: float = 0.8


#: Names that stand for a licence wherever they occur.
NAMES = (
    Notice("mit", "mit license", share=1.0),
    Notice("apache", "apache license", share=1.0),
    Notice("gpl", "general public license", share=1.0),
)
#: Opening words of common licences and of the notices that refer to them.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                  "and associated documentation files", ("free of charge", "this software")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met", ("source and binary forms",)),
    Notice("apache", "you may not use this file except in compliance with the license", ("in compliance with the license",)),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
           ("gnu general public license",)),
    Notice("lgpl", "under the terms of the gnu lesser general public license", ("lesser general public license",)),
    Notice("mpl", "subject to the terms of the mozilla public license", ("mozilla public license",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                  "is hereby granted", ("for any purpose",)),
    Notice("cc-by", "licensed under cc by 4 0", ("cc by 4",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
)
#: Words that may be added or missing before a word of a notice that need not be complete.
SLACK = 2

HITS = "struct<n_words:bigint,hits:array<struct<start:int,end:int,label:string,named:boolean,share:double>>>"
_HIT = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.string()), ("named", pa.bool_()), ("share", pa.float64())])
_HITS = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(_HIT))])


def _stands(phrase: list[bytes], words: list[bytes]) -> bool:
    return any(words[k : k + len(phrase)] == phrase for k, w in enumerate(words) if w == phrase[0])


class NoticeIndex:
    """The places of each notice's rarest words: word -> (notice, position)."""

    def __init__(self, names: tuple[Notice, ...], notices: tuple[Notice, ...], documents: dict[bytes, int]):
        """documents: how many documents each word is in; it decides what is looked up, not what counts."""
        self.notices = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, notice in enumerate(names + notices):
            words = normal_words(notice.text.encode())
            missing = int(len(words) * (1 - notice.share) + 1e-9)
            keys = [normal_words(key.encode()) for key in notice.keys]
            self.notices.append((notice.label, number < len(names), words, keys, missing, SLACK if missing else 0))
            rarest = sorted(range(len(words)), key=lambda k: (documents.get(words[k], 0), k))
            for k in rarest[: missing + 1]:
                self.postings[words[k]].append((number, k))

    def find(self, words: list[bytes]) -> list[tuple[int, int, str, bool, float]]:
        """(start, end, label, named, share) of every notice; of overlapping places of one notice the best."""
        starts: dict[int, set[int]] = defaultdict(set)
        for at, word in enumerate(words):
            if word in self.postings:
                for number, k in self.postings[word]:
                    starts[number].add(at - k)
        found = []
        for number, places in starts.items():
            label, named, notice, keys, missing, slack = self.notices[number]
            hits: list[tuple[int, int, str, bool, float]] = []
            for start in sorted(places):
                low, end = max(start, 0), min(start + len(notice), len(words))
                if slack:
                    in_place = sum(w in words[max(start + k - slack, 0) : max(start + k + slack + 1, 0)] for k, w in enumerate(notice))
                else:
                    in_place = len(notice) * (words[low:end] == notice)
                near = words[max(low - slack, 0) : end + slack]
                if len(notice) - in_place > missing or not all(_stands(key, near) for key in keys):
                    continue
                hit = (low, end, label, named, in_place / len(notice))
                if slack and hits and low < hits[-1][1]:
                    hits[-1] = max(hits[-1], hit, key=lambda h: h[4])
                else:
                    hits.append(hit)
            found += hits
        return sorted(found)


def _documents_with(wanted: frozenset[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(wanted.intersection(normal_words(text.as_py() or b"")))
        yield pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    return run


def find_licenses(docs: DataFrame, text: str = "text", names: tuple[Notice, ...] = NAMES,
                  notices: tuple[Notice, ...] = NOTICES, into: str = "licenses") -> DataFrame:
    """docs with column `into`: the number of words, and every place of a name or notice.

    Places count words from 0, `end` is exclusive; `named` tells names from notices,
    `share` is the share of the wording in place. Case and punctuation don't matter.
    A null or empty text has no words. A column already named `into` is replaced.
    """
    bound_batches(docs.sparkSession)
    content = F.col(text).cast("binary")
    wanted = frozenset(w for notice in names + notices for w in normal_words(notice.text.encode()))
    counts = staged(docs.select(content).mapInArrow(_documents_with(wanted), "word binary, n bigint")
                    .groupBy("word").agg(F.sum("n").alias("n")))
    # One row a word of the notices at most.
    index = NoticeIndex(names, notices, {bytes(row["word"]): row["n"] for row in counts.collect()})

    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = normal_words(text.as_py() or b"")
            out.append({"n_words": len(words), "hits": [dict(zip(("start", "end", "label", "named", "share"), hit))
                                                        for hit in index.find(words)]})
        return pa.array(out, _HITS)

    return docs.withColumn(into, F.arrow_udf(find, HITS).asNondeterministic()(content))
