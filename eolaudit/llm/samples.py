"""Bounded samples of texts to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_texts(rows: DataFrame, text: str, most: int) -> DataFrame:
    """At most `most` distinct texts of a column, those with the least hashes, so that a rerun learns from the same.

    Only hashes are sorted; the texts themselves stay where they are until they are chosen.
    """
    key = F.xxhash64(text)
    least = rows.filter(F.col(text).isNotNull()).select(key.alias("k")).distinct().orderBy("k").limit(most)
    last = least.agg(F.max("k")).head()[0]
    chosen = rows.filter(F.col(text).isNotNull() & (key <= F.lit(last)))
    return chosen.groupBy(key.alias("k")).agg(F.any_value(text).alias(text)).select(text)
