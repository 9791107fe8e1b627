"""How much text Spark hands to Python at once."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def _bytes(size: str) -> int:
    """A size as Spark settings give it, such as 4194304, 4194304b, 64m or 1gb."""
    number, unit = re.fullmatch(r"\s*([0-9]+)\s*([kmgtp]?)b?\s*", size.lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's limit for a batch of rows to BATCH_BYTES, unless it is lower already.

    A batch is held several times over while it is sent, worked on and returned.
    Spark's own limit of 64 MB would cost each running task hundreds of them.
    """
    if _bytes(spark.conf.get(SETTING)) > BATCH_BYTES:
        spark.conf.set(SETTING, str(BATCH_BYTES))
