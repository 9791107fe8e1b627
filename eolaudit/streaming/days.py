"""Incremental per-day recomputation driven by a stream of sign-off rows."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eolaudit.config import DEFAULT, AuditConfig
from eolaudit.functions.time import eol_day
from eolaudit.plans.audit import DAY, DayAudit
from eolaudit.plans.reports import DailyCellStore
from eolaudit.schemas import UNIT_STATUS
from eolaudit.sources.tables import Feeds, conform

LANDED_DAY = "eol_day"
LANDED = T.StructType([*UNIT_STATUS, T.StructField(LANDED_DAY, T.DateType())])


class DailyRecompute:
    """Land streamed sign-off rows and keep per-day results in a DailyCellStore.

    result(audit) builds the per-day result from a DayAudit restricted to the
    touched days; it must carry report_date. The other feeds (stations,
    components, checks) are the batch tables in `feeds`.
    """

    def __init__(self, spark: SparkSession, feeds: Feeds, root: str,
                 result: Callable[[DayAudit], DataFrame], cfg: AuditConfig = DEFAULT):
        self.spark, self.feeds, self.root, self.result, self.cfg = spark, feeds, root.rstrip("/"), result, cfg
        self.store = DailyCellStore(spark, f"{self.root}/store")

    @property
    def landed_path(self) -> str:
        return f"{self.root}/landed"

    def land(self, rows: DataFrame, batch_id: int) -> None:
        """Write the batch's rows under its batch id, partitioned by parsed end-of-line day.

        A replayed batch replaces its own folder, so no row is landed twice.
        """
        (rows.withColumn(LANDED_DAY, eol_day("unit_end_of_line_date"))
         .write.mode("overwrite").partitionBy(LANDED_DAY).parquet(f"{self.landed_path}/batch={batch_id}"))

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """foreachBatch body: land, find the touched days, recompute and merge them."""
        self.land(rows, batch_id)
        touched = self.spark.read.schema(LANDED).parquet(f"{self.landed_path}/batch={batch_id}").select(
            F.col(LANDED_DAY).alias(DAY)).filter(F.col(DAY).isNotNull()).distinct()
        days = [r[DAY] for r in touched.collect()]
        if not days:
            return
        landed = self.spark.read.schema(LANDED).parquet(self.landed_path)
        status = conform(landed.filter(F.col(LANDED_DAY).isin(days)), UNIT_STATUS)
        audit = DayAudit(self.feeds.replace(unit_status=status), min(days), max(days), self.cfg,
                         cut_lineage=False)
        cells = self.result(audit).filter(F.col(DAY).isin(days))
        self.store.merge_days(cells, days, batch_id)

    def run(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Start the streaming query; returns the StreamingQuery."""
        w = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(**(trigger or {"availableNow": True}))
        return w.start()

    def current(self) -> DataFrame:
        """The results of every day so far; none if no row has had a usable day."""
        nothing = self.feeds.replace(unit_status=self.spark.createDataFrame([], UNIT_STATUS))
        return self.store.read(self.result(DayAudit(nothing, cfg=self.cfg, cut_lineage=False)).schema)
