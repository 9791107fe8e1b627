"""The audit from raw export files to the sheets of every day, in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eolaudit.config import DEFAULT, AuditConfig
from eolaudit.plans.audit import DayAudit
from eolaudit.plans.reports import write_all_days
from eolaudit.sources.exports import read_export_files
from eolaudit.sources.ingest import ingest
from eolaudit.sources.tables import Feeds


def audit_export_files(spark: SparkSession, folder: str, lists: Feeds, out: str, cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Load the export files of all plants and write and return the cells of every day's six matrices.

    Under `out` stand afterwards: feeds/<table>.parquet (where the daily report
    can read them), feeds/quarantine (lines with a wrong field count),
    feeds/counts, cells (partitioned by report_date) and late_signoffs. Each is
    replaced as a whole, so a rerun leaves the same. A feed without a file is
    empty; without sign-offs there are no cells. Of `lists` only the tracked
    stations, ranked checks and pinned components are used.
    """
    ingest(read_export_files(spark, folder), f"{out}/feeds")
    loaded = Feeds.load(spark, f"{out}/feeds")
    feeds = loaded.replace(tracked_stations=lists.tracked_stations, check_ranks=lists.check_ranks,
                           pinned_components=lists.pinned_components)
    audit = DayAudit(feeds, cfg=cfg)
    cells = audit.matrix_cells()
    write_all_days(cells, f"{out}/cells")
    audit.late.write.mode("overwrite").parquet(f"{out}/late_signoffs")
    return spark.read.schema(cells.schema).parquet(f"{out}/cells").select(*cells.columns)
