"""The daily report job, the all-days report and the store of daily cells.

Writes are replaceable: each sheet goes to its own folder under the run name
with overwrite, and the manifest is written only after the sheets it lists,
so a rerun after a stop at any point leaves exactly what one run leaves.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from eolaudit import config as C
from eolaudit.config import DEFAULT, AuditConfig
from eolaudit.plans.audit import DAY, DayAudit
from eolaudit.plans.outbox import OUTBOX_SCHEMA, latest_report, outbox, report_recipients
from eolaudit.session import path_exists, staged
from eolaudit.sources.contacts import read_contact_lines, write_contacts
from eolaudit.sources.tables import Feeds

MANIFEST_SCHEMA = "report_date date, run_name string, sheet string, path string, n_rows bigint"


def run_name(run_ts: dt.datetime, cfg: AuditConfig = DEFAULT) -> str:
    return f"{cfg.run_prefix}{run_ts:%Y-%m-%d_%H_%M}"


def matrix_exceptions(audit: DayAudit) -> DataFrame:
    """Every zero cell of the six matrices plus every zero Tractor percentage (unit '%')."""
    cells = audit.matrix_cells().filter(F.col("n") == 0).select(DAY, "sheet", "item_order", "item", "unit")
    pct = audit.tractor_station_matrix().filter(F.col("pct") == 0).select(
        DAY, F.lit(C.SHEET_TRACTOR).alias("sheet"), F.col("work_station_order").alias("item_order"),
        F.col("work_station_description").alias("item"), F.lit("%").alias("unit"),
    ).distinct()
    return cells.unionByName(pct)


def sheet_sizes(audit: DayAudit) -> DataFrame:
    """Row count of each of the seven sheets per report day, in one aggregate.

    Matrix sizes come from the sparse cells, so no grid is built to be counted.
    """
    matrices = audit.matrix_sizes()
    late = audit.flagged.filter("is_late").groupBy(DAY).agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "sheet", F.lit(C.SHEET_LATE))
    return matrices.unionByName(late)


def report_has_data(spark: SparkSession, audit: DayAudit, day: dt.date) -> DataFrame:
    """All seven sheets of a day with their sizes, and whether the run writes anything."""
    sizes = sheet_sizes(audit).filter(F.col(DAY) == F.lit(day))
    names = spark.createDataFrame([(s, i) for i, s in enumerate(C.REPORT_SHEETS)], "sheet string, _i int")
    all_sheets = F.broadcast(names).join(sizes.drop(DAY), "sheet", "left")
    return all_sheets.select(
        F.lit(day).alias(DAY), "sheet", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    ).withColumn("run", F.max(F.col("n_rows") > 0).over(Window.partitionBy(DAY)))


@dataclass
class DailyRun:
    """Where one run of the daily report writes."""

    root: str
    report_date: dt.date
    run_ts: dt.datetime
    cfg: AuditConfig = DEFAULT

    @property
    def name(self) -> str:
        return run_name(self.run_ts, self.cfg)

    @property
    def run_dir(self) -> str:
        return f"{self.root}/{self.name}"

    def sheet_path(self, sheet: str) -> str:
        return f"{self.run_dir}/sheets/{sheet}"

    @property
    def manifest_path(self) -> str:
        return f"{self.run_dir}/manifest"

    @property
    def contacts_path(self) -> str:
        return f"{self.root}/contacts"

    @property
    def outbox_path(self) -> str:
        return f"{self.run_dir}/outbox"


def write_sheets(spark: SparkSession, audit: DayAudit, run: DailyRun,
                 after_write: Callable[[str], None] | None = None) -> DataFrame:
    """Write each non-empty sheet of the day under the run name, then the manifest.

    Each sheet is overwritten as a whole, so a partly written sheet from a
    stopped attempt is replaced. The manifest lists a sheet only after its
    write finished. Returns the manifest as written. Empty sheets are not written,
    except over rows that an earlier attempt of the run left.
    """
    rows = []
    for sheet, df in audit.sheets().items():
        df = staged(df)
        n, path = df.count(), run.sheet_path(sheet)
        if n == 0:
            if path_exists(spark, path):
                df.write.mode("overwrite").parquet(path)
            continue
        df.write.mode("overwrite").parquet(path)
        if after_write:
            after_write(path)
        rows.append((run.report_date, run.name, sheet, path, n))
    if not rows and not path_exists(spark, run.manifest_path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    spark.createDataFrame(rows, MANIFEST_SCHEMA).write.mode("overwrite").parquet(run.manifest_path)
    if after_write:
        after_write(run.manifest_path)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(run.manifest_path)


def daily_unit_eol_report(spark: SparkSession, feeds: Feeds, report_files: DataFrame,
                          templates: DataFrame, run: DailyRun, details_path: str,
                          folder: str | None = None,
                          after_write: Callable[[str], None] | None = None) -> DataFrame:
    """The whole daily audit: contacts file, sheets, manifest and, if a sheet was written, the outbox.

    The day's slices are checkpointed once, so the large feeds are scanned
    once for all seven sheets.
    """
    cfg = run.cfg
    write_contacts(report_recipients(feeds.email_addresses, cfg), run.contacts_path)
    if after_write:
        after_write(run.contacts_path)
    if path_exists(spark, run.outbox_path):  # an earlier attempt's messages may not belong to this one
        spark.createDataFrame([], OUTBOX_SCHEMA).write.mode("overwrite").parquet(run.outbox_path)
    audit = DayAudit.for_day(feeds, run.report_date, cfg).materialized()
    manifest = write_sheets(spark, audit, run, after_write)
    if manifest.isEmpty():
        return manifest.select(DAY, "run_name", "sheet", "n_rows")
    if folder is not None:
        latest = latest_report(report_files.filter(F.col("path").startswith(folder)), cfg.run_prefix)
        hit = latest.filter(F.col("folder") == F.lit(folder)).select("path").first()
        if hit is None:
            raise FileNotFoundError(f"no report file starting with {cfg.run_prefix} in {folder}")
        box = outbox(read_contact_lines(spark, run.contacts_path), templates, hit["path"],
                     details_path, cfg)
        box.write.mode("overwrite").parquet(run.outbox_path)
        if after_write:
            after_write(run.outbox_path)
    return manifest.select(DAY, "run_name", "sheet", "n_rows")


def run_with_retries(job: Callable[[], DataFrame], attempts: int = 3,
                     wait_s: Callable[[int], float] = lambda i: min(10.0, 2.0 ** i)) -> DataFrame:
    """Run a job, starting it again after a failure, at most `attempts` times.

    The job's writes are replaceable, so a failed attempt leaves nothing that
    the next one does not overwrite.
    """
    import time

    last = None
    for i in range(attempts):
        try:
            return job()
        except Exception as e:
            last = e
            if i + 1 < attempts:
                time.sleep(wait_s(i))
    raise last


# ---- the all-days report and the store of daily cells --------------------

def report_all_days(feeds: Feeds, start: dt.date | None = None, end: dt.date | None = None,
                    cfg: AuditConfig = DEFAULT) -> DataFrame:
    """The six matrices of every report day in [start, end], in one plan."""
    return DayAudit(feeds, start, end, cfg).matrix_cells()


def write_all_days(cells: DataFrame, path: str) -> None:
    """Write the daily cells partitioned by report_date.

    A day's cells are gathered before the write, so its folder gets few files;
    Spark splits a day with many cells over several tasks.
    """
    cells.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(path)


class DailyCellStore:
    """A kept store of daily matrix cells that is revised one whole day at a time.

    Each merge appends a batch: the recomputed cells of its days (partitioned
    by report_date) and the list of days it covers, including days that now
    have no cells. A day's current cells are those of the newest batch that
    covers it. Nothing is ever deleted or rewritten in place, so a merge is
    atomic per batch and re-running it changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @property
    def cells_path(self) -> str:
        return f"{self.root}/cells"

    @property
    def days_path(self) -> str:
        return f"{self.root}/days"

    def _next_batch(self) -> int:
        try:
            row = self.spark.read.parquet(self.days_path).agg(F.max("batch")).first()
            return (row[0] or 0) + 1
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return 1
            raise

    def merge(self, cells: DataFrame, start: dt.date | None, end: dt.date | None) -> int:
        """Replace the days start..end by the cells of those days.

        With both bounds given, every day of the range is replaced, including
        days without cells. Without bounds, all days are.
        """
        batch = self._next_batch()
        if start is not None and end is not None:
            self._write_cells(cells.filter(F.col(DAY).between(F.lit(start), F.lit(end))), batch)
            days = self.spark.range((end - start).days + 1).select(
                F.date_add(F.lit(start), F.col("id").cast("int")).alias(DAY))
        else:
            days = self._write_cells(cells, batch).select(DAY)  # from the files, so no cell is computed twice
            if batch > 1:
                days = days.unionByName(self.spark.read.parquet(self.days_path).select(DAY))
            days = days.distinct()
        self._write_days(days, batch)
        return batch

    def _write_cells(self, cells: DataFrame, batch: int) -> DataFrame:
        """Write a batch's cells into its own folder and read them back; after a stop, the rerun overwrites them."""
        path = f"{self.cells_path}/batch={batch}"
        cells.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(path)
        return self.spark.read.schema(cells.schema).parquet(path)

    def _write_days(self, days: DataFrame, batch: int) -> None:
        """Write the days that a batch covers, after its cells."""
        days.write.mode("overwrite").parquet(f"{self.days_path}/batch={batch}")

    def merge_days(self, cells: DataFrame, days: list, batch: int) -> None:
        """Replace the listed days by `cells` as batch `batch` (a replayed batch overwrites itself).

        The list of touched days is bounded by the calendar, not by the data.
        """
        self._write_cells(cells, batch)
        self._write_days(self.spark.createDataFrame([(d,) for d in days], f"{DAY} date"), batch)

    def read(self, schema: T.StructType) -> DataFrame:
        """The current cells, of the given schema: per day, those of the newest batch covering it."""
        if not path_exists(self.spark, self.days_path):
            return self.spark.createDataFrame([], schema)
        days = self.spark.read.parquet(self.days_path)
        current = days.groupBy(DAY).agg(F.max("batch").alias("batch"))
        stored = T.StructType([*schema, T.StructField("batch", T.IntegerType())])
        cells = self.spark.read.schema(stored).parquet(self.cells_path)
        return cells.join(current, [DAY, "batch"], "left_semi").select(*schema.names)


def upsert_report_days(store: DailyCellStore, feeds: Feeds, start: dt.date, end: dt.date,
                       cfg: AuditConfig = DEFAULT) -> DataFrame:
    """Recompute the days start..end and merge them into the store; returns the store."""
    cells = report_all_days(feeds, start, end, cfg)
    store.merge(cells, start, end)
    return store.read(cells.schema)
