"""Laws: results ignore row order and partitioning; families partition the rows; voiding keeps rows."""

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from eolaudit.catalog import REPORT_DAY
from eolaudit.plans.audit import DayAudit
from eolaudit.sources.tables import Feeds
from oracle import spark_rows


@pytest.fixture(scope="module")
def feeds(spark):
    return Feeds.load(spark, scale_dir("odd"))


def shuffled(feeds, seed):
    return feeds.replace(**{
        name: getattr(feeds, name).withColumn("_r", F.rand(seed)).repartition(5, "_r").drop("_r")
        for name in ("unit_status", "req_comps", "checklist")
    })


def test_order_and_partitioning_do_not_matter(feeds):
    base = DayAudit(feeds, REPORT_DAY, REPORT_DAY, cut_lineage=False)
    other = DayAudit(shuffled(feeds, 11), REPORT_DAY, REPORT_DAY, cut_lineage=False)
    for name, df in base.sheets().items():
        assert spark_rows(df) == spark_rows(other.sheets()[name]), name


def test_families_partition_scoped_rows(feeds):
    a = DayAudit(feeds, cut_lineage=False)
    fam = F.when(F.col("unit_serial_number").startswith("Z"), "t").when(
        F.col("unit_serial_number").isNotNull(), "c").otherwise("n")
    counts = {r[0]: r[1] for r in a.scoped.groupBy(fam).count().collect()}
    assert sum(counts.values()) == a.scoped.count()
    units = a.units.groupBy("family").agg(F.sum("n_rows")).collect()
    assert sum(r[1] for r in units) == counts.get("t", 0) + counts.get("c", 0)


def test_voiding_keeps_row_count_and_only_blanks_late_rows(feeds):
    a = DayAudit(feeds, cut_lineage=False)
    assert a.voided.count() == a.scoped.count()
    assert a.voided.filter(~F.col("is_late") & F.col("employee_name").isNull()).count() == \
        a.flagged.filter(~F.col("is_late") & F.col("employee_name").isNull()).count()
    assert a.voided.filter(F.col("is_late") & F.col("validation_time").isNotNull()).count() == 0
    assert a.flagged.filter(F.col("is_late") & (F.col("work_station_order") >= 182)).count() == 0
