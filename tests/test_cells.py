"""How cells are counted and stored, on rows made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from eolaudit import schemas
from eolaudit.operators.matrix import crosstab_cells
from eolaudit.plans.audit import DayAudit
from eolaudit.plans.reports import DailyCellStore
from eolaudit.sources.tables import Feeds


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cells_are_counted_after_rows_are_dealt_out(spark):
    rows = spark.createDataFrame([("d", "i", "u", "n"), ("d", "i", "u", None), ("d", None, "u", "n")], "d string, i string, u string, n string")
    cells = crosstab_cells(rows, ["d"], ["i"], "u", F.count("n"))
    assert "Aggregate" not in plan(cells).rsplit("Exchange", 1)[1]
    assert list(map(tuple, cells.collect())) == [("d", "i", "u", 1)]


def test_items_of_a_serial_are_counted_after_rows_are_dealt_out(spark):
    feeds = Feeds(**{n: spark.createDataFrame([], schemas.TABLES[n]) for n in Feeds.__dataclass_fields__})
    rows = spark.createDataFrame([("ZT1", "a", 1)], "unit_serial_number string, item string, v int")
    cells = DayAudit(feeds, cut_lineage=False)._per_serial_cells(rows, ["item"], F.col("v"))
    per_serial = cells._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [unit_serial_number" in per_serial


def test_days_of_a_merge_are_those_of_the_written_cells(spark, out_dir):
    some_day = F.udf(lambda i: dt.date(2000, 1, 1) + dt.timedelta(random.randrange(9000)), "date").asNondeterministic()
    cells = spark.range(8).select(some_day("id").alias("report_date"), "id")  # other days each time they are computed
    store = DailyCellStore(spark, out_dir)
    store.merge(cells, None, None)
    assert sorted(r["id"] for r in store.read(cells.schema).collect()) == list(range(8))
