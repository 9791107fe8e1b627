"""The history of exports on hand-written rows, made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eolaudit.plans.history import ExportHistory

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("unit", "name")])
JAN, FEB, MAR, APR = (dt.date(2024, m, 1) for m in range(1, 5))
EXPORTS = {
    JAN: [("U1", "Ann"), ("U2", None), ("U2", None), ("U3", "Cy")],
    FEB: [("U1", "Ann"), ("U2", None), ("U3", "Cy"), ("U4", "")],
    MAR: [("U2", None), ("U4", ""), ("U1", "Bob")],
    APR: [("U1", "Ann"), ("U2", None), ("U4", "")],
}
ROWS = {
    ("U1", "Ann", 1, JAN, FEB), ("U1", "Ann", 1, APR, APR), ("U1", "Bob", 1, MAR, MAR), ("U2", None, 2, JAN, JAN),
    ("U2", None, 1, FEB, APR), ("U3", "Cy", 1, JAN, FEB), ("U4", "", 1, FEB, APR),
}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def history(spark, out_dir):
    kept = ExportHistory(spark, out_dir, SCHEMA)
    for date, export in EXPORTS.items():
        kept.load(spark.createDataFrame(export, SCHEMA), date)
    return kept


def test_runs_and_restored_exports(history):
    assert rows(history.rows()) == sorted(ROWS, key=repr)
    for date, export in EXPORTS.items():
        assert rows(history.restore(date)) == sorted(export, key=repr)


def test_the_latest_export_can_come_again(spark, history):
    history.load(spark.createDataFrame(EXPORTS[APR][::-1], SCHEMA), APR)
    assert rows(history.rows()) == sorted(ROWS, key=repr)
    corrected = [("U9", "Dee")]
    history.load(spark.createDataFrame(corrected, SCHEMA), APR)
    assert rows(history.restore(APR)) == corrected and rows(history.restore(MAR)) == sorted(EXPORTS[MAR], key=repr)
    with pytest.raises(ValueError):
        history.load(spark.createDataFrame([], SCHEMA), FEB)


def test_unchanged_rows_are_stored_once_and_stopped_loads_do_not_count(spark, history):
    stored = spark.read.parquet(f"{history.root}/changes")
    assert stored.filter("unit = 'U4'").count() == 1
    half = spark.createDataFrame([("U8", "Eve", 1)], "unit string, name string, copies bigint")
    half.write.parquet(f"{history.root}/changes/export=2024-05-01")
    assert rows(history.rows()) == sorted(ROWS, key=repr)
    history.load(spark.createDataFrame(EXPORTS[APR], SCHEMA), dt.date(2024, 5, 1))
    assert history.rows().agg(F.max("valid_to")).head()[0] == dt.date(2024, 5, 1)
    assert rows(history.restore(dt.date(2024, 5, 1))) == sorted(EXPORTS[APR], key=repr)


def test_empty_exports(spark, out_dir):
    kept = ExportHistory(spark, out_dir, SCHEMA)
    assert rows(kept.rows()) == []
    kept.load(spark.createDataFrame([], SCHEMA), JAN)
    kept.load(spark.createDataFrame(EXPORTS[FEB], SCHEMA), FEB)
    kept.load(spark.createDataFrame([], SCHEMA), MAR)
    assert {(r["valid_from"], r["valid_to"]) for r in kept.rows().collect()} == {(FEB, FEB)}
    assert rows(kept.restore(MAR)) == []


def test_only_groups_with_changed_rows_are_compared(spark, out_dir):
    kept = ExportHistory(spark, out_dir, SCHEMA, together=("unit",))
    for date, export in EXPORTS.items():
        kept.load(spark.createDataFrame(export, SCHEMA), date)
    assert rows(kept.rows()) == sorted(ROWS, key=repr)
    # U2's name and its neighbour's null have changed places, and U4 is gone
    swapped = spark.createDataFrame([("U1", "Ann"), (None, "U2")], SCHEMA)
    changed = kept._changed_groups(swapped, dt.date(2024, 5, 1), APR)
    units = spark.createDataFrame([("U1",), ("U2",), ("U4",), (None,)], "unit string")
    named = units.join(changed, F.hash("unit") == F.col("_group")).select("unit")
    assert rows(named) == sorted([("U2",), ("U4",), (None,)], key=repr) and changed.count() == 3
