"""Failure risk of ranked checklist checks, learned from earlier days.

The model is a smoothed failure rate per (check, family), backed off to the
check's rate over both families and then to the overall rate: a Beta-prior
estimate computed with two grouped aggregates over the training days and
applied with joins, so training and scoring are ordinary Spark jobs over
all examples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eolaudit.session import staged


def examples(checklist_rows: DataFrame) -> DataFrame:
    """Ranked checklist rows with a pass or fail status, labelled failed = (status = 0)."""
    return checklist_rows.filter(F.col("ranked") & F.col("status").isin(0, 1)).withColumn(
        "failed", F.col("status") == 0)


def fit(rows: DataFrame, units: DataFrame, cutoff: dt.date):
    """Failure counts per (check, family), per check and overall over the training days.

    A unit's rows are an example on every day the unit is in scope, so the
    rows are counted per serial first and weighted by the serial's number of
    training days: the fan-out to days is never materialised for training.
    The overall counts are two numbers brought to the Spark driver; the
    grouped counts stay distributed.
    """
    per_serial = rows.groupBy("unit_serial_number", "family", "check_description").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("f"))
    days = units.filter(F.col("report_date") < F.lit(cutoff)).groupBy("unit_serial_number").agg(
        F.count(F.lit(1)).alias("d"))
    w = per_serial.join(days, "unit_serial_number", "inner").select(
        "family", "check_description", (F.col("n") * F.col("d")).alias("n"),
        (F.col("f") * F.col("d")).alias("f"))
    # Written out, so that Spark sees how small they are and sends them to the scored rows.
    by_pair = staged(w.groupBy("check_description", "family").agg(
        F.sum("n").alias("n2"), F.sum("f").alias("f2")))
    by_check = staged(by_pair.groupBy("check_description").agg(
        F.sum("n2").alias("n1"), F.sum("f2").alias("f1")))
    row = by_check.agg(F.sum("n1").alias("n0"), F.sum("f1").alias("f0")).first()
    overall = (row["n0"] or 0, row["f0"] or 0)
    return overall, by_check, by_pair


def score(rows: DataFrame, model, strength: float = 20.0) -> DataFrame:
    """Add p_fail: the pair's rate shrunk to the check's rate, shrunk to the overall rate."""
    overall, by_check, by_pair = model
    a = F.lit(strength)
    n0, f0 = overall
    prior0 = F.lit((f0 + 0.5) / (n0 + 1.0))
    s = (rows.join(by_check, "check_description", "left")
         .join(by_pair, ["check_description", "family"], "left"))
    p1 = (F.coalesce(F.col("f1"), F.lit(0)) + a * prior0) / (F.coalesce(F.col("n1"), F.lit(0)) + a)
    p2 = (F.coalesce(F.col("f2"), F.lit(0)) + a * p1) / (F.coalesce(F.col("n2"), F.lit(0)) + a)
    return s.withColumn("p_fail", F.least(F.greatest(p2, F.lit(1e-6)), F.lit(1 - 1e-6))).drop(
        "n1", "f1", "n2", "f2")


def check_failure_risk(checklist_rows: DataFrame, units: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on days before cutoff and score every example of the days on or after it.

    checklist_rows are the ranked checklist rows with family (no day);
    units are the in-scope (report_date, unit_serial_number) pairs.
    """
    ex = examples(checklist_rows)
    model = fit(ex, units, cutoff)
    test_units = units.filter(F.col("report_date") >= F.lit(cutoff)).select(
        "report_date", "unit_serial_number")
    test = ex.join(test_units, "unit_serial_number", "inner")
    return score(test, model).select(
        "report_date", "unit_serial_number", "check_description", "failed", "p_fail")
