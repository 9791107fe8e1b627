"""Approximate summaries against exact counts, and the risk model against a constant."""

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from eolaudit import catalog as K
from eolaudit.functions import parse_timestamp
from eolaudit.functions.time import eol_day


@pytest.fixture(scope="module")
def root():
    return scale_dir("sf0.01")


def test_units_per_day_within_tolerance(spark, root):
    us = K.read_table(spark, root, "unit_status").select(
        "unit_serial_number", eol_day("unit_end_of_line_date").alias("eol_date")).filter(
        "unit_serial_number is not null and eol_date is not null")
    exact = us.groupBy("eol_date").agg(F.countDistinct("unit_serial_number").alias("x"))
    j = K.approx_units_per_day(spark, root).join(exact, "eol_date", "full")
    err = F.abs(F.col("units") - F.col("x")) / F.col("x")
    r = j.agg(F.count_if(F.col("units").isNull() | F.col("x").isNull()).alias("missing"),
              F.max(err).alias("worst"), F.avg((err > 0.05).cast("double")).alias("share_over"),
              F.count_if((F.col("x") <= 50) & (F.col("units") != F.col("x"))).alias("small")).first()
    assert r["missing"] == 0 and r["worst"] <= 0.10 and r["share_over"] <= 0.05 and r["small"] == 0


def test_distinct_signers_within_tolerance(spark, root):
    us = K.read_table(spark, root, "unit_status").select(
        "plant_code", "employee_clock_number", parse_timestamp("validation_date").alias("t")).filter(
        "employee_clock_number is not null and t is not null")
    exact = us.groupBy("plant_code", F.trunc(F.to_date("t"), "month").alias("month")).agg(
        F.countDistinct("employee_clock_number").alias("x"))
    j = K.approx_distinct_signers(spark, root).join(exact, ["plant_code", "month"], "full")
    r = j.agg(F.count_if(F.col("signers").isNull() | F.col("x").isNull()).alias("missing"),
              F.max(F.abs(F.col("signers") - F.col("x")) / F.col("x")).alias("worst")).first()
    assert r["missing"] == 0 and r["worst"] <= 0.05


def test_lead_time_quantiles_within_rank_tolerance(spark, root):
    lt = K.signoff_lead_times(spark, root).withColumn(
        "family", F.when(F.col("unit_serial_number").startswith("Z"), "tractor").otherwise("cab"))
    groups = {}
    for r in lt.select(F.trunc("report_date", "month").alias("m"), "family", "lead_minutes").collect():
        groups.setdefault((r["m"], r["family"]), []).append(r["lead_minutes"])
    for r in K.approx_lead_time_quantiles(spark, root).collect():
        vals = sorted(groups[(r["month"], r["family"])])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = next(i for i, v in enumerate(vals) if v >= got) + 1
            target = max(1, -(-int(q * n * 1e9) // int(1e9)))
            if n < 100:
                assert got == vals[target - 1]
            else:
                assert abs(lo - target) <= max(1, 0.01 * n)


def test_risk_beats_constant(spark, root):
    r = K.check_failure_risk(spark, root)
    a = K._all_days(spark, root)
    ex = a.checklist_flags.filter(F.col("ranked") & F.col("status").isin(0, 1))
    base = ex.filter(F.col("report_date") < K.RISK_CUTOFF).agg(F.avg((F.col("status") == 0).cast("double"))).first()[0]

    def loss(p):
        return -F.when(F.col("failed"), F.log(p)).otherwise(F.log(1 - p))

    m = r.agg(F.avg(loss(F.col("p_fail"))).alias("model"), F.avg(loss(F.lit(base))).alias("base")).first()
    assert m["model"] <= m["base"] + 0.01
    again = K.check_failure_risk(spark, root)
    key = ["report_date", "unit_serial_number", "check_description", "failed"]
    assert r.groupBy(*key).agg(F.sum("p_fail")).exceptAll(again.groupBy(*key).agg(F.sum("p_fail"))).count() == 0
