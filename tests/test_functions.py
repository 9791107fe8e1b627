"""Column functions on small rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from eolaudit import schemas
from eolaudit.functions import (
    parse_timestamp, percent_half_even, round_half_even, serial_label, str_cast_length,
    str_first_token, str_strip, str_title, family_of, row_digest,
)


def one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_unicode_white_space(spark):
    got = one(spark, [" a ", "\ta ", "\u001ca b\u001f", "   ", None, "a　"], str_strip)
    assert got == ["a", "a", "a b", "", None, "a"]


def test_strip_is_idempotent(spark):
    vals = [" \t x  ", "\n\ny ", "z"]
    once = one(spark, vals, str_strip)
    assert one(spark, once, str_strip) == once


def test_parse_timestamp_formats_and_junk(spark):
    vals = ["2026-03-02", "2026-03-02 23:59:59", "03/02/2026 00:00", "3/2/2026 8:05", " 2026-03-02\t",
            "TBD", "00/00/0000", "2026-13-45", "2026-02-30", "2026-03-02 24:00:00", "", "   ", None, "N/A"]
    got = one(spark, vals, parse_timestamp)
    assert got[:5] == [dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2, 23, 59, 59), dt.datetime(2026, 3, 2),
                       dt.datetime(2026, 3, 2, 8, 5), dt.datetime(2026, 3, 2)]
    assert got[5:] == [None] * 9


def test_parse_is_not_shifted_by_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, ["2026-03-08 02:30:00"], parse_timestamp) == [dt.datetime(2026, 3, 8, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_title_restarts_after_non_letters(spark):
    vals = ["ann-marie", "d'arcy", "ops@example", "ZOË", "a2b", "jo_ann", None]
    assert one(spark, vals, str_title) == ["Ann-Marie", "D'Arcy", "Ops@Example", "Zoë", "A2B", "Jo_Ann", None]


def test_first_token(spark):
    vals = ["ann.lee@example.com", "jo@plant.example.com", "nodot@example", "  pad.x  "]
    assert one(spark, vals, str_first_token) == ["ann", "jo@plant", "nodot@example", "  pad"]


def test_cast_length_reads_null_as_nan(spark):
    df = spark.createDataFrame([(None,), ("   ",), ("EB123  ",), ("\t",), (" ",), ("",)], "v string")
    text, length = str_cast_length("v")
    assert [tuple(r) for r in df.select(text, length).collect()] == [
        ("nan", 3), ("", 0), ("EB123", 5), ("", 0), ("", 0), ("", 0)]


def test_round_half_even_and_percent(spark):
    assert one(spark, [0.5, 1.5, 2.5, 12.5, 57.5, -0.5], round_half_even, "v double") == [0, 2, 2, 12, 58, 0]
    df = spark.createDataFrame([(1, 8), (23, 40), (0, 0), (3, 3)], "a long, b long")
    assert [r[0] for r in df.select(percent_half_even("a", "b")).collect()] == [12, 57, None, 100]


def test_serial_label_and_family(spark):
    df = spark.createDataFrame([("ZT8D400000625",), ("CB7C3",), ("zlower0001",), (" Z0001",), (None,)], "v string")
    rows = df.select(serial_label("v"), family_of("v")).collect()
    assert [tuple(r) for r in rows] == [("00000625", "tractor"), ("", "cab"), ("r0001", "cab"),
                                        ("1", "cab"), (None, None)]


def test_lead_minutes_ignore_session_zone(spark):
    df = spark.createDataFrame([("2026-03-08 01:30:00", "2026-03-08 03:30:00")], "a string, b string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select((F.timestamp_diff("MICROSECOND", parse_timestamp("a"), parse_timestamp("b"))
                         / F.lit(60_000_000.0)).alias("m")).first()["m"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 120.0


def test_only_equal_rows_share_a_digest(spark):
    rows = [("a", None, 1), (None, "a", 1), ("a", "", 1), ("a", "-", 1), ("a1:", "b", 1), ("a", "1:b", 1), ("A", None, 1),
            ("a ", None, 1), ("a", None, None), (None, None, None), ("é", None, 1), ("e\u0301", None, 1)]
    df = spark.createDataFrame(rows + rows[:3], "x string, y string, n int")
    groups = df.groupBy(row_digest(df.columns)).count()
    assert sorted(r["count"] for r in groups.collect()) == [1] * (len(rows) - 3) + [2] * 3


def test_repeated_rows_are_counted_without_shuffling_whole_rows(spark, out_dir):
    from eolaudit.catalog import duplicate_feed_rows

    serials = spark.createDataFrame([("U1",), ("U1",), (None,), (None,), ("U2",)], "unit_serial_number string")
    wide = {f.name: F.lit(None).cast(f.dataType) for f in schemas.UNIT_STATUS if f.name != "unit_serial_number"}
    serials.withColumns(wide).write.parquet(f"{out_dir}/unit_status.parquet")
    found = duplicate_feed_rows(spark, out_dir)
    assert tuple(found.filter("feed = 'unit_status'").head())[1:] == (5, 3, 2, 2)
    assert "hashpartitioning(plant_code" not in found._jdf.queryExecution().toString()
