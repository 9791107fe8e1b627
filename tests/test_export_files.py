"""From raw export files to sheet cells. Every line here is made up for the tests."""

import datetime as dt
from pathlib import Path

from eolaudit import schemas
from eolaudit.plans.exports import audit_export_files
from eolaudit.sources.exports import read_export_files
from eolaudit.sources.tables import Feeds
from oracle import spark_rows

D = dt.date(2024, 1, 2)


def _signoff(serial, order, station, name, time, day="2024-01-02 "):
    return f"P1|{serial}|7|2024-01-01|{day}|N/A|1|MAIN|2|ZONE|{order}|5|{station}|{name and '001'}|{name}|{time}"


STATUS = [
    _signoff("ZAB12000001", 52, "LOAD", "J\xe9r\xf4me", "2024-01-02 08:00:00") + "\r",
    _signoff("ZAB12000001", 182, "BUILT", '"A|B"', "2024-01-02 09:00:00"),
    _signoff("ZAB12000002", 52, "LOAD", "Ann", "2024-01-02 11:00:00"),  # after the gate
    _signoff("ZAB12000002", 182, "BUILT", "Bob", "2024-01-02 10:00:00"),
    'P1|"cut',  # a line feed ends a line even between quotes
    'short"|x',
    "",
]
OTHER_PLANT = [_signoff("CAB12000003", 52, "LOAD", "", "")]
COMPONENTS = ["P1|ZAB12000001|7|1|C1|Engine|10|E1", "P1|ZAB12000002|7|1|C1|Engine|10|  ", "P1|ZAB12000002|7|1|C2|GPS|3|G2"]


def _write(folder, files):
    for name, lines in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"".join(line.encode("latin-1") + b"\n" for line in lines))


def _lists(spark):
    empty = {t: spark.createDataFrame([], schemas.TABLES[t]) for t in Feeds.__dataclass_fields__}
    return Feeds(**empty).replace(
        tracked_stations=spark.createDataFrame([("LOAD",), ("BUILT",)], schemas.TRACKED_STATIONS),
        pinned_components=spark.createDataFrame([("GPS", 999)], schemas.PINNED_COMPONENTS))


def test_files_give_the_sheets_worked_out_by_hand(spark, out_dir):
    _write(f"{out_dir}/in", {"P 1+/unit_status.txt": STATUS, "P2/unit_status.txt": OTHER_PLANT, "P2/req_comps.txt": COMPONENTS})
    for _ in range(2):  # a rerun leaves the same
        cells = audit_export_files(spark, f"{out_dir}/in", _lists(spark), f"{out_dir}/out")
        assert sorted(tuple(r) for r in cells.collect()) == sorted([
            (D, "Tractor", 52, "LOAD", "000001", 1), (D, "Tractor", 182, "BUILT", "000001", 1),
            (D, "Tractor", 52, "LOAD", "000002", 0), (D, "Tractor", 182, "BUILT", "000002", 1),
            (D, "Cab", 52, "LOAD", "000003", 0),
            (D, "Tractor_Req_Comps", 10, "Engine", "000001", 1), (D, "Tractor_Req_Comps", 10, "Engine", "000002", 0),
            (D, "Tractor_Req_Comps", 999, "GPS", "000001", 1), (D, "Tractor_Req_Comps", 999, "GPS", "000002", 1)])
        late = spark.read.parquet(f"{out_dir}/out/late_signoffs").collect()
        assert [(r["unit_serial_number"], r["employee_name"]) for r in late] == [("ZAB12000002", "Ann")]
        bad = spark.read.parquet(f"{out_dir}/out/feeds/quarantine").collect()
        assert {(r["file_name"], r["raw_text"]) for r in bad} == {("P 1+/unit_status.txt", 'P1|"cut'), ("P 1+/unit_status.txt", 'short"|x')}
        names = {r["employee_name"] for r in spark.read.parquet(f"{out_dir}/out/feeds/unit_status.parquet").collect()}
        assert names == {"Jérôme", "A|B", "Ann", "Bob", None}


def test_without_files_there_are_no_rows(spark, out_dir):
    for folder in (out_dir, f"{out_dir}/missing"):
        assert audit_export_files(spark, folder, _lists(spark), f"{out_dir}-out").count() == 0


def test_large_files_are_split_without_losing_a_line(spark, out_dir):
    lines = [f"{k}\xff" + "y" * (k % 90) + "\r" * (k % 3) for k in range(20_000)]
    _write(out_dir, {"P/unit_status.txt": lines})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        read = read_export_files(spark, out_dir)
        assert read.rdd.getNumPartitions() > 5
        assert sorted(bytes(r["raw"]) for r in read.collect()) == sorted(x.encode("latin-1") for x in lines)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
