"""The command line writes what the catalog jobs write."""

from conftest import scale_dir
from eolaudit.__main__ import main


def test_daily_and_range_commands(spark, out_dir, capsys):
    root = scale_dir("sf0.001")
    main(["daily", "--root", root, "--day", "2026-05-27", "--out", f"{out_dir}/daily"])
    assert "Unit_EOL_Report_2026-05-27_15_35" in capsys.readouterr().out
    main(["range", "--root", root, "--start", "2026-05-25", "--end", "2026-05-29", "--out", f"{out_dir}/range"])
    cells = spark.read.parquet(f"{out_dir}/range")
    days = {r[0].isoformat() for r in cells.select("report_date").distinct().collect()}
    assert days and days <= {f"2026-05-{d}" for d in range(25, 30)}
