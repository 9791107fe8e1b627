"""Export-line decoding, quarantine, ingest counts and contact files."""
from eolaudit import schemas
from eolaudit.sources.tables import read_table

# Made-up export lines, Latin-1 encoded: a quoted field holding '|', missing
# tokens, padded integers, an accented name, a carriage return, a short row,
# an extra field and an empty line.
LINES = [
    ("P/unit_status.txt", 1,
     'P1|ZAB12000001|7|2026-03-01|2026-03-02 |2026-03-03|1|"MAIN | A"|2|Z|52|5|LOAD|001|J\xe9r\xf4me|2026-03-02 08:00:00\r'),
    ("P/unit_status.txt", 2, "NA|ZAB12000002| 8 |N/A||x|1.5|L|2|Z|52|5|LOAD|NULL|nan|2026-03-02"),
    ("P/unit_status.txt", 3, "P1|ZAB12000003|9"),
    ("P/unit_status.txt", 4, "|".join(["f"] * 17)),
    ("P/unit_status.txt", 5, ""),
    ("P/other.txt", 1, "a|b"),
    ("P/email_addresses.txt", 1, 'P1|UNITEOL|"a""b@example.com"'),
]


def lines_df(spark):
    rows = [(f, n, t.encode("latin-1")) for f, n, t in LINES]
    return spark.createDataFrame(rows, schemas.FEED_LINES)


def test_missing_table_is_typed_empty(spark, out_dir):
    df = read_table(spark, out_dir, "unit_status")
    assert df.schema == schemas.UNIT_STATUS and df.count() == 0
