"""Raw export files on disk, as the plants leave them: <plant>/<feed>.txt, '|'-separated Latin-1 lines."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eolaudit.schemas import FEED_LINES


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, raw): every line of every file below a folder, bytes as they are.

    file_name is the last folder and name of the file. Only a line feed ends a
    line, even between quotes, so large files are read by several tasks;
    for that reason lines have no number. A missing or empty folder has no lines. The
    bytes EF BB BF at the very start of a file are taken for a byte order mark
    and dropped.
    """
    try:
        lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], FEED_LINES)
        raise
    path = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    return lines.select(F.regexp_extract(path, r"([^/]*/)?[^/]*$", 0).alias("file_name"),
                        F.lit(None).cast("bigint").alias("line_no"), F.col("value").cast("binary").alias("raw"))
