"""Session helpers: shared folders and staged tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.eolaudit.outputDir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    Taken from spark.checkpoint.dir. Only a local session without one gets a
    fresh folder of its own, since a machine-local folder is invisible to the
    executors of a real cluster.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    d = tempfile.mkdtemp(prefix="eolaudit-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def output_root(spark: SparkSession) -> str:
    """Root folder for written reports: spark.eolaudit.outputDir, else under the shared folder."""
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    if d:
        return d.rstrip("/")
    return f"{shared_dir(spark)}/eolaudit-output"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the output root for one run of a job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder stands at the path."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return False
        raise
    return True


def staged(df: DataFrame) -> DataFrame:
    """Write a frame to the shared folder as Parquet and read it back.

    This cuts the lineage, so executors lost later cost no recomputation, and
    it gives the planner the table's real size, so that small tables are
    broadcast and large ones are not. Readers still prune columns and push
    filters down. The declared schema is used for reading, so an empty frame
    comes back empty and typed.
    """
    path = f"{shared_dir(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
