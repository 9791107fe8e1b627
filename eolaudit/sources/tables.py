"""Typed access to the feed and list tables stored as Parquet under one root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eolaudit import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table `name` from `root`; a missing table is a typed empty frame.

    The stored types are cast to the declared schema, never inferred from
    the data, and nothing is read until an action needs it.
    """
    schema = schema or schemas.TABLES[name]
    path = f"{root.rstrip('/')}/{name}.parquet"
    try:
        df = spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
    return conform(df, schema)


@dataclass
class Feeds:
    """The audit's inputs as lazy DataFrames."""

    unit_status: DataFrame
    req_comps: DataFrame
    checklist: DataFrame
    email_addresses: DataFrame
    tracked_stations: DataFrame
    check_ranks: DataFrame
    pinned_components: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(**{n: read_table(spark, root, n) for n in cls.__dataclass_fields__})

    def replace(self, **frames: DataFrame) -> "Feeds":
        d = {n: getattr(self, n) for n in self.__dataclass_fields__}
        d.update(frames)
        return Feeds(**d)
