"""The history of whole exports, kept as what changed from one to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eolaudit.session import path_exists, staged

COPIES, FROM, TO = "copies", "valid_from", "valid_to"


class ExportHistory:
    """Successive exports of one feed, each of which can be restored row for row.

    An export is a multiset of rows over the columns of `schema`; nulls are equal.
    For each export, changes/export=<date> holds the rows whose number of copies
    differs from the export before, with the new number (0 for rows that are gone), and
    exports/export=<date> says that the export is complete and names the one
    before. So an unchanged row is stored once, however many exports hold it.

    `together` names columns whose equal values mark rows that tend to change
    together, such as those of a unit. marks/export=<date> holds a checksum of each
    such group, and a load compares whole rows only in groups whose checksum
    changed. The columns affect the work, never the result.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, together: tuple[str, ...] = ()):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.group = F.hash(*(together or schema.names))

    def _read(self, table: str, columns: str | T.StructType) -> DataFrame:
        schema = T.StructType.fromDDL(columns) if isinstance(columns, str) else columns
        stored = T.StructType([*schema, T.StructField("export", T.DateType())])
        if not path_exists(self.spark, f"{self.root}/{table}"):
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).parquet(f"{self.root}/{table}")

    def exports(self) -> DataFrame:
        """(previous, export): the dates of all complete exports, each with the one before."""
        return self._read("exports", "previous date")

    def _changes(self, before: dt.date | None = None) -> DataFrame:
        """Changes of complete exports; those of a load that was stopped don't count."""
        changes = self._read("changes", T.StructType([*self.schema, T.StructField(COPIES, T.LongType())]))
        if before is not None:
            changes = changes.filter(F.col("export") < F.lit(before))
        return changes.join(F.broadcast(self.exports()), "export")  # a row for each export

    def _dealt(self, rows: DataFrame, *others: str) -> DataFrame:
        """(_group, _row, others): each row as one text, which takes less room on its way than its columns, dealt out by group.

        The text is a JSON array, so rows are equal exactly if their texts are.
        """
        texts = F.array(*(F.col(c).cast("string") for c in self.schema.names))
        return rows.select(self.group.alias("_group"), F.to_json(texts).alias("_row"), *others).repartition("_group")

    def _opened(self, dealt: DataFrame, *others) -> DataFrame:
        """The columns of rows that were made into texts."""
        fields = dealt.withColumn("_fields", F.from_json("_row", "array<string>"))
        return fields.select(*(F.col("_fields")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(self.schema)), *others)

    def _changed_groups(self, export: DataFrame, date: dt.date, previous: dt.date | None) -> DataFrame | None:
        """The groups of rows that differ from the export before; None if that one has no checksums.

        A checksum adds up 64-bit hashes of all rows, so neither their order nor where they are read matters.
        """
        names = self.schema.names
        row = F.xxhash64(*names, *(F.col(c).isNull() for c in names))  # a hash passes over nulls
        marks = export.groupBy(self.group.alias("_group")).agg(F.sum(row.cast("decimal(20,0)")).alias("mark"))
        path = f"{self.root}/marks/export="
        marks.write.mode("overwrite").parquet(f"{path}{date}")
        if previous is None or not path_exists(self.spark, f"{path}{previous}"):
            return None
        now, before = (self.spark.read.schema(marks.schema).parquet(f"{path}{d}") for d in (date, previous))
        both = now.join(before.withColumnRenamed("mark", "old"), "_group", "full")
        return staged(both.filter(~F.col("mark").eqNullSafe(F.col("old"))).select("_group"))

    def load(self, export: DataFrame, date: dt.date) -> None:
        """Add the export of a date after all others, or load the latest again.

        The latest one's changes are worked out anew from the exports before it, so
        the same rows leave the history as it was, and corrected ones take their place.
        """
        latest = self.exports().agg(F.max("export"), F.max(F.when(F.col("export") < F.lit(date), F.col("export")))).head()
        if latest[0] and date < latest[0]:
            raise ValueError(f"the history already holds the export of {latest[0]}, later than {date}")
        held, given = self._changes(before=date), export
        changed = self._changed_groups(export, date, latest[1])
        if changed is not None:
            held, given = (rows.join(changed, self.group == F.col("_group"), "left_semi") for rows in (held, given))
        both = held.unionByName(given, allowMissingColumns=True)
        counts = self._dealt(both, COPIES, "export").groupBy("_group", "_row").agg(
            F.coalesce(F.max_by(COPIES, "export"), F.lit(0)).alias("old"), F.count_if(F.col("export").isNull()).alias(COPIES))
        changes = self._opened(counts.filter(F.col("old") != F.col(COPIES)).sortWithinPartitions("_group"), COPIES)
        changes.write.mode("overwrite").parquet(f"{self.root}/changes/export={date}")
        done = self.spark.createDataFrame([(latest[1],)], "previous date")
        done.write.mode("overwrite").parquet(f"{self.root}/exports/export={date}")

    def rows(self) -> DataFrame:
        """Each distinct row with its copies, and the first and last export of each run that holds so many."""
        latest = F.lit(self.exports().agg(F.max("export")).head()[0]).cast("date")
        own = Window.partitionBy("_group", "_row").orderBy("export")  # at most a row for each export
        changes = self._dealt(self._changes(), COPIES, "export", "previous").withColumn(TO, F.lead("previous").over(own))
        return self._opened(changes.filter(F.col(COPIES) > 0), COPIES, F.col("export").alias(FROM), F.coalesce(TO, latest).alias(TO))

    def restore(self, date: dt.date) -> DataFrame:
        """All rows of the export of a date, repeated rows included."""
        held = self.rows().filter(F.lit(date).between(F.col(FROM), F.col(TO)))
        return held.withColumn("_copy", F.explode(F.sequence(F.lit(1), COPIES))).select(*self.schema.names)
