"""An input table and its archive that change together.

Each move writes one new version of the table, with the rows that stay and the rows that go in
folders of their own, and then a single line of a commit log makes both count. The input table
is what stayed in the last version; the archive is what went in any of them. A move that is
stopped before its commit has changed nothing, and can be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixspark.columns import INPUT_COLUMNS, INPUT_SCHEMA
from mixspark.operators.revisions import file_uses
from mixspark.session import materialize
from mixspark.sources.warehouse import table_exists


class ArchivedInput:
    """The typed input table with its archive, in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self) -> DataFrame | None:
        log = f"{self.root}/_commits"
        return self.spark.read.parquet(log) if table_exists(self.spark, log) else None

    def _rows(self, archived: bool, versions: DataFrame) -> DataFrame:
        schema = f"{INPUT_SCHEMA.toDDL()}, version string, archived boolean"
        rows = self.spark.read.schema(schema).parquet(self.root).where(F.col("archived") == archived)
        return rows.join(F.broadcast(versions.select("version")), "version", "left_semi").select(*INPUT_COLUMNS)

    def current(self) -> DataFrame:
        """Rows of the input table; it is an error if nothing was stored yet."""
        versions = self._versions()
        if versions is None:
            raise ValueError(f"{self.root} holds no input table yet")
        return self._rows(False, versions.orderBy(F.desc("number")).limit(1))

    def archive(self) -> DataFrame:
        """Rows moved to the archive so far."""
        versions = self._versions()
        return self.spark.createDataFrame([], INPUT_SCHEMA) if versions is None else self._rows(True, versions)

    def store(self, rows: DataFrame) -> None:
        """Replace the input table by ``rows``, of which those marked ``archived`` join the archive."""
        versions = self._versions()
        number = 0 if versions is None else versions.agg(F.max("number")).first()[0] + 1
        version = f"v{number}-{uuid.uuid4().hex}"
        rows.select(*INPUT_COLUMNS, "archived").write.partitionBy("archived").parquet(f"{self.root}/version={version}")
        self.spark.createDataFrame([(number, version)], "number long, version string").coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def archive_superseded(self, run_inputs: DataFrame, runs: DataFrame) -> DataFrame:
        """Move the files that nothing needs to the archive; one row per file says what became of it and why."""
        rows = self.current()
        uses = materialize(file_uses(rows, run_inputs, runs), "file-uses")
        gone = uses.where("archived").select(F.col("series_id").alias("gone_series"), F.col("source_file").alias("gone_file"), "archived")
        if not gone.isEmpty():
            same = F.col("SERIES_ID").eqNullSafe(F.col("gone_series")) & (F.col("SOURCE_FILE") == F.col("gone_file"))
            self.store(rows.join(gone, same, "left").withColumn("archived", F.coalesce("archived", F.lit(False))))
        return uses
