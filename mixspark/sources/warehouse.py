"""Tables: typed stage tables, overwrite/append/merge sinks and warehouse (JDBC) scans.

A table is addressed either by a catalog name (``db.table``) or by a folder path; a
path-based table is a Parquet folder, so the same jobs run against a shared file
system or a catalog without change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_path(target: str) -> bool:
    return "/" in target or "\\" in target or target.startswith(".")


def table_exists(spark: SparkSession, target: str, fmt: str = "parquet") -> bool:
    """Whether a path-based or catalog table can be read."""
    if _is_path(target):
        try:
            spark.read.format(fmt).load(target).schema
            return True
        except Exception:
            return False
    return spark.catalog.tableExists(target)


def read_any(spark: SparkSession, target: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a path-based or catalog table."""
    if _is_path(target):
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(target)
    return spark.read.table(target)


def create_stage_table(spark: SparkSession, target: str, schema: T.StructType, fmt: str = "parquet") -> None:
    """Create the typed table if it does not exist (namespace included for catalog names)."""
    if table_exists(spark, target):
        return
    empty = spark.createDataFrame([], schema)
    if _is_path(target):
        empty.write.format(fmt).mode("overwrite").save(target)
    else:
        if "." in target:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {target.rsplit('.', 1)[0]}")
        empty.write.format(fmt).saveAsTable(target)


def conform_schema(df: DataFrame, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Cast present columns, add missing ones as typed nulls, drop extras, fix the order.

    Non-strict casts turn bad values into nulls (``try_cast``); strict casts fail.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name).cast(f.dataType) if strict else F.col(f.name).try_cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def overwrite_table(df: DataFrame, target: str, schema: T.StructType | None = None, fmt: str = "parquet") -> bool:
    """Replace the table's contents with ``df``; skip the write (and return False) when
    ``df`` has no rows. An existing table keeps its declared column types."""
    if df.isEmpty():
        return False
    spark = df.sparkSession
    if schema is not None:
        df = conform_schema(df, schema, strict=True)
    if _is_path(target):
        df.write.format(fmt).mode("overwrite").save(target)
    elif spark.catalog.tableExists(target):
        cols = spark.read.table(target).schema
        conform_schema(df, cols, strict=True).write.insertInto(target, overwrite=True)
    else:
        df.write.format(fmt).saveAsTable(target)
    return True


def append_table(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Append rows; running twice appends twice, as an append-only log expects."""
    if _is_path(target):
        df.write.format(fmt).mode("append").save(target)
    else:
        df.write.format(fmt).mode("append").saveAsTable(target)


def merge_by_key(spark: SparkSession, updates: DataFrame, target: str, key: list[str]) -> DataFrame:
    """Upsert ``updates`` into a versioned path-based table keyed by ``key``.

    New keys are inserted, rows whose values differ replace the old ones and equal rows
    stay. Each merge writes a complete new version folder and only then appends one row
    to the table's commit log, so a run stopped at any point leaves the previous version
    current and can simply be repeated; repeating a finished merge changes nothing.
    """
    current = current_version(spark, target)
    if current is None:
        merged = updates
    else:
        old = spark.read.parquet(current)
        updates = updates.select(*old.columns)
        same = [updates[c].eqNullSafe(old[c]) for c in old.columns]
        cond = same[0]
        for c in same[1:]:
            cond = cond & c
        changed = updates.join(old, cond, "left_anti")
        if changed.isEmpty():
            return old
        kept = old.join(changed.select(*key), key, "left_anti")
        merged = kept.unionByName(changed)
    return publish_version(merged, target)


def publish_version(df: DataFrame, target: str) -> DataFrame:
    """Replace the contents of a versioned path-based table at once; readers see the old or the new rows.

    ``current_version`` names the folder to read.
    """
    spark = df.sparkSession
    version = f"{target.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(version)
    log = spark.createDataFrame([(version,)], "version string").withColumn("committed_at", F.current_timestamp())
    log.write.mode("append").parquet(f"{target.rstrip('/')}/_commits")
    return spark.read.parquet(version)


def current_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest committed version of a versioned table, or None."""
    log_path = f"{target.rstrip('/')}/_commits"
    if not table_exists(spark, log_path):
        return None
    row = spark.read.parquet(log_path).orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()
    return None if row is None else row["version"]


def warehouse_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole external table over JDBC, split into parallel range reads when a
    numeric or date ``partition_column`` is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def warehouse_write(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None) -> None:
    """Write a DataFrame to an external table over JDBC (overwrite or append)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
