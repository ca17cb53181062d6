"""Snapshot selection: which delivered file of each series is current.

A snapshot version is the ``SOURCE_FILE`` a row came from. Every file holds a series'
whole history up to its cut-off, so the current history of a series is all rows of its
greatest file name (binary string order, so ``extract_v9.csv`` beats
``extract_v10.csv``). Load time never decides, and rows without a file never match.

All selections aggregate first (one small row per series) and then semi-join back, so
a series that holds a large share of the rows is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.columns import INPUT_COLUMNS
from mixspark.session import materialize

#: Series whose latest files fit into every task, at about 150 bytes each.
BROADCAST_SERIES = 200_000


def latest_files(df: DataFrame, series_col: str = "SERIES_ID", version_col: str = "SOURCE_FILE") -> DataFrame:
    """One row per series that has a non-null version: (series, greatest version).

    The few distinct pairs are found first, by hashing: the greatest text of a group takes a
    sort, which would hold every row of a task.
    """
    # The condition on the count always holds; without it the optimizer drops the first grouping.
    pairs = df.where(F.col(version_col).isNotNull()).groupBy(series_col, version_col).agg(F.count(F.lit(1)).alias("n")).where("n > 0")
    return (
        pairs
        .groupBy(series_col)
        .agg(F.max(version_col).alias(version_col))
    )


def latest_snapshot(df: DataFrame, series_col: str = "SERIES_ID", version_col: str = "SOURCE_FILE") -> DataFrame:
    """All rows of each series' latest file, repeated rows kept as often as they occur.

    The latest files, one small row for each series, are found first. Up to ``BROADCAST_SERIES``
    of them go to every task, so that superseded rows are dropped where they are read; more are
    hashed, so the rows of ``df`` are shuffled but not sorted.
    """
    latest = materialize(latest_files(df, series_col, version_col), "latest-files")
    way = "broadcast" if latest.count() <= BROADCAST_SERIES else "shuffle_hash"
    return df.join(latest.hint(way), [series_col, version_col], "left_semi").select(*df.columns)


def latest_version_global(df: DataFrame, version_col: str = "SOURCE_FILE"):
    """Greatest non-null version over the whole table, or None for an empty table."""
    return df.agg(F.max(version_col)).first()[0]


def warehouse_latest_rows(df: DataFrame, version_col: str = "SOURCE_FILE") -> DataFrame:
    """Rows of the single newest version over the whole table (all series together).

    The version is resolved first and filtered as a literal, so a JDBC source receives
    a plain equality it can push down.
    """
    version = latest_version_global(df, version_col)
    if version is None:
        return df.where(F.lit(False))
    return df.where(F.col(version_col) == F.lit(version))


def latest_version(df: DataFrame) -> DataFrame:
    """Describe each series' versions: its latest file, how many files, rows and load time."""
    per_file = df.groupBy("SERIES_ID", "SOURCE_FILE").agg(
        F.count(F.lit(1)).alias("rows"), F.max("LOAD_DT").alias("max_load")
    )
    return per_file.groupBy("SERIES_ID").agg(
        F.max("SOURCE_FILE").alias("latest_source_file"),
        F.count("SOURCE_FILE").alias("versions"),
        F.coalesce(F.max_by("rows", "SOURCE_FILE"), F.lit(0)).cast("bigint").alias("latest_rows"),
        F.coalesce(F.sum(F.when(F.col("SOURCE_FILE").isNull(), F.col("rows"))), F.lit(0))
        .cast("bigint")
        .alias("null_version_rows"),
        F.max_by("max_load", "SOURCE_FILE").alias("latest_load"),
    ).withColumnRenamed("SERIES_ID", "series_id")


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a fixed order (ascending, nulls first), for eyeballing.

    Planned as a top-k (TakeOrderedAndProject): each task keeps ``n`` rows, so nothing
    large reaches one task.
    """
    if order_by is None:
        order_by = ["SERIES_ID", "WEEK_START", "LOAD_DT"] + [
            c for c in INPUT_COLUMNS if c not in ("SERIES_ID", "WEEK_START", "LOAD_DT")
        ]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
