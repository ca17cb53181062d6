"""The best known weekly history of each series, put together from all of its delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.columns import INPUT_SCHEMA, VALUE_COLUMNS
from mixspark.operators.snapshot import latest_files


def merge_history(model_input: DataFrame) -> DataFrame:
    """One row per series and week that any file delivers, each value from the newest file that has a usable one.

    A row counts for the week of its Monday; a Sunday belongs to the next day. Every value
    column is chosen on its own among values that are neither null nor negative: from the
    greatest ``SOURCE_FILE`` (null lowest), then the latest ``LOAD_DT``, then the greatest
    value. ``SOURCE_FILE`` is the greatest of the week's rows and ``PATCHED`` counts the
    columns whose value comes from another file. All choices are maxima of one aggregate, so
    rows are reduced before the shuffle and a series with many files needs no sort.
    """
    monday = F.trunc(F.when(F.dayofweek("WEEK_START") == 1, F.date_add("WEEK_START", 1)).otherwise(F.col("WEEK_START")), "week")
    best = [F.max(F.when(F.col(c) >= 0, F.struct("SOURCE_FILE", "LOAD_DT", F.col(c).alias("value")))).alias(c) for c in VALUE_COLUMNS]
    weeks = model_input.groupBy("SERIES_ID", monday.alias("WEEK_START")).agg(F.max("SOURCE_FILE").alias("SOURCE_FILE"), *best)
    patched = [(F.col(c).isNotNull() & ~F.col(f"{c}.SOURCE_FILE").eqNullSafe(F.col("SOURCE_FILE"))).cast("long") for c in VALUE_COLUMNS]
    values = [F.col(f"{c}.value").cast(INPUT_SCHEMA[c].dataType).alias(c) for c in VALUE_COLUMNS]
    return weeks.select("SERIES_ID", "WEEK_START", *values, "SOURCE_FILE", sum(patched, F.lit(0).cast("long")).alias("PATCHED"))


def find_scale_errors(model_input: DataFrame, columns: list[str], most: float = 30.0) -> DataFrame:
    """Positive values more than ``most`` times above or below what is typical of their series and column.

    ``typical`` is the median of the positive values in all files of the series; repeated rows
    count once. One row per series, file, week, column and distinct value, with ``ratio`` to the
    typical value and whether the file is the one that the next fit reads (``in_latest``).
    """
    rows = model_input.dropDuplicates()
    exact = {c: F.col(c).cast("decimal(38,2)") for c in columns}
    # Rows meet the typical values of their series whole; only values far from them get rows of their own.
    typical = rows.groupBy("SERIES_ID").agg(F.array(*[F.median(F.when(v > 0, v).cast("double")) for v in exact.values()]).alias("typical"))
    cells = F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), v.alias("value"), F.col("typical")[i].alias("typical")) for i, (c, v) in enumerate(exact.items())])
    value = lambda cell: cell["value"].cast("double")
    far = F.filter(cells, lambda cell: (cell["value"] > 0) & ((value(cell) > most * cell["typical"]) | (value(cell) * most < cell["typical"])))
    found = rows.join(typical, "SERIES_ID").select(F.col("SERIES_ID").alias("series_id"), F.col("SOURCE_FILE").alias("source_file"), F.col("WEEK_START").alias("week_start"), F.inline(far)).distinct()
    latest = latest_files(model_input).select(F.col("SERIES_ID").alias("series_id"), F.col("SOURCE_FILE").alias("latest_file"))
    in_latest = F.coalesce(F.col("source_file") == F.col("latest_file"), F.lit(False))
    ratio = F.col("value").cast("double") / F.col("typical")
    return found.join(latest, "series_id", "left").select("series_id", "source_file", "week_start", "column_name", "value", "typical", ratio.alias("ratio"), in_latest.alias("in_latest"))
