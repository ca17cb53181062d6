"""Model frames: the clean weekly history each series is modelled on.

A series' frame is its latest file with exact repeated rows counted once. It can be
modelled only when it holds one row per consecutive Monday and no null or negative
value in the media, KPI, flag and e-mail columns. The earliest ``floor(0.8 * n)`` of
its ``n`` weeks are the training weeks; with a gap-free calendar the week index
``t = (week - first week) / 7`` replaces any ordering window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.columns import FLAG_COLUMNS, INPUT_COLUMNS, MEDIA_COLUMNS, VALUE_COLUMNS
from mixspark.operators.snapshot import latest_snapshot
from mixspark.session import materialize as write_once

STATUS_ORDER = ("no_file", "repeated_week", "not_monday", "missing_week", "null_value", "negative_value", "ok")

#: Input rows for each task that drops repeated ones, about.
TASK_ROWS = 500_000


def frame_rows(model_input: DataFrame) -> DataFrame:
    """Each series' latest-file rows, exact repeated rows once.

    Finding repeated rows holds a task's rows in memory whole, so the number of tasks follows
    the size of the input. Equal rows have the same series and week, which deal them out.
    """
    tasks = max(model_input.sparkSession.sparkContext.defaultParallelism, model_input.count() // TASK_ROWS)
    return latest_snapshot(model_input.select(*INPUT_COLUMNS)).repartition(tasks, "SERIES_ID", "WEEK_START").dropDuplicates()


def _any_null(cols) -> F.Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def _any_negative(cols) -> F.Column:
    out = F.lit(False)
    for c in cols:
        out = out | (F.col(c) < 0)
    return F.coalesce(out, F.lit(False))


def series_status(rows: DataFrame) -> DataFrame:
    """Per series with frame rows: file, week span and the first failed rule (or 'ok').

    Two partial aggregations (per series and week, then per series) keep every group
    small whatever share of rows one series holds.
    """
    per_week = rows.groupBy("SERIES_ID", "SOURCE_FILE", "WEEK_START").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(_any_null(VALUE_COLUMNS).cast("int")).alias("has_null"),
        F.max(_any_negative(VALUE_COLUMNS).cast("int")).alias("has_negative"),
    )
    per_series = per_week.groupBy("SERIES_ID").agg(
        F.first("SOURCE_FILE").alias("source_file"),
        F.count(F.lit(1)).alias("weeks"),
        F.min("WEEK_START").alias("first_week"),
        F.max("WEEK_START").alias("last_week"),
        F.max("n_rows").alias("max_rows"),
        F.max((F.dayofweek("WEEK_START") != 2).cast("int")).alias("has_non_monday"),
        F.max("has_null").alias("has_null"),
        F.max("has_negative").alias("has_negative"),
    )
    expected_weeks = F.datediff("last_week", "first_week") / 7 + 1
    status = (
        F.when(F.col("max_rows") > 1, "repeated_week")
        .when(F.col("has_non_monday") == 1, "not_monday")
        .when(F.col("weeks") < expected_weeks, "missing_week")
        .when(F.col("has_null") == 1, "null_value")
        .when(F.col("has_negative") == 1, "negative_value")
        .otherwise("ok")
    )
    return per_series.select("SERIES_ID", "source_file", "weeks", "first_week", "last_week", status.alias("status"))


def frame_check(model_input: DataFrame) -> DataFrame:
    """One row per series: its latest file, week span and the first reason it cannot be
    modelled ('no_file' when every file name is null)."""
    series = model_input.select("SERIES_ID").distinct()
    j = series.join(series_status(frame_rows(model_input)), "SERIES_ID", "left")
    return j.select(
        F.col("SERIES_ID").alias("series_id"),
        "source_file",
        F.coalesce(F.col("weeks"), F.lit(0)).cast("bigint").alias("weeks"),
        "first_week",
        "last_week",
        F.coalesce(F.col("status"), F.lit("no_file")).alias("status"),
    )


def clean_frame(model_input: DataFrame, train_fraction: float = 0.8, materialize: bool = True) -> DataFrame:
    """Rows of every modellable series with its week index ``t``, ``n`` and the split.

    Columns: the input columns plus ``t`` (0-based week index), ``n_weeks``,
    ``n_train`` and ``is_train``. The frame feeds every model table, so by default it
    is computed once and written as a table in the shared checkpoint folder; downstream
    plans then read it instead of re-deriving latest files from the whole input.
    """
    rows = frame_rows(model_input)
    ok = series_status(rows).where(F.col("status") == "ok").select(
        "SERIES_ID", F.col("weeks").alias("n_weeks"), "first_week"
    )
    frame = rows.join(ok.hint("shuffle_hash"), "SERIES_ID").select(
        *INPUT_COLUMNS,
        (F.datediff("WEEK_START", "first_week") / 7).cast("int").alias("t"),
        F.col("n_weeks"),
        F.floor(F.col("n_weeks") * F.lit(float(train_fraction))).cast("int").alias("n_train"),
    )
    frame = frame.withColumn("is_train", F.col("t") < F.col("n_train"))
    if materialize:
        frame = write_once(frame, "model_frame")
    return frame


__all__ = ["STATUS_ORDER", "frame_rows", "frame_check", "clean_frame", "MEDIA_COLUMNS", "FLAG_COLUMNS"]
