"""Staging jobs: pick each series' latest snapshot, profile and validate deliveries,
and prepare the model's training and test sets."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixspark.columns import INPUT_COLUMNS, INPUT_SCHEMA, MEDIA_COLUMNS, ColumnRoles
from mixspark.operators import frame as FR
from mixspark.operators import history as H
from mixspark.operators import prepare as P
from mixspark.operators import quality as Q
from mixspark.operators import snapshot as S
from mixspark.plans.common import tables
from mixspark.plans.workspace import new_workspace
from mixspark.sources import files, warehouse
from mixspark.sources.archive import ArchivedInput
from mixspark.sources.run_store import RunStore


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' latest-file rows, repeats kept."""
    (model_input,) = tables(spark, data_dir, "model_input")
    return S.latest_snapshot(model_input.select(*INPUT_COLUMNS))


def stage_latest(spark: SparkSession, model_input: DataFrame, stage: str) -> DataFrame:
    """Create the typed stage table if absent and overwrite it with the latest rows.

    Nothing is written when there are no rows, so an empty delivery never wipes the stage.
    """
    warehouse.create_stage_table(spark, stage, INPUT_SCHEMA)
    rows = S.latest_snapshot(model_input.select(*INPUT_COLUMNS))
    warehouse.overwrite_table(rows, stage, INPUT_SCHEMA)
    return warehouse.read_any(spark, stage, INPUT_SCHEMA)


def stage_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every series' latest delivered file into a typed stage table."""
    (model_input,) = tables(spark, data_dir, "model_input")
    return stage_latest(spark, model_input, new_workspace(spark, "stage") + "/stage_input")


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' latest version with its version and row counts."""
    (model_input,) = tables(spark, data_dir, "model_input")
    return S.latest_version(model_input)


def preview_latest_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first few staged rows in a fixed order."""
    return S.preview(staged_rows(spark, data_dir), n)


def copy_latest_version(spark: SparkSession, source: DataFrame, target: str) -> DataFrame:
    """Copy the newest version over the whole table into ``target``; an empty or
    version-less source leaves the target as it was."""
    rows = S.warehouse_latest_rows(source.select(*INPUT_COLUMNS))
    warehouse.overwrite_table(rows, target, INPUT_SCHEMA)
    return rows


def warehouse_latest_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the newest snapshot (greatest file name over the whole table) to a target table."""
    (model_input,) = tables(spark, data_dir, "model_input")
    return copy_latest_version(spark, model_input, new_workspace(spark, "copy") + "/model_input_latest")


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with lower-case column names."""
    return P.lowercase_columns(staged_rows(spark, data_dir))


def cast_model_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with the week as ISO text and the budget as a double."""
    return P.cast_model_types(P.lowercase_columns(staged_rows(spark, data_dir)))


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows projected onto the model's roles."""
    return P.select_model_columns(P.lowercase_columns(staged_rows(spark, data_dir)))


def normalize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each config's weights divided by its number of weights."""
    (weights,) = tables(spark, data_dir, "channel_weights")
    return P.normalize_weights(weights)


def allocate_spend(spark: SparkSession, data_dir: str, config_id: str = "default") -> DataFrame:
    """Weekly budget allocated to every channel by normalised weight (long form)."""
    (weights,) = tables(spark, data_dir, "channel_weights")
    return P.allocate_spend_long(staged_rows(spark, data_dir), weights, config_id)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.chronological_split(staged_rows(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the earliest 80% of each series' staged rows as training rows."""
    return _split(spark, data_dir).select(
        F.col("SERIES_ID").alias("series_id"),
        "position",
        F.col("WEEK_START").alias("week_start"),
        F.col("LOAD_DT").alias("load_dt"),
        "split",
    )


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test set: staged rows outside the training set."""
    return _split(spark, data_dir).where(F.col("split") == "test").select(
        F.col("SERIES_ID").alias("series_id"),
        "position",
        F.col("WEEK_START").alias("week_start"),
        F.col("LOAD_DT").alias("load_dt"),
        F.col("ORDERS").alias("orders"),
    )


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with their position in week order (nulls last)."""
    return _split(spark, data_dir).select(
        F.col("SERIES_ID").alias("series_id"),
        "position",
        F.col("WEEK_START").alias("week_start"),
        F.col("LOAD_DT").alias("load_dt"),
        F.col("ORDERS").alias("orders"),
    )


def report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last training week of each series."""
    return P.report_period(_split(spark, data_dir))


def prepare_sets(
    spark: SparkSession,
    model_input: DataFrame,
    weights: DataFrame,
    workspace: str,
    config_id: str = "default",
    experiment_id: int = 1,
) -> DataFrame:
    """Stage latest rows, log weights and roles under new runs, write train/test CSVs.

    Returns the 46-column model table with ``series_id``, ``position`` and ``split``.
    Stops before writing anything when there are no input rows. All that follows the staging
    reads the staged rows, so superseded deliveries are read only to find the latest ones.
    """
    rows = S.latest_snapshot(model_input.select(*INPUT_COLUMNS))
    w = P.weight_literals(weights, config_id)
    if rows.isEmpty():
        return P.model_table(P.chronological_split(rows), w)
    stage = f"{workspace}/stage_input"
    warehouse.create_stage_table(spark, stage, INPUT_SCHEMA)
    warehouse.overwrite_table(rows, stage, INPUT_SCHEMA)
    rows = warehouse.read_any(spark, stage, INPUT_SCHEMA)
    table = P.model_table(P.chronological_split(rows), w)
    store = RunStore(spark, f"{workspace}/runs")
    store.ensure_experiment(experiment_id, "mmm")
    runs = store.start_runs(rows.select(F.col("SERIES_ID").alias("series_id")).distinct(), experiment_id, "prepare")
    values = [(k, str(v)) for k, v in w.items()] + [("cols.json", json.dumps(ColumnRoles().as_dict()))]
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("value")) for k, v in values])
    store.log_params(runs.select("run_id", F.inline(pairs)))
    files.write_csv(table, f"{workspace}/processed_data", partition_by=["split", "series_id"])
    return table


def prepare_train_test_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 46-column model table per series, split chronologically 80/20."""
    model_input, weights = tables(spark, data_dir, "model_input", "channel_weights")
    return prepare_sets(spark, model_input, weights, new_workspace(spark, "prepare"))


def model_frame_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each series' latest file can be modelled, and if not, why."""
    (model_input,) = tables(spark, data_dir, "model_input")
    return FR.frame_check(model_input)


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every delivered file of every series, written as a report table."""
    (model_input,) = tables(spark, data_dir, "model_input")
    target = new_workspace(spark, "quality") + "/snapshot_quality"
    Q.snapshot_quality_report(model_input).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split input rows into clean rows (to the stage) and quarantined rows with a reason."""
    (model_input,) = tables(spark, data_dir, "model_input")
    ws = new_workspace(spark, "quarantine")
    # One pass writes both tables: status=clean is the stage input, status=quarantined the
    # quarantine; readers of one side prune the other folder away.
    Q.quarantine_bad_rows(model_input).write.mode("overwrite").partitionBy("status").parquet(f"{ws}/split")
    schema = T.StructType(
        [*INPUT_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())]
    )
    return spark.read.schema(schema).parquet(f"{ws}/split").select(*INPUT_COLUMNS, "status", "reason")


def snapshot_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each delivered file revised the series' previous file."""
    (model_input,) = tables(spark, data_dir, "model_input")
    return Q.snapshot_revision_diff(model_input)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate weekly-exposure quantiles per channel over latest files."""
    (model_input,) = tables(spark, data_dir, "model_input")
    return Q.approx_spend_quantiles(model_input)


def latest_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop feed, the newest dated folder and the CSV to load from it."""
    (listing,) = tables(spark, data_dir, "drop_listing")
    return files.latest_drop_folders(listing)


def merge_histories(model_input: DataFrame, workspace: str) -> DataFrame:
    """Write each series' best known history as ``<workspace>/history``, and beside it ``unusable``,
    the series that still can't be modelled with the first reason."""
    spark = model_input.sparkSession
    H.merge_history(model_input).write.mode("overwrite").parquet(f"{workspace}/history")
    merged = spark.read.parquet(f"{workspace}/history")
    FR.series_status(merged).where("status <> 'ok'").select("SERIES_ID", "status").write.mode("overwrite").parquet(f"{workspace}/unusable")
    return merged


def merge_series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' best known weekly history, mended from all its delivered files."""
    return merge_histories(*tables(spark, data_dir, "model_input"), new_workspace(spark, "history"))


def find_scale_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered values in the wrong unit or with extra digits, which other checks let pass."""
    return H.find_scale_errors(*tables(spark, data_dir, "model_input"), [*MEDIA_COLUMNS, "ORDERS", "EMAILS_TOTAL"])


def archive_superseded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move deliveries that no series, run or report rests on from the input table to its archive."""
    model_input, run_inputs, runs = tables(spark, data_dir, "model_input", "run_inputs", "runs")
    table = ArchivedInput(spark, new_workspace(spark, "archived-input"))
    table.store(model_input.withColumn("archived", F.lit(False)))
    return table.archive_superseded(run_inputs, runs)
