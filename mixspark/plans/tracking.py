"""Run-tracker jobs: look up runs, merge logged values and publish run records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixspark.operators import runs as R
from mixspark.plans.common import tables
from mixspark.plans.workspace import new_workspace
from mixspark.sources import warehouse
from mixspark.sources.run_store import RunStore


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged key beside its upper-case column-safe form."""
    params, metrics = tables(spark, data_dir, "run_params", "run_metrics")
    return R.normalized_keys(params, metrics)


def coerce_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged parameter value coerced to integer, float or text."""
    (params,) = tables(spark, data_dir, "run_params")
    return R.coerced_values(params)


def train_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's elapsed whole minutes."""
    (runs,) = tables(spark, data_dir, "runs")
    return R.run_train_minutes(runs)


def metric_history_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final value of every metric of every run."""
    (metrics,) = tables(spark, data_dir, "run_metrics")
    return R.metric_history_latest(metrics)


def run_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's parameters and final metrics as one table."""
    params, metrics = tables(spark, data_dir, "run_params", "run_metrics")
    return R.run_lookup(params, R.metric_history_latest(metrics))


def latest_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest run of every active experiment."""
    experiments, runs = tables(spark, data_dir, "experiments", "runs")
    return R.latest_run_per_experiment(experiments, runs)


def _latest_run(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    out = R.latest_run(R.latest_run_per_experiment(experiments, runs))
    if out.isEmpty():
        raise ValueError("no run found in any active experiment")
    return out


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single newest run across active experiments; fails when there is none."""
    experiments, runs = tables(spark, data_dir, "experiments", "runs")
    return _latest_run(experiments, runs)


def merge_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters and final metrics per run under normalised keys."""
    params, metrics = tables(spark, data_dir, "run_params", "run_metrics")
    return R.merge_run_values(params, R.metric_history_latest(metrics))


def metrics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and timing metrics of each run as columns."""
    (metrics,) = tables(spark, data_dir, "run_metrics")
    return R.metrics_wide(R.metric_history_latest(metrics))


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    params, metrics = tables(spark, data_dir, "run_params", "run_metrics")
    return R.merge_run_values(params, R.metric_history_latest(metrics))


def run_record(spark: SparkSession, data_dir: str, load_time: dt.datetime = R.DEFAULT_LOAD_TIME) -> DataFrame:
    """The typed record of the latest run."""
    experiments, runs = tables(spark, data_dir, "experiments", "runs")
    latest = _latest_run(experiments, runs)
    return R.run_records(latest.select("run_id"), _merged(spark, data_dir), load_time)


def run_records_all(spark: SparkSession, data_dir: str, load_time: dt.datetime = R.DEFAULT_LOAD_TIME) -> DataFrame:
    """The typed record of every run, for back-filling the published table."""
    (runs,) = tables(spark, data_dir, "runs")
    return R.run_records(runs.select("run_id"), _merged(spark, data_dir), load_time)


def publish_latest(spark: SparkSession, data_dir: str, target: str, load_time: dt.datetime = R.DEFAULT_LOAD_TIME) -> DataFrame:
    """Append the latest run's record to ``target``; fails, appending nothing, without a run."""
    record = run_record(spark, data_dir, load_time)
    warehouse.append_table(record, target)
    return record


def publish_latest_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish job: append the latest run's typed record to the metrics table."""
    return publish_latest(spark, data_dir, new_workspace(spark, "publish") + "/evaluation_metrics")


def upsert_records(spark: SparkSession, data_dir: str, target: str, load_time: dt.datetime = R.DEFAULT_LOAD_TIME) -> DataFrame:
    """Merge every run's record into ``target`` by RUN_ID, committed atomically."""
    records = run_records_all(spark, data_dir, load_time)
    return warehouse.merge_by_key(spark, records, target, ["RUN_ID"])


def upsert_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the published table at one current record per run."""
    return upsert_records(spark, data_dir, new_workspace(spark, "upsert") + "/evaluation_metrics")


def experiment_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment's runs counted by status, with the newest start."""
    experiments, runs = tables(spark, data_dir, "experiments", "runs")
    return R.experiment_run_summary(experiments, runs)


def artifact_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's image artifacts, recursively."""
    (artifacts,) = tables(spark, data_dir, "run_artifacts")
    return R.artifact_manifest(artifacts)


def log_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every run in a run store under its experiment, and list what the store holds.

    Logged are its parameters (channel weights and model settings), its final accuracy
    metrics and its training time in minutes, which follows any training time logged before.
    """
    experiments, runs, params, metrics = tables(spark, data_dir, "experiments", "runs", "run_params", "run_metrics")
    store = RunStore(spark, new_workspace(spark, "run_store") + "/runs")
    experiments.write.mode("append").parquet(store.path("experiments"))
    runs.write.mode("append").parquet(store.path("runs"))
    store.log_params(params)
    store.log_metrics(R.metric_history_latest(metrics))
    timed = R.run_train_minutes(store.runs()).where(F.col("train_minutes").isNotNull())
    store.log_metrics(timed.select("run_id", F.lit("train_time").alias("key"), F.col("train_minutes").alias("value")))
    return R.run_lookup(store.params(), R.metric_history_latest(store.metrics()))
