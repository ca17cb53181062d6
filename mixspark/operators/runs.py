"""The run store as tables: experiments, runs, logged parameters, metric history, artifacts.

Picking the newest run, the final metric value or the winning key is an aggregate with
``min_by``/``max_by`` over an ordering struct: partial aggregation keeps one candidate
per task, so an experiment holding a large share of the runs is never gathered whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.columns import RECORD_CHANNELS, RECORD_METRICS, RUN_RECORD_SCHEMA
from mixspark.functions.keys import coerce_value, normalize_key, train_minutes, value_as_double

DEFAULT_LOAD_TIME = dt.datetime(2025, 3, 1, 0, 0, 0)


def normalized_keys(params: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every distinct raw key of parameters and metrics beside its normalised form."""
    keys = params.select("key").union(metrics.select("key")).distinct()
    return keys.select(F.col("key").alias("raw_key"), normalize_key(F.col("key")).alias("normalized_key"))


def coerced_values(params: DataFrame) -> DataFrame:
    """Every distinct parameter value coerced to integer, float or text."""
    v = params.select(F.col("value").alias("raw_value")).distinct()
    c = coerce_value(F.col("raw_value"))
    return v.select(
        "raw_value",
        c["kind"].alias("kind"),
        c["long_value"].alias("long_value"),
        c["double_value"].alias("double_value"),
        c["text_value"].alias("text_value"),
    )


def run_train_minutes(runs: DataFrame) -> DataFrame:
    """Each run's elapsed time in whole minutes."""
    return runs.select(
        "run_id", "start_time", "end_time", train_minutes(F.col("start_time"), F.col("end_time")).alias("train_minutes")
    )


def metric_history_latest(metrics: DataFrame) -> DataFrame:
    """Final value of every metric of every run, with the number of distinct logged rows.

    The final row has the greatest step, then the latest time, then the greatest value
    (NaN above every number, as Spark orders doubles).
    """
    d = metrics.select("run_id", "key", "value", "step", "logged_at").dropDuplicates()
    order = F.struct("step", "logged_at", "value")
    last = F.max_by(F.struct("value", "step", "logged_at"), order)
    return d.groupBy("run_id", "key").agg(last.alias("l"), F.count(F.lit(1)).alias("versions")).select(
        "run_id", "key", "l.value", "l.step", "l.logged_at", "versions"
    )


def run_lookup(params: DataFrame, latest_metrics: DataFrame) -> DataFrame:
    """Parameters and final metrics of every run as one long table."""
    p = params.select(
        "run_id",
        F.lit("param").alias("kind"),
        "key",
        F.col("value").alias("value_text"),
        F.lit(None).cast("double").alias("value_double"),
    )
    m = latest_metrics.select(
        "run_id",
        F.lit("metric").alias("kind"),
        "key",
        F.lit(None).cast("string").alias("value_text"),
        F.col("value").alias("value_double"),
    )
    return p.unionByName(m)


def merge_run_values(params: DataFrame, latest_metrics: DataFrame) -> DataFrame:
    """Parameters and final metrics under normalised keys; metrics win, then parameters,
    then the run id and load-time fields; among equals the greatest raw key."""
    p = params.select(
        "run_id",
        normalize_key(F.col("key")).alias("key"),
        F.lit(1).alias("priority"),
        F.lit("param").alias("kind"),
        F.col("key").alias("raw_key"),
        F.col("value").alias("value_text"),
        F.lit(None).cast("double").alias("value_double"),
    )
    m = latest_metrics.select(
        "run_id",
        normalize_key(F.col("key")).alias("key"),
        F.lit(2).alias("priority"),
        F.lit("metric").alias("kind"),
        F.col("key").alias("raw_key"),
        F.lit(None).cast("string").alias("value_text"),
        F.col("value").alias("value_double"),
    )
    run_ids = p.select("run_id").union(m.select("run_id")).distinct()
    fields = run_ids.select(
        "run_id",
        F.inline(
            F.array(
                F.struct(
                    F.lit("RUN_ID").alias("key"),
                    F.lit(0).alias("priority"),
                    F.lit("field").alias("kind"),
                    F.lit("RUN_ID").alias("raw_key"),
                    F.col("run_id").alias("value_text"),
                    F.lit(None).cast("double").alias("value_double"),
                ),
                F.struct(
                    F.lit("LOAD_TIMESTAMP").alias("key"),
                    F.lit(0).alias("priority"),
                    F.lit("field").alias("kind"),
                    F.lit("LOAD_TIMESTAMP").alias("raw_key"),
                    F.lit(None).cast("string").alias("value_text"),
                    F.lit(None).cast("double").alias("value_double"),
                ),
            )
        ),
    )
    cands = p.unionByName(m).unionByName(fields)
    win = F.max_by(F.struct("kind", "raw_key", "value_text", "value_double"), F.struct("priority", "raw_key"))
    return cands.groupBy("run_id", "key").agg(win.alias("w"), F.count(F.lit(1)).alias("candidates")).select(
        "run_id", "key", "w.kind", "w.raw_key", "w.value_text", "w.value_double", "candidates"
    )


def metrics_wide(latest_metrics: DataFrame) -> DataFrame:
    """One row per run with MAPE, wMAPE, R-squared and training time side by side."""
    m = latest_metrics.withColumn("nkey", normalize_key(F.col("key")))
    cols = {"mape": "MAPE", "wmape": "WMAPE", "r_squared": "R_SQUARED", "train_time": "TRAIN_TIME"}
    return m.groupBy("run_id").agg(
        *[F.max_by("value", F.when(F.col("nkey") == k, F.col("key"))).alias(n) for n, k in cols.items()]
    )


def record_values(merged: DataFrame) -> DataFrame:
    """Per run, the double of every record column from the merged values."""
    dbl = F.when(F.col("kind") == "metric", F.col("value_double")).when(
        F.col("kind") == "param", value_as_double(F.col("value_text"))
    )
    wanted = list(RECORD_METRICS + RECORD_CHANNELS)
    m = merged.where(F.col("key").isin(wanted)).select("run_id", "key", dbl.alias("v"))
    return m.groupBy("run_id").agg(*[F.max(F.when(F.col("key") == k, F.col("v"))).alias(k) for k in wanted])


def run_records(run_ids: DataFrame, merged: DataFrame, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The typed 26-column published record for each given run id."""
    vals = record_values(merged)
    j = run_ids.select("run_id").join(vals, "run_id", "left")
    cols = [F.col("run_id").cast("string").alias("RUN_ID")]
    cols += [F.col(k).cast("double").alias(k) for k in RECORD_METRICS + RECORD_CHANNELS]
    cols += [F.lit(load_time).cast("timestamp").alias("LOAD_TIMESTAMP")]
    out = j.select(*cols)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in RUN_RECORD_SCHEMA.fields])


def latest_run_per_experiment(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    """Newest run (greatest start time, then smallest run id) of each active experiment."""
    active = experiments.where(F.col("lifecycle_stage") == "active").select(
        "experiment_id", F.col("name").alias("experiment_name")
    )
    order = F.struct((-F.unix_micros("start_time")).alias("o"), F.col("run_id"))
    best = (
        runs.join(active.select("experiment_id"), "experiment_id", "left_semi")
        .groupBy("experiment_id")
        .agg(F.min_by(F.struct("run_id", "start_time", "status"), order).alias("r"))
    )
    return best.join(active, "experiment_id").select(
        "experiment_id", "experiment_name", "r.run_id", "r.start_time", "r.status"
    )


def latest_run(per_experiment: DataFrame) -> DataFrame:
    """The single newest run across active experiments (ties: experiment id, run id)."""
    return per_experiment.orderBy(
        F.col("start_time").desc(), F.col("experiment_id").asc(), F.col("run_id").asc()
    ).limit(1)


def experiment_run_summary(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    """Every experiment with its run counts by status and newest start."""
    counts = runs.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count(F.when(F.col("status") == s, True)).alias(s.lower()) for s in ("FINISHED", "FAILED", "RUNNING", "KILLED")],
        F.max("start_time").alias("latest_start"),
    )
    j = experiments.select("experiment_id", "name", "lifecycle_stage").join(counts, "experiment_id", "left")
    return j.select(
        "experiment_id",
        "name",
        "lifecycle_stage",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("runs", "finished", "failed", "running", "killed")],
        "latest_start",
    )


def artifact_manifest(artifacts: DataFrame, prefix: str = "images/") -> DataFrame:
    """Files under a run's ``images`` folder, at any depth, as stored."""
    return artifacts.where(~F.col("is_dir") & F.col("path").startswith(prefix)).select("run_id", "path", "size_bytes")
