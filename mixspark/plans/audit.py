"""Audits of the run tracker and the weekly refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixspark.operators import audit as A
from mixspark.operators.frame import frame_check
from mixspark.operators.runs import metric_history_latest
from mixspark.operators.revisions import revised_runs
from mixspark.plans.common import tables


def run_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: which weights, settings, training time and accuracy figures were never logged."""
    runs, params, metrics = tables(spark, data_dir, "runs", "run_params", "run_metrics")
    return A.run_log_gaps(runs, params, metric_history_latest(metrics))


def fit_convergence_by_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and chain: acceptance rate, final step size and divergent transitions of the sampler."""
    return A.chain_convergence(*tables(spark, data_dir, "sampler_steps"))


def series_refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: its latest file, whether that can be and was modelled, and the run that published it."""
    model_input, *logs = tables(spark, data_dir, "model_input", "run_inputs", "runs", "run_metrics", "publications")
    return A.refresh_status(frame_check(model_input), *logs)


def roi_change_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each channel's ROI moved from a series' previous fitted run to the next, and how sure that is."""
    return A.roi_changes(*tables(spark, data_dir, "model_draws", "runs"))


def runs_on_revised_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: how far its training weeks have been revised since, to decide which models to fit again."""
    return revised_runs(*tables(spark, data_dir, "model_input", "run_inputs"))
