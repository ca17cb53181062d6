"""Evaluation jobs over saved draws: convergence, fit per week and accuracy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixspark.columns import CHANNELS, ColumnRoles
from mixspark.operators import attribution as A
from mixspark.operators import evaluate as E
from mixspark.operators.curves import channel_effects, weekly_effects
from mixspark.operators.model import ModelContext
from mixspark.plans.common import context, context_and_weeks, tables
from mixspark.plans.workspace import new_workspace
from mixspark.session import materialize as write_once
from mixspark.sources import files
from mixspark.sources.run_store import RunStore


def rhat(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-hat of every scalar posterior parameter of every saved run."""
    (draws,) = tables(spark, data_dir, "model_draws")
    return E.rhat(draws)


def rhat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-hat box-plot figures per run and parameter family."""
    (draws,) = tables(spark, data_dir, "model_draws")
    return E.rhat_summary(E.rhat(draws))


def chain_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved run and chain: share of repeated draws and the chain's worst gap from the others."""
    (draws,) = tables(spark, data_dir, "model_draws")
    return E.chain_diagnostics(draws)


def prior_posterior_roi_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved run and channel: ROI prior and posterior side by side, and the shift between them."""
    (draws,) = tables(spark, data_dir, "model_draws")
    return E.prior_posterior_roi_shift(draws)


def model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against expected orders per training week of every fitted run."""
    return E.model_fit(*context_and_weeks(spark, data_dir))


def predictive_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample R-squared, MAPE and wMAPE of every fitted run."""
    return E.predictive_accuracy(E.model_fit(*context_and_weeks(spark, data_dir)))


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on each fitted run's held-out test weeks."""
    return E.holdout_accuracy(*context_and_weeks(spark, data_dir))


def evaluate_and_log(spark: SparkSession, ctx: ModelContext, draws: DataFrame, weekly: DataFrame, workspace: str, store: RunStore) -> DataFrame:
    """Evaluate every fitted run, write the R-hat summary and model-fit tables, and log
    MAPE, wMAPE and R_Squared as metrics of each run. ``weekly`` comes from ``weekly_effects``."""
    rh = E.rhat(draws)
    E.model_fit(ctx, weekly).write.mode("overwrite").parquet(f"{workspace}/model_fit")
    E.rhat_summary(rh).write.mode("overwrite").parquet(f"{workspace}/rhat_summary")
    fit = spark.read.parquet(f"{workspace}/model_fit")
    E.evaluate(rh, fit).write.mode("overwrite").parquet(f"{workspace}/evaluation")
    out = spark.read.parquet(f"{workspace}/evaluation")
    _log_columns(out, {"MAPE": "mape", "wMAPE": "wmape", "R_Squared": "r_squared"}, store)
    return out


def _log_columns(rows: DataFrame, columns: dict[str, str], store: RunStore) -> None:
    """Log columns of ``rows``, one row for each run, as metrics named by the keys."""
    pairs = F.array(*[F.struct(F.lit(key).alias("key"), F.col(c).cast("double").alias("value")) for key, c in columns.items()])
    store.log_metrics(rows.select("run_id", F.inline(pairs)))


def _store_of_runs(spark: SparkSession, data_dir: str, workspace: str) -> RunStore:
    """A run store that holds the data folder's runs, so that metrics are logged under them."""
    store = RunStore(spark, f"{workspace}/runs")
    store.adopt(*tables(spark, data_dir, "experiments", "runs"))
    return store


def evaluate_runs(spark: SparkSession, data_dir: str, workspace: str) -> DataFrame:
    """Evaluation job over the saved draws of a data folder; the run store is ``<workspace>/runs``."""
    ctx = context(spark, data_dir)
    (draws,) = tables(spark, data_dir, "model_draws")
    return evaluate_and_log(spark, ctx, draws, weekly_effects(ctx, draws), workspace, _store_of_runs(spark, data_dir, workspace))


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convergence and in-sample accuracy of every fitted run in one row."""
    return evaluate_runs(spark, data_dir, new_workspace(spark, "evaluate"))


def results_summary(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Headline figures of each fitted run for its reporting period (default: training weeks)."""
    ctx = context(spark, data_dir)
    (draws,) = tables(spark, data_dir, "model_draws")
    return summary_of(ctx, weekly_effects(ctx, draws), A.channel_roi(channel_effects(ctx, draws)), start, end)


def summary_of(ctx: ModelContext, weekly: DataFrame, roi: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Headline figures per run, from ``weekly_effects`` and the channels' ROI.

    Effects are computed over the whole frame first, then the weeks in range are kept, so
    carry-over into the range counts.
    """
    if start is None and end is None:
        kept = weekly.where("is_train")
    else:
        kept = weekly.where(F.col("week_start").between(F.lit(start or dt.date.min), F.lit(end or dt.date.max)))
    fit = kept.join(ctx.kpi.select("series_id", "week_start", F.col("kpi").alias("actual")), ["series_id", "week_start"])
    acc = E.accuracy(fit).select("run_id", "r_squared", "mape", "wmape")
    span = fit.groupBy("run_id").agg(
        F.min("week_start").alias("start_week"),
        F.max("week_start").alias("end_week"),
        F.sum("media_mean").alias("media_total"),
        F.sum("expected_mean").alias("exp_total"),
    )
    totals = roi.groupBy("run_id").agg(
        F.sum("spend").alias("total_spend"),
        F.sum("incremental_mean").alias("total_incremental"),
        F.min_by("channel", F.struct(F.when(F.col("roi_mean").isNull(), 1).otherwise(0), -F.col("roi_mean"), F.col("channel"))).alias("top_channel"),
    )
    out = span.join(acc, "run_id").join(totals, "run_id", "left")

    def div(a: str, b: str) -> F.Column:
        return F.when(F.col(b) == 0, F.lit(None).cast("double")).otherwise(F.col(a) / F.col(b))

    return out.select(
        "run_id",
        "start_week",
        "end_week",
        "r_squared",
        "mape",
        "wmape",
        "total_spend",
        "total_incremental",
        div("media_total", "exp_total").alias("media_share"),
        div("total_incremental", "total_spend").alias("overall_roi"),
        "top_channel",
    )


def attribution_tables(draws: DataFrame, effects: DataFrame, quarters: DataFrame) -> dict[str, DataFrame]:
    """Every attribution table of the reporting step, for all fitted runs at once.

    ``effects`` and ``quarters`` (``contribution_totals``) feed several tables each, so pass
    them as written tables.
    """
    over_time = A.contribution_over_time(quarters)
    return {
        "media_summary": A.media_summary(effects),
        "contribution_over_time": over_time,
        "contribution_rank": A.contribution_rank(over_time, list(CHANNELS)),
        "contribution_waterfall": A.contribution_waterfall(quarters),
        "contribution_share": A.contribution_share(quarters),
        "spend_vs_contribution": A.spend_vs_contribution(effects),
        "channel_roi": A.channel_roi(effects),
        "channel_cpik": A.channel_cpik(effects),
        "roi_vs_effectiveness": A.roi_vs_effectiveness(effects),
        "roi_vs_mroi": A.roi_vs_mroi(effects),
        "response_curves": A.response_curves(effects),
        "adstock_decay": A.adstock_decay(draws.join(effects.select("run_id").distinct(), "run_id", "left_semi")),
    }


def write_reports(spark: SparkSession, ctx: ModelContext, draws: DataFrame, weekly: DataFrame, workspace: str, store: RunStore) -> DataFrame:
    """Write every attribution table and the headline summary, log the summary under each
    run, and return it. ``weekly`` is a written table of ``weekly_effects``."""
    effects = write_once(channel_effects(ctx, draws), "channel_effects")
    quarters = write_once(A.contribution_totals(weekly), "quarter_totals")
    for name, table in attribution_tables(draws, effects, quarters).items():
        # A run's rows are gathered first, so that its folder gets one file, not one from every task.
        table.hint("rebalance", "run_id").write.options(**files.TASKS_MOVE_FILES).mode("overwrite").partitionBy("run_id").parquet(f"{workspace}/reports/{name}")
    roi = spark.read.parquet(f"{workspace}/reports/channel_roi").withColumn("run_id", F.col("run_id").cast("string"))
    summary_of(ctx, weekly, roi).write.mode("overwrite").parquet(f"{workspace}/reports/results_summary")
    out = spark.read.parquet(f"{workspace}/reports/results_summary")
    figures = ("r_squared", "mape", "wmape", "total_spend", "total_incremental", "media_share", "overall_roi")
    _log_columns(out, {name: name for name in figures}, store)
    return out


def report_runs(spark: SparkSession, data_dir: str, workspace: str) -> DataFrame:
    """Reporting job: save the models of a data folder's runs, reload them and write all reports.

    The models lie in ``<workspace>/models``, the run store in ``<workspace>/runs``.
    """
    draws, params = tables(spark, data_dir, "model_draws", "run_params")
    files.save_models(draws, f"{workspace}/models", ColumnRoles(), params)
    models, _ = files.load_models(spark, f"{workspace}/models")
    ctx = context(spark, data_dir)
    return write_reports(spark, ctx, models, write_once(weekly_effects(ctx, models), "weekly_effects"), workspace, _store_of_runs(spark, data_dir, workspace))


def report_media_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all attribution tables of every fitted run and return the headline summary."""
    return report_runs(spark, data_dir, new_workspace(spark, "report"))
