"""Reporting jobs over saved draws: one table per chart, per fitted run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixspark.columns import CHANNELS
from mixspark.operators import attribution as A
from mixspark.operators.budget import optimize_budget
from mixspark.operators.curves import channel_effects
from mixspark.operators.forecast import forecast_orders as forecast
from mixspark.operators.frame import clean_frame
from mixspark.operators.model import fitted_runs
from mixspark.operators.prepare import config_weights
from mixspark.operators.priors import learn_roi_priors as learn_priors
from mixspark.plans.common import context, context_and_effects, context_and_weeks, tables


def channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's ROI for every fitted run, with its 90% credible interval."""
    _, _, eff = context_and_effects(spark, data_dir)
    return A.channel_roi(eff)


def media_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure, spend, incremental KPI, ROI, CPIK, effectiveness and marginal ROI per channel."""
    _, _, eff = context_and_effects(spark, data_dir)
    return A.media_summary(eff)


def channel_cpik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per incremental order per channel, with a 90% interval."""
    _, _, eff = context_and_effects(spark, data_dir)
    return A.channel_cpik(eff)


def roi_vs_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROI beside incremental orders per unit of exposure."""
    _, _, eff = context_and_effects(spark, data_dir)
    return A.roi_vs_effectiveness(eff)


def roi_vs_mroi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ROI beside marginal ROI."""
    _, _, eff = context_and_effects(spark, data_dir)
    return A.roi_vs_mroi(eff)


def response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental orders as each channel's spend scales from 0 to 2x."""
    _, _, eff = context_and_effects(spark, data_dir)
    return A.response_curves(eff)


def spend_vs_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of spend beside share of media-driven orders."""
    _, _, eff = context_and_effects(spark, data_dir)
    return A.spend_vs_contribution(eff)


def roi_to_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The media coefficient implied by each posterior ROI draw."""
    _, _, eff = context_and_effects(spark, data_dir)
    return A.roi_to_coefficient(eff)


def incremental_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders attributed to each channel and treatment per draw and training week."""
    ctx, draws, eff = context_and_effects(spark, data_dir)
    return A.incremental_outcome(ctx, draws, eff)


def _quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.contribution_totals(context_and_weeks(spark, data_dir)[1])


def contribution_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline, media and treatment contributions by calendar quarter."""
    return A.contribution_over_time(_quarters(spark, data_dir))


def contribution_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel ranks by contribution within each quarter."""
    return A.contribution_rank(A.contribution_over_time(_quarters(spark, data_dir)), list(CHANNELS))


def contribution_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waterfall of expected orders: baseline, then contributors by size."""
    return A.contribution_waterfall(_quarters(spark, data_dir))


def contribution_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline against all contributors together."""
    return A.contribution_share(_quarters(spark, data_dir))


def adstock_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining effect by lag under prior and posterior."""
    (draws,) = tables(spark, data_dir, "model_draws")
    return A.adstock_decay(draws)


def portfolio_channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's pooled return over every series' newest fitted run."""
    ctx = context(spark, data_dir)
    draws, runs = tables(spark, data_dir, "model_draws", "runs")
    newest = A.newest_fitted_runs(fitted_runs(ctx, draws), runs)
    return A.portfolio_channel_roi(A.channel_roi(channel_effects(ctx, draws.join(newest, "run_id", "left_semi"))))


def approx_channel_roi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-draw ROI quantiles per channel pooled over all fitted runs."""
    _, _, eff = context_and_effects(spark, data_dir)
    return A.approx_channel_roi_quantiles(eff)


def optimize_channel_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """The division of each fitted run's budget that brings the most incremental orders."""
    return optimize_budget(context(spark, data_dir), *tables(spark, data_dir, "model_draws"))


def forecast_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of each fitted run's coming quarter if marketing repeats last year's plan."""
    model_input, weights, draws = tables(spark, data_dir, "model_input", "channel_weights", "model_draws")
    return forecast(clean_frame(model_input), config_weights(weights, "default"), draws)


def learn_roi_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's ROI prior, learned from the newest run of every series."""
    model_input, draws, runs, settings = tables(spark, data_dir, "model_input", "model_draws", "runs", "sampler_settings")
    return learn_priors(clean_frame(model_input), draws, runs, settings.where("config_id = 'default'"))
