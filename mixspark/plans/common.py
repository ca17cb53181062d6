"""Shared loading for the jobs: tables of a data folder and the model context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixspark.columns import ModelSpec
from mixspark.operators.curves import channel_effects, weekly_effects
from mixspark.operators.model import ModelContext, model_context
from mixspark.operators.prepare import config_weights
from mixspark.sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def context(spark: SparkSession, data_dir: str, config_id: str = "default", spec: ModelSpec = ModelSpec()) -> ModelContext:
    """Model context of every modellable series, spend from the given weight config."""
    model_input, weights = tables(spark, data_dir, "model_input", "channel_weights")
    return model_context(model_input, config_weights(weights, config_id), spec)


def context_and_effects(spark: SparkSession, data_dir: str, config_id: str = "default", spec: ModelSpec = ModelSpec()):
    """Model context, saved draws and per-draw channel effects of every fitted run."""
    ctx = context(spark, data_dir, config_id, spec)
    (draws,) = tables(spark, data_dir, "model_draws")
    return ctx, draws, channel_effects(ctx, draws)


def context_and_weeks(spark: SparkSession, data_dir: str) -> tuple[ModelContext, DataFrame]:
    """Model context and the weekly effects of every fitted run."""
    ctx = context(spark, data_dir)
    return ctx, weekly_effects(ctx, *tables(spark, data_dir, "model_draws"))
