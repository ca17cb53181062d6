"""Model inputs in long form and the media transforms, one row per series, week and name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.columns import CONTROLS, KPI, TREATMENTS
from mixspark.operators.model import ModelContext, adstock_expr, hill_expr


def _split() -> F.Column:
    return F.when(F.col("is_train"), "train").otherwise("test")


def kpi_series(ctx: ModelContext) -> DataFrame:
    """Weekly KPI on the model's time axis, with the week's split."""
    return ctx.kpi.select("series_id", "week_start", "kpi", _split().alias("split"))


def media_series(ctx: ModelContext) -> DataFrame:
    """Each channel's weekly exposure beside its allocated weekly spend."""
    return ctx.media.select("series_id", "week_start", "channel", "exposure", F.col("week_spend").alias("spend"))


def treatment_series(ctx: ModelContext) -> DataFrame:
    """Non-media treatments per week; fractional values kept (cast before unpivoting)."""
    return ctx.covariates.where(F.col("name").isin(*TREATMENTS)).select("series_id", "week_start", "name", "value")


def control_series(ctx: ModelContext) -> DataFrame:
    """Control variables per week."""
    return ctx.covariates.where(F.col("name").isin(*CONTROLS)).select("series_id", "week_start", "name", "value")


def scale_media(ctx: ModelContext) -> DataFrame:
    """Exposure divided by the channel's median positive training exposure."""
    return ctx.media.select("series_id", "week_start", "channel", "exposure", "median", "scaled")


def standardize_covariates(ctx: ModelContext) -> DataFrame:
    """KPI, controls and treatments centred and scaled with training-week statistics.

    A series whose KPI does not vary in training cannot be standardised and is left out.
    """
    kpi = ctx.kpi.join(ctx.series.select("series_id", "mean_y", "sd_y"), "series_id").select(
        "series_id",
        "week_start",
        F.lit(KPI).alias("name"),
        F.col("kpi").alias("value"),
        F.col("mean_y").alias("center"),
        F.col("sd_y").alias("scale"),
    )
    cov = ctx.covariates.select("series_id", "week_start", "name", "value", "center", "scale")
    rows = kpi.unionByName(cov)
    usable = ctx.series.where(F.col("sd_y") != 0).select("series_id")
    std = F.when(F.col("scale") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("center")) / F.col("scale"))
    return rows.join(usable, "series_id", "left_semi").select(
        "series_id", "week_start", "name", "value", "center", "scale", std.alias("standardized")
    )


def adstock(ctx: ModelContext, alpha: float = 0.5) -> DataFrame:
    """Geometric carry-over of scaled exposure with a fixed decay rate."""
    lags = [F.col(f"lag{i}") for i in range(ctx.spec.max_lag + 1)]
    return ctx.media.select(
        "series_id", "week_start", "channel", "scaled", adstock_expr(F.lit(float(alpha)), lags).alias("adstock")
    )


def hill_saturation(ctx: ModelContext, alpha: float = 0.5, ec: float = 1.0, slope: float = 1.0) -> DataFrame:
    """Hill saturation applied after carry-over, with fixed parameters."""
    a = adstock(ctx, alpha)
    return a.select(
        "series_id",
        "week_start",
        "channel",
        "adstock",
        hill_expr(F.col("adstock"), F.lit(float(ec)), slope).alias("saturation"),
    )
