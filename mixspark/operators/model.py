"""The media-mix model as Spark plans: scalers, carry-over, saturation and per-draw effects.

Within one series, ``t`` is the week, ``x`` a channel's exposure and ``y`` the KPI.

* scaled media ``x' = x / median(positive training x)``, 0 when there is none;
* adstock ``A[t] = sum_l a^l x'[t-l] / sum_l a^l`` for ``l = 0..L`` (weeks before the
  frame count as 0);
* Hill saturation ``H(A) = A^s / (A^s + ec^s)``;
* spend ``S = w * sum_train budget`` with ``w`` the channel's normalised weight;
* coefficient ``beta = roi * S / (sd_y * sum_train H)``, 0 when the divisor is 0, so the
  prior can be stated on ROI;
* incremental KPI ``I(k) = sd_y * beta * sum_train H(k * A)``.

The scalers and lagged exposures are computed once per series, channel and week (a window
over one series' frame, bounded by its calendar). ``curves`` applies posterior draws to them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixspark.columns import BUDGET, CHANNELS, CONTROLS, COVARIATES, KPI, TREATMENTS, ModelSpec
from mixspark.operators.frame import clean_frame


@dataclass(frozen=True)
class ModelContext:
    """Everything the reports need from the input frames, keyed by ``series_id``.

    * ``series``: one row per modellable series: ``n_weeks``, ``n_train``,
      ``first_week``, ``mean_y``, ``sd_y``, ``budget_train``.
    * ``media``: one row per series, week and channel: ``exposure``, ``median``,
      ``scaled``, ``lag0`` .. ``lagL`` (scaled exposure ``l`` weeks earlier), ``weight``,
      ``budget`` (the week's budget), ``week_spend`` (the week's allocated spend) and
      ``spend`` (the channel's total training spend ``S``).
    * ``covariates``: one row per series, week and covariate: ``value``, ``center``,
      ``scale``, ``standardized``, ``min_train`` and ``treatment_term``.
    * ``kpi``: one row per series and week with ``kpi``.
    * ``weeks``: one row per series and week with arrays in the order of the channels
      (``exposure``, ``scaled``, ``spend``), covariates (``linear``, the standardised values)
      and treatments (``treatment``), beside ``mean_y`` and ``sd_y``.
    """

    series: DataFrame
    media: DataFrame
    covariates: DataFrame
    kpi: DataFrame
    weeks: DataFrame
    spec: ModelSpec


def _lags(spec: ModelSpec) -> list[str]:
    return [f"lag{i}" for i in range(spec.max_lag + 1)]


def model_context(model_input: DataFrame, weights: DataFrame | None = None, spec: ModelSpec = ModelSpec()) -> ModelContext:
    """Build scalers and lagged media for every modellable series.

    ``weights`` has columns ``channel`` and ``normalized_weight`` (one config); when
    omitted every channel gets ``1 / number of channels``.
    """
    return frame_context(clean_frame(model_input, spec.train_fraction), weights, spec)


def frame_context(frame: DataFrame, weights: DataFrame | None = None, spec: ModelSpec = ModelSpec()) -> ModelContext:
    """``model_context`` of frames that are already clean; later weeks may have been added to them."""
    wide = frame.select(
        F.col("SERIES_ID").alias("series_id"),
        F.col("WEEK_START").alias("week_start"),
        "t",
        "n_weeks",
        "n_train",
        "is_train",
        *[F.col(c.upper()).cast("double").alias(c) for c in CHANNELS],
        F.col("BRAND_SPEND").alias("budget_dec"),
        F.col("ORDERS").cast("double").alias(KPI),
        *[F.col(c.upper()).cast("double").alias(c) for c in COVARIATES],
    )
    train = F.col("is_train")
    series = wide.groupBy("series_id").agg(
        F.first("n_weeks").alias("n_weeks"),
        F.first("n_train").alias("n_train"),
        F.min("week_start").alias("first_week"),
        F.avg(F.when(train, F.col(KPI))).alias("mean_y"),
        F.stddev_pop(F.when(train, F.col(KPI))).alias("sd_y"),
        F.sum(F.when(train, F.col("budget_dec"))).cast("double").alias("budget_train"),
    )

    # Long form: one row per series, week and channel. The scaler is one exact median
    # per series and channel; the lags are one window over a series-channel history,
    # whose length is bounded by the calendar, not by the data volume.
    keys = ["series_id", "week_start", "t", "is_train"]
    long = wide.select(
        *keys,
        F.col("budget_dec").cast("double").alias("budget"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("exposure")) for c in CHANNELS])),
    )
    medians = (
        long.where(train & (F.col("exposure") > 0))
        .groupBy("series_id", "channel")
        .agg(F.median("exposure").alias("median"))
    )
    if weights is None:
        weights = wide.sparkSession.createDataFrame(
            [(c, 1.0 / len(CHANNELS)) for c in CHANNELS], "channel string, normalized_weight double"
        )
    w = Window.partitionBy("series_id", "channel").orderBy("t")
    scaled = F.coalesce(F.col("exposure") / F.col("median"), F.lit(0.0))
    media = (
        long.join(medians, ["series_id", "channel"], "left")
        # Weights are one config's per-channel values, cut to the model's channels: at
        # most one row per channel, so the broadcast side is bounded by the channel list.
        .join(
            F.broadcast(
                weights.where(F.col("channel").isin(list(CHANNELS))).select(
                    "channel", F.col("normalized_weight").alias("known_weight")
                )
            ),
            "channel",
            "left",
        )
        .withColumn("weight", F.coalesce("known_weight", F.raise_error(F.concat(F.lit("no weight for channel "), F.col("channel"))).cast("double")))
        .join(series.select("series_id", "budget_train"), "series_id")
        .select(
            *keys,
            "channel",
            "exposure",
            "median",
            scaled.alias("scaled"),
            "budget",
            "weight",
            (F.col("budget") * F.col("weight")).alias("week_spend"),
            (F.col("weight") * F.col("budget_train")).alias("spend"),
        )
    )
    media = media.select(
        "*",
        F.col("scaled").alias("lag0"),
        *[F.lag("scaled", i, 0.0).over(w).alias(f"lag{i}") for i in range(1, spec.max_lag + 1)],
    )

    cov_long = wide.select(
        *keys,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("name"),
                        F.lit("control" if c in CONTROLS else "treatment").alias("role"),
                        F.col(c).alias("value"),
                    )
                    for c in COVARIATES
                ]
            )
        ),
    )
    cov_stats = cov_long.where(train).groupBy("series_id", "name").agg(
        F.avg("value").alias("center"), F.stddev_pop("value").alias("scale"), F.min("value").alias("min_train")
    )
    cov = cov_long.join(cov_stats, ["series_id", "name"], "left").select(
        *keys,
        "name",
        "role",
        "value",
        "center",
        "scale",
        "min_train",
        F.when(F.col("scale") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("center")) / F.col("scale")).alias("standardized"),
        F.when(F.col("scale") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("min_train")) / F.col("scale")).alias("treatment_term"),
    )
    kpi = wide.select("series_id", "week_start", "t", "is_train", F.col(KPI).alias("kpi"))
    return ModelContext(series=series, media=media, covariates=cov, kpi=kpi, weeks=_week_arrays(wide, weights), spec=spec)


def _week_arrays(wide: DataFrame, weights: DataFrame) -> DataFrame:
    """The table ``weeks``: every week stays one row, so nothing is unpivoted and gathered again."""
    train = F.col("is_train")

    def of_training(statistic: Callable[[Column], Column], names: tuple[str, ...]) -> Column:
        return F.array(*[statistic(F.when(train, F.col(c))) for c in names])

    scalers = wide.groupBy("series_id").agg(
        F.array(*[F.median(F.when(train & (F.col(c) > 0), F.col(c))) for c in CHANNELS]).alias("median"),
        of_training(F.avg, COVARIATES).alias("center"),
        of_training(F.stddev_pop, COVARIATES).alias("scale"),
        of_training(F.min, COVARIATES).alias("least"),
        F.avg(F.when(train, F.col(KPI))).alias("mean_y"),
        F.stddev_pop(F.when(train, F.col(KPI))).alias("sd_y"),
        F.sum(F.when(train, F.col("budget_dec"))).cast("double").alias("budget_train"),
    )
    # One row, whatever the table of weights holds.
    shares = weights.agg(*[F.max(F.when(F.col("channel") == c, F.col("normalized_weight"))).alias(f"share_{c}") for c in CHANNELS])

    def spend(channel: str) -> Column:
        return F.coalesce(f"share_{channel}", F.raise_error(F.lit(f"no weight for channel {channel}")).cast("double")) * F.col("budget_train")

    def standard(name: str, origin: str) -> Column:
        i = COVARIATES.index(name)
        scale = F.col("scale")[i]
        return F.when(scale == 0, F.lit(0.0)).otherwise((F.col(name) - F.col(origin)[i]) / scale)

    return wide.join(scalers.hint("shuffle_hash"), "series_id").crossJoin(F.broadcast(shares)).select(
        "series_id", "week_start", "t", "is_train", "mean_y", "sd_y",
        F.array(*CHANNELS).alias("exposure"),
        F.array(*[F.coalesce(F.col(c) / F.col("median")[i], F.lit(0.0)) for i, c in enumerate(CHANNELS)]).alias("scaled"),
        F.array(*map(spend, CHANNELS)).alias("spend"),
        F.array(*[standard(c, "center") for c in COVARIATES]).alias("linear"),
        F.array(*[standard(c, "least") for c in TREATMENTS]).alias("treatment"),
    )


# ---------------------------------------------------------------------------- draws


def scalar_params(model_draws: DataFrame, distribution: str = "posterior") -> DataFrame:
    """Per run, chain and draw: ``mu`` and ``sigma``."""
    d = model_draws.where((F.col("distribution") == distribution) & F.col("parameter").isin("mu", "sigma"))
    return d.groupBy("run_id", "series_id", "chain", "draw").agg(
        F.max(F.when(F.col("parameter") == "mu", F.col("value"))).alias("mu"),
        F.max(F.when(F.col("parameter") == "sigma", F.col("value"))).alias("sigma"),
    )


def gamma_params(model_draws: DataFrame, distribution: str = "posterior") -> DataFrame:
    """Per run, chain, draw and covariate: ``gamma``."""
    d = model_draws.where((F.col("distribution") == distribution) & (F.col("parameter") == "gamma"))
    return d.groupBy("run_id", "series_id", "chain", "draw", "name").agg(F.max("value").alias("gamma"))


# ------------------------------------------------------------------------ formulas


def adstock_expr(alpha: F.Column, lags: list[F.Column]) -> F.Column:
    """Normalised geometric carry-over by Horner's rule: plain arithmetic, code-generated."""
    num = lags[-1]
    den = F.lit(1.0)
    for lag in reversed(lags[:-1]):
        num = lag + alpha * num
        den = F.lit(1.0) + alpha * den
    return num / den


def hill_expr(a: F.Column, ec: F.Column, slope: float = 1.0) -> F.Column:
    """Hill saturation ``a^s / (a^s + ec^s)``; 0 at ``a = 0``."""
    if slope == 1.0:
        num, half = a, ec
    else:
        num, half = F.pow(a, F.lit(slope)), F.pow(ec, F.lit(slope))
    return F.when(num + half == 0, F.lit(0.0)).otherwise(num / (num + half))


def effect_multipliers(spec: ModelSpec) -> list[float]:
    ks = {1.0, round(1.0 + spec.mroi_step, 10)} | {float(k) for k in spec.multipliers}
    return sorted(ks)


def inc_name(k: float) -> str:
    return "inc_" + f"{k:.4f}".replace(".", "_")


def week_filter(weeks: str) -> F.Column:
    if weeks == "train":
        return F.col("is_train")
    if weeks == "test":
        return ~F.col("is_train")
    return F.lit(True)


def media_contributions(ctx: ModelContext, effects: DataFrame, weeks: str = "train") -> DataFrame:
    """Per run, chain, draw, week and channel: ``contribution = sd_y * beta * H(A[t])``."""
    spec = ctx.spec
    lags = [F.col(c) for c in _lags(spec)]
    m = ctx.media.where(week_filter(weeks)).select("series_id", "channel", "week_start", "t", "is_train", *_lags(spec))
    e = effects.select("run_id", "series_id", "chain", "draw", "channel", "alpha", "ec", "beta", "sd_y")
    j = e.join(m, ["series_id", "channel"])
    h = hill_expr(adstock_expr(F.col("alpha"), lags), F.col("ec"), spec.slope)
    return j.select(
        "run_id",
        "series_id",
        "chain",
        "draw",
        "week_start",
        "t",
        "is_train",
        F.col("channel").alias("name"),
        F.lit("media").alias("kind"),
        (F.coalesce(F.col("sd_y"), F.lit(0.0)) * F.col("beta") * h).alias("contribution"),
    )


def covariate_terms(ctx: ModelContext, draws: DataFrame, weeks: str = "train", distribution: str = "posterior") -> DataFrame:
    """Per run, chain, draw, week and covariate: the linear term ``gamma * v'`` and, for
    treatments, ``contribution = sd_y * gamma * (v - min_train v) / sd_v``."""
    g = gamma_params(draws, distribution)
    c = ctx.covariates.where(week_filter(weeks)).select(
        "series_id", "week_start", "t", "is_train", "name", "role", "standardized", "treatment_term"
    )
    j = g.join(c, ["series_id", "name"]).join(ctx.series.select("series_id", "sd_y"), "series_id")
    return j.select(
        "run_id",
        "series_id",
        "chain",
        "draw",
        "week_start",
        "t",
        "is_train",
        "name",
        "role",
        (F.col("gamma") * F.col("standardized")).alias("linear"),
        F.when(
            F.col("role") == "treatment",
            F.coalesce(F.col("sd_y"), F.lit(0.0)) * F.col("gamma") * F.col("treatment_term"),
        ).alias("contribution"),
    )


def contributions(ctx: ModelContext, draws: DataFrame, effects: DataFrame, weeks: str = "train") -> DataFrame:
    """Media and treatment contributions per run, chain, draw, week and name, with ``kind``."""
    media = media_contributions(ctx, effects, weeks)
    treat = (
        covariate_terms(ctx, draws, weeks)
        .where(F.col("role") == "treatment")
        .select(
            "run_id",
            "series_id",
            "chain",
            "draw",
            "week_start",
            "t",
            "is_train",
            "name",
            F.lit("treatment").alias("kind"),
            "contribution",
        )
    )
    return media.unionByName(treat)


def fitted_runs(ctx: ModelContext, draws: DataFrame) -> DataFrame:
    """Runs of ``draws`` whose series has a usable frame, with their posterior draw count."""
    post = draws.where(F.col("distribution") == "posterior")
    runs = post.groupBy("run_id", "series_id").agg(
        F.count_distinct("chain", "draw").alias("n_draws")
    )
    return runs.join(ctx.series.select("series_id"), "series_id", "left_semi")


__all__ = [
    "ModelContext",
    "model_context",
    "frame_context",
    "scalar_params",
    "gamma_params",
    "adstock_expr",
    "hill_expr",
    "media_contributions",
    "covariate_terms",
    "contributions",
    "fitted_runs",
    "inc_name",
    "BUDGET",
    "TREATMENTS",
]
