"""Attribution reports: each chart of the reporting step as the table it plots.

Every ratio is computed per posterior draw and then summarised over draws: the mean,
and the exact 5th and 95th percentiles with linear interpolation. Null
ratios (zero divisors) are left out of the summaries. Means of sums over weeks are sums of
weekly means, so contribution reports start from one row for each run and week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark.columns import CHANNELS, ModelSpec
from mixspark.functions.quantiles import quantile, sorted_values
from mixspark.operators.curves import PARTS
from mixspark.operators.model import ModelContext, contributions, inc_name


def _safe_div(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num / den)


def _pct(col: str, q: float) -> F.Column:
    return quantile(sorted_values(col), q)


def draw_ratios(effects: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Per run, chain, draw and channel: ``I(1)`` and the ratios built on it."""
    i1 = F.col(inc_name(1.0))
    step = round(1.0 + spec.mroi_step, 10)
    return effects.select(
        "run_id",
        "series_id",
        "chain",
        "draw",
        "channel",
        "spend",
        "exposure",
        i1.alias("inc"),
        _safe_div(i1, F.col("spend")).alias("roi_d"),
        _safe_div(F.col("spend"), i1).alias("cpik_d"),
        _safe_div(i1, F.col("exposure")).alias("eff_d"),
        _safe_div(F.col(inc_name(step)) - i1, F.lit(spec.mroi_step) * F.col("spend")).alias("mroi_d"),
    )


def channel_roi(effects: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """ROI of each channel of each run with its credible interval."""
    r = draw_ratios(effects, spec)
    return r.groupBy("run_id", "channel").agg(
        F.first("spend").alias("spend"),
        F.avg("inc").alias("incremental_mean"),
        F.avg("roi_d").alias("roi_mean"),
        _pct("roi_d", spec.lower_q).alias("roi_p05"),
        _pct("roi_d", spec.upper_q).alias("roi_p95"),
    )


def media_summary(effects: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Every channel of every run: exposure, spend, incremental KPI and all ratios."""
    r = draw_ratios(effects, spec)
    return r.groupBy("run_id", "channel").agg(
        F.first("exposure").alias("exposure"),
        F.first("spend").alias("spend"),
        F.avg("inc").alias("incremental_mean"),
        F.avg("roi_d").alias("roi_mean"),
        _pct("roi_d", spec.lower_q).alias("roi_p05"),
        _pct("roi_d", spec.upper_q).alias("roi_p95"),
        _pct("cpik_d", 0.5).alias("cpik_median"),
        F.avg("eff_d").alias("effectiveness_mean"),
        F.avg("mroi_d").alias("mroi_mean"),
    )


def channel_cpik(effects: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Cost per incremental KPI with its interval; the median, as the reciprocal is heavy-tailed."""
    r = draw_ratios(effects, spec)
    return r.groupBy("run_id", "channel").agg(
        F.first("spend").alias("spend"),
        _pct("cpik_d", 0.5).alias("cpik_median"),
        _pct("cpik_d", spec.lower_q).alias("cpik_p05"),
        _pct("cpik_d", spec.upper_q).alias("cpik_p95"),
    )


def roi_vs_effectiveness(effects: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """ROI beside incremental KPI per unit of exposure."""
    r = draw_ratios(effects, spec)
    return r.groupBy("run_id", "channel").agg(
        F.first("exposure").alias("exposure"),
        F.avg("roi_d").alias("roi_mean"),
        F.avg("eff_d").alias("effectiveness_mean"),
    )


def roi_vs_mroi(effects: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Average ROI beside marginal ROI (return on one more step of spend)."""
    r = draw_ratios(effects, spec)
    return r.groupBy("run_id", "channel").agg(F.avg("roi_d").alias("roi_mean"), F.avg("mroi_d").alias("mroi_mean"))


def response_curves(effects: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Incremental KPI as each channel's spend is scaled by the spec's multipliers.

    All multipliers are summed in one aggregate and unpivoted afterwards.
    """
    agg = effects.groupBy("run_id", "channel").agg(
        F.first("spend").alias("spend"),
        *[F.avg(inc_name(float(k))).alias(f"m{i}") for i, k in enumerate(spec.multipliers)],
    )
    points = F.array(
        *[
            F.struct(F.lit(float(k)).alias("multiplier"), F.col(f"m{i}").alias("incremental_mean"))
            for i, k in enumerate(spec.multipliers)
        ]
    )
    return agg.select("run_id", "channel", "spend", F.inline(points)).select(
        "run_id",
        "channel",
        "multiplier",
        (F.col("multiplier") * F.col("spend")).alias("spend"),
        "incremental_mean",
    )


def spend_vs_contribution(effects: DataFrame) -> DataFrame:
    """Each channel's share of spend beside its share of media-driven KPI."""
    per = effects.groupBy("run_id", "channel").agg(
        F.first("spend").alias("spend"), F.avg(inc_name(1.0)).alias("inc_mean")
    )
    w = Window.partitionBy("run_id")
    return per.select(
        "run_id",
        "channel",
        _safe_div(F.col("spend"), F.sum("spend").over(w)).alias("spend_share"),
        _safe_div(F.col("inc_mean"), F.sum("inc_mean").over(w)).alias("contribution_share"),
    )


def roi_to_coefficient(effects: DataFrame) -> DataFrame:
    """The media coefficient each ROI draw implies."""
    return effects.select("run_id", "chain", "draw", "channel", "beta")


def incremental_outcome(ctx: ModelContext, draws: DataFrame, effects: DataFrame) -> DataFrame:
    """KPI attributed to each channel and treatment per draw and training week."""
    c = contributions(ctx, draws, effects, "train")
    return c.select("run_id", "chain", "draw", "week_start", "name", "kind", "contribution")


def contribution_totals(weekly: DataFrame) -> DataFrame:
    """Per run and quarter of its training weeks: each name's mean contribution, ``baseline`` and ``expected``.

    ``weekly`` comes from ``weekly_effects``.
    """
    sums = weekly.where("is_train").groupBy("run_id", F.trunc("week_start", "quarter").alias("quarter")).agg(
        F.sum("baseline_mean").alias("baseline"), F.sum("expected_mean").alias("expected"), *[F.sum(F.col("parts")[i]).alias(name) for i, name in enumerate(PARTS)]
    )
    names = ("baseline", "expected", *PARTS)
    return sums.select("run_id", "quarter", F.inline(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("mean")) for n in names])))


def contribution_over_time(quarters: DataFrame) -> DataFrame:
    """Baseline, media and treatment contributions by calendar quarter."""
    return quarters.where(F.col("name") != "expected").select("run_id", "quarter", "name", F.col("mean").alias("contribution_mean"))


def run_totals(quarter_totals: DataFrame) -> DataFrame:
    """Per-run totals from per-quarter totals (sums over disjoint quarters)."""
    return quarter_totals.groupBy("run_id", "name").agg(F.sum("mean").alias("mean"))


def contribution_rank(over_time: DataFrame, channels: list[str]) -> DataFrame:
    """Rank channels within each quarter by contribution (rounded to 6 places), then name."""
    c = over_time.where(F.col("name").isin(list(channels)))
    w = Window.partitionBy("run_id", "quarter").orderBy(
        F.round("contribution_mean", 6).desc(), F.col("name").asc()
    )
    return c.select(
        "run_id",
        "quarter",
        F.col("name").alias("channel"),
        "contribution_mean",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def contribution_waterfall(quarters: DataFrame) -> DataFrame:
    """Baseline first, then contributors by share descending, with running start and end."""
    t = run_totals(quarters)
    exp = t.where(F.col("name") == "expected").select("run_id", F.col("mean").alias("exp_mean"))
    parts = t.where(F.col("name") != "expected").join(exp, "run_id")
    parts = parts.withColumn("share", _safe_div(F.col("mean"), F.col("exp_mean")))
    is_base = (F.col("name") == "baseline").cast("int")
    w = Window.partitionBy("run_id").orderBy(is_base.desc(), F.col("share").desc_nulls_last(), F.col("name").asc())
    ranked = parts.withColumn("step", (F.row_number().over(w) - 1).cast("int"))
    run_w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("end", F.sum("share").over(run_w))
    return ranked.select(
        "run_id", "step", "name", "share", (F.col("end") - F.col("share")).alias("start"), "end"
    )


def contribution_share(quarters: DataFrame) -> DataFrame:
    """Baseline against all contributors together."""
    t = run_totals(quarters)
    per_run = t.groupBy("run_id").agg(
        F.sum(F.when(F.col("name") == "expected", F.col("mean"))).alias("exp_mean"),
        F.sum(F.when(F.col("name") == "baseline", F.col("mean"))).alias("base_mean"),
        F.sum(F.when(~F.col("name").isin("expected", "baseline"), F.col("mean"))).alias("contrib_mean"),
    )
    parts = F.array(
        F.struct(F.lit("baseline").alias("part"), _safe_div(F.col("base_mean"), F.col("exp_mean")).alias("share")),
        F.struct(F.lit("contributors").alias("part"), _safe_div(F.col("contrib_mean"), F.col("exp_mean")).alias("share")),
    )
    return per_run.select("run_id", F.inline(parts))


def adstock_decay(draws: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Remaining effect ``alpha^l`` by lag under the prior and the posterior.

    Powers keep the order of the decay rates, so one sort serves the quantiles of all lags.
    """
    keys = ["run_id", "distribution", F.col("name").alias("channel")]
    alpha = draws.where(F.col("parameter") == "alpha").select(*keys, "chain", "draw", "value").dropDuplicates(["run_id", "distribution", "chain", "draw", "channel"])
    lags = range(spec.max_lag + 1)
    means = [F.avg(F.pow("value", F.lit(float(lag)))).alias(f"mean_{lag}") for lag in lags]
    rates = alpha.groupBy("run_id", "distribution", "channel").agg(sorted_values("value").alias("rates"), *means)

    def left(q: float, lag: int) -> F.Column:
        place = (F.size("rates") - 1) * F.lit(q)
        low, high = (F.pow(F.get("rates", side(place).cast("int")), F.lit(float(lag))) for side in (F.floor, F.ceil))
        return low + (high - low) * (place - F.floor(place))

    rows = [F.struct(F.lit(lag).alias("lag"), F.col(f"mean_{lag}").alias("mean"), left(spec.lower_q, lag).alias("p05"), left(spec.upper_q, lag).alias("p95")) for lag in lags]
    return rates.select("run_id", "distribution", "channel", F.inline(F.array(*rows)))


def newest_fitted_runs(fitted: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id`` of each series' newest run in ``fitted (run_id, series_id)``, the smallest id of equals."""
    started = fitted.join(runs.select("run_id", "start_time"), "run_id")
    newest = F.min_by("run_id", F.struct(-F.unix_micros("start_time"), "run_id"))
    return started.groupBy("series_id").agg(newest.alias("run_id")).select("run_id")


def portfolio_channel_roi(roi: DataFrame) -> DataFrame:
    """Pool each channel over the runs in ``roi``."""
    pooled = roi.groupBy("channel").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("spend").alias("total_spend"),
        F.sum("incremental_mean").alias("total_incremental"),
    )
    return pooled.withColumn("pooled_roi", _safe_div(F.col("total_incremental"), F.col("total_spend")))


def approx_channel_roi_quantiles(effects: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of per-draw ROI pooled over runs.

    ``percentile_approx`` keeps a bounded sketch per channel and merges sketches across
    tasks, so any number of runs and draws fits in memory. A channel without values has
    ``n`` 0 and no quantiles.
    """
    pooled = draw_ratios(effects).where(F.col("roi_d").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("roi_d", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    channels = effects.sparkSession.createDataFrame([(c,) for c in CHANNELS], "channel string")
    return channels.join(pooled, "channel", "left").select(
        "channel", F.coalesce("n", F.lit(0)).alias("n"), F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )
