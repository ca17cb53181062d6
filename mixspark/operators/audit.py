"""Checks of the run tracker: what was logged, how chains behaved, and what became of each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark.columns import CHANNELS

SETTINGS = ("roi_mu", "roi_sigma", "sample_prior", "n_chains", "n_adapt", "n_burnin", "n_keep", "seed")
METRICS = ("train_time", "MAPE", "wMAPE", "R_Squared")


def run_log_gaps(runs: DataFrame, params: DataFrame, latest_metrics: DataFrame) -> DataFrame:
    """Which weights, settings and metrics each run lacks; ``complete`` if it finished and lacks none.

    A parameter of white space only and a metric whose final value is NaN count as missing.
    ``latest_metrics`` holds each metric's final value (``metric_history_latest``).
    """
    expected = (*CHANNELS, *SETTINGS, *METRICS)
    logged = params.where(F.col("key").isin(*CHANNELS, *SETTINGS) & F.col("value").rlike(r"\S")).select("run_id", "key")
    logged = logged.union(latest_metrics.where(F.col("key").isin(*METRICS) & F.col("value").isNotNull() & ~F.isnan("value")).select("run_id", "key"))
    keys = logged.groupBy("run_id").agg(F.collect_set("key").alias("keys"))
    found = F.coalesce("keys", F.array().cast("array<string>"))
    count = lambda names: F.size(F.array_intersect(found, F.array(*map(F.lit, names)))).cast("long")
    missing = F.array_sort(F.array_except(F.array(*map(F.lit, expected)), found))
    out = runs.join(keys, "run_id", "left").select("run_id", "status", count(CHANNELS).alias("weights"), count(SETTINGS).alias("settings"), count(METRICS).alias("metrics"), missing.alias("missing"))
    return out.withColumn("complete", (F.col("status") == "FINISHED") & (F.size("missing") == 0))


def chain_convergence(steps: DataFrame) -> DataFrame:
    """Per run and chain of a sampler log: kept iterations, their acceptance rate and divergences, and the last step size.

    Iterations logged twice count once. A proposal without an acceptance probability was rejected.
    """
    once = steps.groupBy("run_id", "chain", "iteration").agg(*[F.max(c).alias(c) for c in ("phase", "step_size", "diverging")], F.max(F.nanvl("accept_prob", F.lit(0.0))).alias("accept_prob"))
    kept = F.col("phase") == "keep"
    return once.groupBy("run_id", "chain").agg(
        F.count(F.when(kept, 1)).alias("kept"),
        F.avg(F.when(kept, F.coalesce("accept_prob", F.lit(0.0)))).alias("acceptance_rate"),
        F.max_by("step_size", "iteration").alias("final_step_size"),
        F.count(F.when(kept & F.col("diverging"), 1)).alias("divergent"),
    )


def refresh_status(frames: DataFrame, run_inputs: DataFrame, runs: DataFrame, metrics: DataFrame, publications: DataFrame) -> DataFrame:
    """Per series: its latest file, whether that can be and was modelled, and the run on it that was published last.

    ``frames`` comes from ``frame_check``. A fitted run has finished and logged a training time.
    """
    timed = metrics.where("key = 'train_time'").select("run_id").distinct()
    fitted = run_inputs.select("run_id", "series_id", "source_file").distinct().join(runs.where("status = 'FINISHED'").select("run_id"), "run_id", "left_semi").join(timed, "run_id", "left_semi")
    published = publications.groupBy("run_id").agg(F.max("published_at").alias("published_at"))
    was_published = F.col("published_at").isNotNull()
    last = F.min_by(F.when(was_published, F.struct("run_id", "published_at")), F.when(was_published, F.struct(-F.unix_micros("published_at"), "run_id")))
    by_file = fitted.join(published, "run_id", "left").groupBy("series_id", "source_file").agg(F.lit(True).alias("modelled"), last.alias("last"))
    return frames.join(by_file, ["series_id", "source_file"], "left").select(
        "series_id", "source_file", F.col("status").alias("frame_status"), F.coalesce("modelled", F.lit(False)).alias("modelled"),
        F.col("last.run_id").alias("published_run"), F.col("last.published_at").alias("published_at"),
    )


def roi_changes(draws: DataFrame, runs: DataFrame) -> DataFrame:
    """Each channel's posterior ROI in a fitted run against the series' fitted run before it.

    ``prob_higher`` is the chance that a draw of this run exceeds one of the previous run,
    equal draws counting half. It comes from the ranks of both runs' draws put in one order
    (the rank-sum statistic), so pairs of draws are never formed.
    """
    posterior = draws.where("distribution = 'posterior'")
    fitted = posterior.select("run_id", "series_id").distinct().join(runs.select("run_id", "start_time"), "run_id")
    order = Window.partitionBy("series_id").orderBy("start_time", "run_id")
    steps = fitted.select("run_id", F.lag("run_id").over(order).alias("previous_run_id")).where("previous_run_id is not null")
    roi = posterior.where("parameter = 'roi'").select(F.col("run_id").alias("of_run"), F.col("name").alias("channel"), "value")
    sides = steps.select("run_id", "previous_run_id", F.inline(F.array(F.struct(F.col("run_id").alias("of_run"), F.lit(True).alias("now")), F.struct(F.col("previous_run_id").alias("of_run"), F.lit(False).alias("now")))))
    both = sides.join(roi, "of_run")
    pair = ["run_id", "previous_run_id", "channel"]
    equal = Window.partitionBy(*pair, "value")
    rank = F.rank().over(Window.partitionBy(*pair).orderBy("value")) + (F.count("*").over(equal) - 1) / 2
    now, before = F.when(F.col("now"), F.col("value")), F.when(~F.col("now"), F.col("value"))
    sums = both.withColumn("rank", rank).groupBy(*pair).agg(
        F.avg(now).alias("roi_mean"), F.avg(before).alias("previous_roi_mean"), F.count(now).alias("n"), F.count(before).alias("m"), F.sum(F.when(F.col("now"), F.col("rank"))).alias("ranks")
    ).where("n > 0 and m > 0")
    higher = (F.col("ranks") - F.col("n") * (F.col("n") + 1) / 2) / (F.col("n") * F.col("m"))
    return sums.select("run_id", "previous_run_id", "channel", "roi_mean", "previous_roi_mean", (F.col("roi_mean") - F.col("previous_roi_mean")).alias("change"), higher.alias("prob_higher"))
