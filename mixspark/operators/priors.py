"""ROI priors learned from fitted series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.columns import CHANNELS
from mixspark.operators.attribution import newest_fitted_runs


def learn_roi_priors(frame: DataFrame, draws: DataFrame, runs: DataFrame, settings: DataFrame) -> DataFrame:
    """Log-normal ROI prior of each channel, over the newest run of every series.

    A run counts for a channel that its series used in a training week of ``frame`` (from
    ``clean_frame``); elsewhere its draws only repeat the old prior. ``roi_mu`` and
    ``roi_sigma`` are mean and standard deviation of the logarithms of all ROI draws, each
    run weighing the same: the variance is the mean variance within runs plus the variance of
    their means. A channel with fewer than two runs gets the prior in ``settings``
    (``roi_mu, roi_sigma``, one row). Draws of 0 or less have no logarithm and are left out.
    """
    used = frame.where("is_train").groupBy(F.col("SERIES_ID").alias("series_id")).agg(
        F.array_compact(F.array(*[F.when(F.max(c.upper()) > 0, F.lit(c)) for c in CHANNELS])).alias("used")
    )
    posterior = draws.where("distribution = 'posterior'")
    fitted = posterior.select("run_id", "series_id").distinct().join(used.select("series_id"), "series_id", "left_semi")
    newest = fitted.join(newest_fitted_runs(fitted, runs), "run_id", "left_semi").join(used, "series_id")
    counted = newest.select("run_id", F.explode("used").alias("channel"))
    roi = posterior.where("parameter = 'roi' and value > 0").select("run_id", F.col("name").alias("channel"), F.ln("value").alias("log_roi"))
    per_run = roi.join(counted, ["run_id", "channel"]).groupBy("run_id", "channel").agg(F.avg("log_roi").alias("mean"), F.var_pop("log_roi").alias("variance"))
    learned = per_run.groupBy("channel").agg(
        F.count("*").alias("series"), F.avg("mean").alias("mu"), F.sqrt(F.avg("variance") + F.var_pop("mean")).alias("sigma")
    )
    channels = settings.select("roi_mu", "roi_sigma", F.explode(F.array(*map(F.lit, CHANNELS))).alias("channel"))
    enough = F.col("series") >= 2
    return channels.join(learned, "channel", "left").select(
        "channel", F.coalesce("series", F.lit(0)).alias("series"),
        F.when(enough, F.col("mu")).otherwise(F.col("roi_mu")).cast("double").alias("roi_mu"),
        F.when(enough, F.col("sigma")).otherwise(F.col("roi_sigma")).cast("double").alias("roi_sigma"),
    )
