"""Orders to expect if last year's marketing plan is repeated."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.columns import ModelSpec
from mixspark.operators.curves import expected_draws
from mixspark.operators.model import frame_context

YEAR = 52

_erf = np.vectorize(math.erf, otypes=[float])


def mixture_quantile(means: np.ndarray, deviations: np.ndarray, q: float) -> float:
    """The value below which a share ``q`` lies of an equal mixture of normal distributions.

    Newton steps on the mixture's distribution function, kept inside a bracket that closes in.
    """
    reach = 10 * deviations
    low, high = float((means - reach).min()), float((means + reach).max())
    noisy = deviations > 0
    scale = np.where(noisy, deviations, 1.0)
    at = (low + high) / 2
    for _ in range(200):
        z = (at - means) / scale
        below = np.where(noisy, (1 + _erf(z / math.sqrt(2))) / 2, means <= at).mean() - q
        slope = np.where(noisy, np.exp(-z * z / 2) / (scale * math.sqrt(2 * math.pi)), 0.0).mean()
        low, high = (low, at) if below > 0 else (at, high)
        following = at - below / slope if slope > 0 else low
        if not low < following < high:
            following = (low + high) / 2
        if abs(following - at) <= 1e-13 * max(1.0, abs(at)):
            break
        at = following
    return at


def with_coming_weeks(frame: DataFrame, horizon: int) -> DataFrame:
    """Add the ``horizon`` weeks after each frame's last one, with the values of a year earlier.

    Frames of less than a year are left out.
    """
    frame = frame.where(F.col("n_weeks") >= YEAR)
    last_year = frame.where(F.col("t").between(F.col("n_weeks") - YEAR, F.col("n_weeks") - YEAR + horizon - 1))
    later = {"t": F.col("t") + YEAR, "WEEK_START": F.date_add("WEEK_START", 7 * YEAR), "is_train": F.lit(False)}
    return frame.unionByName(last_year.withColumns(later))


def forecast_orders(frame: DataFrame, weights: DataFrame, draws: DataFrame, horizon: int = 13, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Forecast of each fitted run for the ``horizon`` weeks (up to a year) after its series' frame.

    ``frame`` comes from ``clean_frame``. Marketing, controls and treatments repeat their values
    of 52 weeks earlier; scalers come from the training weeks and carry-over from the frame's last weeks.
    ``p05`` and ``p95`` bound the orders themselves, not only their mean: each posterior draw
    adds normal noise of its own size. ``year_ago`` has the orders of 52 weeks earlier.
    """
    if not 0 < horizon <= YEAR:
        raise ValueError(f"horizon must be between 1 and {YEAR} weeks")
    ctx = frame_context(with_coming_weeks(frame, horizon), weights, spec)
    coming = ctx.kpi.join(ctx.series.select("series_id", "n_weeks"), "series_id").where("t >= n_weeks").select("series_id", "week_start", F.col("kpi").alias("year_ago"))

    @F.pandas_udf("array<double>")
    def summary(expected: pd.Series, deviation: pd.Series) -> pd.Series:
        def one(means: np.ndarray, deviations: np.ndarray) -> list[float]:
            order = np.lexsort((deviations, means))
            means, deviations = means[order], deviations[order]
            mean = float(means.mean())
            if not deviations.any():
                return [mean, mean, mean]
            return [mean, *(mixture_quantile(means, deviations, q) for q in (spec.lower_q, spec.upper_q))]

        return pd.Series([one(m, d) for m, d in zip(expected, deviation)])

    weeks = expected_draws(ctx, draws).join(coming, ["series_id", "week_start"]).withColumn("s", summary("expected", "deviation"))
    return weeks.select("run_id", "week_start", F.col("s")[0].alias("expected_mean"), F.col("s")[1].alias("p05"), F.col("s")[2].alias("p95"), "year_ago")
