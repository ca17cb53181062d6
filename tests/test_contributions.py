"""Weekly effects, and the waterfall built on them, against a long-form computation done in
pandas from the per-channel and per-covariate terms of every draw."""

import os

import numpy as np
import pandas as pd

from mixspark.operators import attribution as A
from mixspark.operators.curves import PARTS, channel_effects, weekly_effects
from mixspark.operators.model import covariate_terms, media_contributions, model_context, scalar_params
from mixspark.operators.prepare import config_weights


def _context(spark, folder):
    model_input = spark.read.parquet(os.path.join(folder, "model_input.parquet"))
    weights = spark.read.parquet(os.path.join(folder, "channel_weights.parquet"))
    draws = spark.read.parquet(os.path.join(folder, "model_draws.parquet"))
    ctx = model_context(model_input, config_weights(weights, "default"))
    return ctx, draws, channel_effects(ctx, draws)


def _long_form_expected(ctx, draws, eff):
    keys = ["run_id", "series_id", "chain", "draw", "week_start"]
    media = media_contributions(ctx, eff, "train").select(*keys, "contribution").toPandas()
    cov = covariate_terms(ctx, draws, "train").select(*keys, "linear", "contribution").toPandas()
    m = media.groupby(keys, as_index=False)["contribution"].sum().rename(columns={"contribution": "media"})
    c = cov.assign(contribution=cov["contribution"].fillna(0.0))
    c = c.groupby(keys, as_index=False).agg(linear=("linear", "sum"), treatment=("contribution", "sum"))
    per_week = m.merge(c, on=keys, how="outer").fillna({"media": 0.0, "linear": 0.0, "treatment": 0.0})
    mu = scalar_params(draws).select("run_id", "chain", "draw", "mu").toPandas()
    series = ctx.series.select("series_id", "mean_y", "sd_y").toPandas()
    out = per_week.merge(mu, on=["run_id", "chain", "draw"]).merge(series, on="series_id")
    sd = out["sd_y"].fillna(0.0)
    out["expected"] = out["mean_y"] + sd * (out["mu"] + out["linear"]) + out["media"]
    out["baseline"] = out["expected"] - out["media"] - out["treatment"]
    return out[keys + ["media", "treatment", "expected", "baseline"]]


def test_weekly_effects_match_long_form(spark, small_dir):
    ctx, draws, eff = _context(spark, small_dir)
    got = weekly_effects(ctx, draws).where("is_train").toPandas().set_index(["run_id", "week_start"]).sort_index()
    weeks = _long_form_expected(ctx, draws, eff).groupby(["run_id", "week_start"])
    assert len(got) == len(weeks) > 0
    want = {
        "expected_mean": weeks["expected"].mean(), "expected_p05": weeks["expected"].quantile(0.05), "expected_p95": weeks["expected"].quantile(0.95),
        "baseline_mean": weeks["baseline"].mean(), "media_mean": weeks["media"].mean(),
    }
    for column, values in want.items():
        assert np.allclose(got[column], values.sort_index(), rtol=1e-9, atol=1e-9), column
    media = media_contributions(ctx, eff, "train").toPandas().groupby(["run_id", "week_start", "name"])["contribution"].mean().unstack()
    parts = pd.DataFrame(got["parts"].tolist(), index=got.index, columns=PARTS)
    assert np.allclose(parts[media.columns], media.sort_index(), rtol=1e-9, atol=1e-9)


def test_waterfall_shares_add_up_to_expected(spark, small_dir):
    ctx, draws, eff = _context(spark, small_dir)
    w = A.contribution_waterfall(A.contribution_totals(weekly_effects(ctx, draws))).toPandas()
    assert len(w) > 0
    want = _long_form_expected(ctx, draws, eff)
    n_draws = want.groupby("run_id")[["chain", "draw"]].apply(lambda g: len(g.drop_duplicates()))
    exp_mean = want.groupby("run_id")["expected"].sum() / n_draws
    base_mean = want.groupby("run_id")["baseline"].sum() / n_draws
    for run_id, g in w.groupby("run_id"):
        g = g.sort_values("step")
        assert g.iloc[0]["name"] == "baseline"
        assert np.isclose(g.iloc[0]["share"], base_mean[run_id] / exp_mean[run_id], rtol=1e-9)
        assert np.allclose(g["start"].to_numpy()[1:], g["end"].to_numpy()[:-1], rtol=1e-12, atol=1e-12)
        assert np.isclose(g["end"].iloc[-1], 1.0, rtol=1e-9), run_id
        contributors = g.iloc[1:]["share"].to_numpy()
        assert (np.diff(contributors) <= 1e-15).all()
    assert pd.Series(w["step"]).min() == 0
