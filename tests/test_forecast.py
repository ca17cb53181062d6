"""Forecasts against a computation week by week, on a made-up history."""

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixspark.columns import CHANNELS, COVARIATES, INPUT_COLUMNS, INPUT_SCHEMA
from mixspark.operators.forecast import forecast_orders, mixture_quantile
from mixspark.operators.frame import clean_frame

N, N_TRAIN = 60, 48


def share_below(x, means, deviations):
    return sum((1 + math.erf((x - m) / (d * math.sqrt(2)))) / 2 for m, d in zip(means, deviations)) / len(means)


def test_mixture_quantiles():
    rng = random.Random(1)
    means = np.array([rng.choice([0.0, 1e6]) + rng.gauss(0, 1) for _ in range(50)])
    deviations = np.array([10 ** rng.uniform(-3, 3) for _ in means])
    for q in (0.05, 0.3, 0.95):
        assert share_below(mixture_quantile(means, deviations, q), means, deviations) == pytest.approx(q, abs=1e-9)


@pytest.fixture(scope="module")
def history():
    rng = random.Random(2)
    weeks = []
    for t in range(N):
        row = dict.fromkeys(INPUT_COLUMNS, 0) | {"WEEK_START": dt.date(2023, 1, 2) + dt.timedelta(7 * t), "SERIES_ID": "s", "SOURCE_FILE": "f", "LOAD_DT": None}
        row |= {"ASA_APP": rng.randrange(100), "BRAND_SPEND": rng.randrange(50, 90), "ORDERS": rng.randrange(500, 900), "SALE_FLAG": rng.randrange(2), "EMAILS_TOTAL": rng.randrange(30)}
        weeks.append(row)
    return weeks


def plain_forecast(history, draw):
    """Expected orders of the 13 weeks after ``history`` for one draw (roi, alpha, ec, mu, gamma, sigma)."""
    weeks = history + [history[N - 52 + i] for i in range(13)]
    y = [w["ORDERS"] for w in history[:N_TRAIN]]
    mean_y, sd_y = statistics.fmean(y), statistics.pstdev(y)
    out = [mean_y + sd_y * draw["mu"]] * 13
    for c in CHANNELS:
        x = [w[c.upper()] for w in weeks]
        positive = [v for v in x[:N_TRAIN] if v > 0]
        if not positive:
            continue
        scaled = [v / statistics.median(positive) for v in x]
        total = sum(draw["alpha"] ** lag for lag in range(9))
        carried = [sum(draw["alpha"] ** lag * scaled[t - lag] for lag in range(9) if t >= lag) / total for t in range(len(x))]
        hill = [a / (a + draw["ec"]) for a in carried]
        spend = sum(w["BRAND_SPEND"] for w in history[:N_TRAIN]) / len(CHANNELS)
        beta = draw["roi"] * spend / (sd_y * sum(hill[:N_TRAIN]))
        out = [o + sd_y * beta * h for o, h in zip(out, hill[N:])]
    for c in COVARIATES:
        v = [w[c.upper()] for w in weeks]
        scale = statistics.pstdev(v[:N_TRAIN])
        if scale:
            out = [o + sd_y * draw["gamma"] * (x - statistics.fmean(v[:N_TRAIN])) / scale for o, x in zip(out, v[N:])]
    return out, sd_y * draw["sigma"]


def test_forecast_equals_week_by_week_computation(spark, history):
    rng = random.Random(3)
    draws = [{"roi": rng.random() * 3, "alpha": rng.random(), "ec": 0.5 + rng.random(), "mu": rng.gauss(0, 0.2), "gamma": rng.gauss(0, 0.3), "sigma": 0.1 + rng.random()} for _ in range(5)]
    rows = []
    for i, d in enumerate(draws):
        for name in ("roi", "alpha", "ec"):
            rows += [("r", "s", "posterior", i % 2, 100 * i, name, c, d[name]) for c in CHANNELS]
        rows += [("r", "s", "posterior", i % 2, 100 * i, "gamma", c, d["gamma"]) for c in COVARIATES]
        rows += [("r", "s", "posterior", i % 2, 100 * i, name, "", d[name]) for name in ("mu", "sigma")]
    saved = spark.createDataFrame(rows, "run_id string, series_id string, distribution string, chain int, draw int, parameter string, name string, value double")
    text = spark.createDataFrame([[None if w[c] is None else str(w[c]) for c in INPUT_COLUMNS] for w in history], ", ".join(f"{c} string" for c in INPUT_COLUMNS))
    model_input = text.select(*[F.col(f.name).cast(f.dataType) for f in INPUT_SCHEMA])
    weights = spark.createDataFrame([(c, 1 / len(CHANNELS)) for c in CHANNELS], "channel string, normalized_weight double")
    got = forecast_orders(clean_frame(model_input), weights, saved).orderBy("week_start").collect()
    assert [r.week_start for r in got] == [dt.date(2023, 1, 2) + dt.timedelta(7 * (N + i)) for i in range(13)]
    assert [r.year_ago for r in got] == [w["ORDERS"] for w in history[N - 52 : N - 39]]
    plain = [plain_forecast(history, d) for d in draws]
    for i, r in enumerate(got):
        means, deviations = [e[i] for e, _ in plain], [s for _, s in plain]
        assert r.expected_mean == pytest.approx(statistics.fmean(means), rel=1e-9)
        assert share_below(r.p05, means, deviations) == pytest.approx(0.05, abs=1e-7)
        assert share_below(r.p95, means, deviations) == pytest.approx(0.95, abs=1e-7)
    # Less than a year of history says nothing about the coming quarter.
    assert forecast_orders(clean_frame(model_input.where("WEEK_START < '2023-12-01'")), weights, saved).count() == 0
