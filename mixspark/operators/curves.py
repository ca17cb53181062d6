"""Posterior draws applied to a series' weeks as matrices, so that no table of draws x weeks x channels exists.

Spark brings up to a few hundred draws of one run together with the weekly frame of its
series; a task then works out carry-over, saturation and contributions of all of them at once.
Draws of one run are spread over blocks, so neither a run with many draws nor a series with
many runs ends up in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixspark.columns import CHANNELS, COVARIATES, TREATMENTS, ModelSpec
from mixspark.functions.quantiles import quantile
from mixspark.operators.model import ModelContext, effect_multipliers, inc_name

#: Draws of each chain that are worked on together.
BLOCK_DRAWS = 64

#: Names in the order of the array ``parts`` of ``weekly_effects``.
PARTS = (*CHANNELS, *TREATMENTS)


def _draw_rows(draws: DataFrame, distribution: str, noise: bool = False, with_mean: bool = False) -> DataFrame:
    """One row for each run, chain and draw, with its parameters in the order of the channels and covariates.

    ``noise`` adds ``sigma``, the deviation of single weeks. ``with_mean`` leaves out draws
    without a row for ``mu``, as no KPI can be expected from them.
    """

    def value(parameter: str, name: str | None = None) -> Column:
        wanted = F.col("parameter") == parameter
        return F.max(F.when(wanted if name is None else wanted & (F.col("name") == name), F.col("value")))

    rows = draws.where((F.col("distribution") == distribution) & F.col("parameter").isin("roi", "alpha", "ec", "mu", "gamma", *["sigma"] * noise))
    one = rows.groupBy("run_id", "series_id", "chain", "draw").agg(
        *[F.array(*[value(p, c) for c in CHANNELS]).alias(p) for p in ("roi", "alpha", "ec")],
        F.array(*[value("gamma", c) for c in COVARIATES]).alias("gamma"),
        value("mu").alias("mu"),
        *[value("sigma").alias("sigma")] * noise,
        *[F.count_if(F.col("parameter") == "mu").alias("means")] * with_mean,
    )
    return one.where("means > 0 and run_id is not null and chain is not null and draw is not null").drop("means") if with_mean else one


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    """A list column as a matrix with one row for each table row; nulls become NaN."""
    flat = table.column(column).combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _vector(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).to_numpy()


class _Block:
    """Some draws of one run and the weeks of its series; arrays are ordered channel, draw, week."""

    def __init__(self, draws: pa.Table, weeks: pa.Table, spec: ModelSpec):
        weeks = weeks.sort_by("t")
        self.draws, self.weeks, self.spec = draws, weeks, spec
        self.train = _vector(weeks, "is_train").astype(bool)
        self.sd, self.mean = (float(weeks.column(c)[0].as_py() or 0.0) for c in ("sd_y", "mean_y"))
        self.roi, alpha, ec = (_matrix(draws, c).T for c in ("roi", "alpha", "ec"))
        self.ec = ec[:, :, None]
        scaled = np.pad(_matrix(weeks, "scaled").T, ((0, 0), (spec.max_lag, 0)))
        lagged = np.stack([scaled[:, spec.max_lag - lag : scaled.shape[1] - lag] for lag in range(spec.max_lag + 1)], axis=1)
        decay = alpha[:, :, None] ** np.arange(spec.max_lag + 1)
        self.carried = (decay / decay.sum(axis=2, keepdims=True)) @ lagged
        self.spend = _matrix(weeks, "spend")[0][:, None]
        self.train_sum = self.saturated(1.0, self.train).sum(axis=2)
        denominator = self.sd * self.train_sum
        self.beta = np.where(denominator == 0, 0.0, self.roi * self.spend / np.where(denominator == 0, 1.0, denominator))

    def saturated(self, multiplier: float | np.ndarray, weeks: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hill saturation of the carried-over exposure times ``multiplier``."""
        level, half = self.carried[:, :, weeks] * multiplier, self.ec
        if self.spec.slope != 1.0:
            level, half = level**self.spec.slope, half**self.spec.slope
        total = level + half
        return np.divide(level, total, out=np.zeros_like(total), where=total != 0)

    def incremental(self, multiplier: float | np.ndarray) -> np.ndarray:
        """KPI that each channel brings over the training weeks, for each draw."""
        return self.sd * self.beta * self.saturated(multiplier, self.train).sum(axis=2)

    def media(self) -> np.ndarray:
        """KPI that each channel brings in every draw and week."""
        return np.nan_to_num(self.sd * self.beta[:, :, None] * self.saturated(1.0))

    def expected(self, media: np.ndarray) -> np.ndarray:
        """Expected KPI of every draw and week, given the contributions of ``media``."""
        linear = np.nan_to_num(_matrix(self.draws, "gamma")) @ np.nan_to_num(_matrix(self.weeks, "linear")).T
        return self.mean + self.sd * (_vector(self.draws, "mu")[:, None] + linear) + media.sum(axis=0)


def _per_block(ctx: ModelContext, draws: DataFrame, work: Callable[[_Block], dict], schema: str, distribution: str = "posterior", extra: DataFrame | None = None, **kept: bool) -> DataFrame:
    """Apply ``work`` to all draws in blocks; ``extra`` adds columns by ``run_id`` to the draws, ``kept`` goes to ``_draw_rows``."""
    spec = ctx.spec
    key = ["run_id", "block"]
    left = _draw_rows(draws, distribution, **kept).withColumn("block", F.floor(F.col("draw") / BLOCK_DRAWS))
    if extra is not None:
        left = left.join(extra, "run_id")
    right = left.select("series_id", *key).distinct().join(ctx.weeks, "series_id")
    right = right.toDF(*right.columns)  # columns of its own, as both sides come from the same draws
    names = [field.split()[0] for field in schema.split(", ")]

    def run(draws: pa.Table, weeks: pa.Table) -> pa.Table:
        if not draws.num_rows or not weeks.num_rows or not any(weeks.column("is_train").to_pylist()):
            return target.empty_table()
        columns = work(_Block(draws, weeks, spec))
        return pa.table({name: columns[name] for name in names}).cast(target)

    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "date": pa.date32(), "boolean": pa.bool_(), "array<double>": pa.list_(pa.float64())}
    target = pa.schema([(field.split()[0], types[field.split()[1]]) for field in schema.split(", ")])
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(run, schema)


def _rows(values: np.ndarray) -> pa.Array:
    return pa.array(values.ravel(), from_pandas=True)


def _lists(matrix: np.ndarray) -> pa.Array:
    """A list for each row of a matrix."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)), pa.array(np.ascontiguousarray(matrix).ravel()))


def channel_effects(ctx: ModelContext, draws: DataFrame, distribution: str = "posterior") -> DataFrame:
    """Per run, chain, draw and channel: spend, coefficient and incremental KPI.

    Columns: ``run_id, series_id, chain, draw, channel, roi, alpha, ec, spend, sd_y,
    exposure, sum_h, beta`` and ``inc_<k>`` (``I(k)``) for every multiplier of the spec
    plus ``1 + mroi_step``. A channel without saved parameters has no row.
    """
    multipliers = effect_multipliers(ctx.spec)

    def work(block: _Block) -> dict:
        shape = (block.draws.num_rows, len(CHANNELS))
        each = np.repeat(np.arange(shape[0]), shape[1])
        exposure = _matrix(block.weeks, "exposure")[block.train].sum(axis=0)
        columns = {name: block.draws.column(name).take(pa.array(each)) for name in ("run_id", "series_id", "chain", "draw")}
        columns |= {name: _rows(_matrix(block.draws, name)) for name in ("roi", "alpha", "ec")}
        columns |= {"channel": pa.array(CHANNELS * shape[0]), "spend": _rows(np.broadcast_to(block.spend.T, shape)), "exposure": _rows(np.broadcast_to(exposure, shape))}
        columns |= {"sd_y": _rows(np.full(shape, block.sd)), "sum_h": _rows(block.train_sum.T), "beta": _rows(block.beta.T)}
        return columns | {inc_name(k): _rows(block.incremental(k).T) for k in multipliers}

    schema = "run_id string, series_id string, chain int, draw int, channel string"
    for name in ("roi", "alpha", "ec", "spend", "sd_y", "exposure", "sum_h", "beta", *map(inc_name, multipliers)):
        schema += f", {name} double"
    return _per_block(ctx, draws, work, schema, distribution).where("roi is not null or alpha is not null or ec is not null")


def weekly_effects(ctx: ModelContext, draws: DataFrame) -> DataFrame:
    """Per run and week: the expected KPI and what it is made of, over all posterior draws.

    ``expected = mean_y + sd_y * (mu + sum_j gamma_j v'_j) + media``, and ``baseline`` is what
    media and treatments leave of it (controls stay in it). Columns: ``run_id, series_id,
    week_start, is_train``, the means ``expected_mean, baseline_mean, media_mean``, the
    credible interval ``expected_p05, expected_p95`` and ``parts``, the mean contribution of
    each channel and treatment in the order of ``PARTS``. Draws without ``mu`` don't count.
    """

    def work(block: _Block) -> dict:
        media = block.media()
        gamma = np.nan_to_num(_matrix(block.draws, "gamma"))
        places = [COVARIATES.index(name) for name in TREATMENTS]
        treatment = block.sd * gamma[:, places].T[:, :, None] * np.nan_to_num(_matrix(block.weeks, "treatment")).T[:, None, :]
        expected = block.expected(media)
        parts = np.concatenate([media.sum(axis=1), treatment.sum(axis=1)]).T
        weeks, count = parts.shape[0], block.draws.num_rows
        first = pa.array(np.zeros(weeks, dtype=np.int64))
        columns = {name: block.draws.column(name).take(first) for name in ("run_id", "series_id")} | {name: block.weeks.column(name) for name in ("week_start", "is_train")}
        return columns | {"draws": pa.array(np.full(weeks, count)), "expected": _lists(expected.T), "parts": _lists(parts)}

    blocks = _per_block(ctx, draws, work, "run_id string, series_id string, week_start date, is_train boolean, draws long, expected array<double>, parts array<double>", with_mean=True)
    n_draws = F.sum("draws")
    weeks = blocks.groupBy("run_id", "series_id", "week_start", "is_train").agg(
        F.sort_array(F.flatten(F.collect_list("expected"))).alias("expected"), F.array(*[F.sum(F.col("parts")[i]) / n_draws for i in range(len(PARTS))]).alias("parts")
    )

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    mean = total(F.col("expected")) / F.size("expected")
    return weeks.select(
        "run_id", "series_id", "week_start", "is_train",
        mean.alias("expected_mean"), quantile(F.col("expected"), ctx.spec.lower_q).alias("expected_p05"), quantile(F.col("expected"), ctx.spec.upper_q).alias("expected_p95"),
        (mean - total(F.col("parts"))).alias("baseline_mean"), total(F.slice("parts", 1, len(CHANNELS))).alias("media_mean"), "parts",
    )


def expected_draws(ctx: ModelContext, draws: DataFrame) -> DataFrame:
    """Per run and week outside training: what every posterior draw expects, and its deviation.

    Columns: ``run_id, series_id, week_start`` and the arrays ``expected`` and ``deviation``
    (``sd_y * sigma``), which hold the draws in the same order.
    """

    def work(block: _Block) -> dict:
        later = np.flatnonzero(~block.train)
        first = pa.array(np.zeros(len(later), dtype=np.int64))
        deviation = block.sd * np.nan_to_num(_vector(block.draws, "sigma"))
        return {name: block.draws.column(name).take(first) for name in ("run_id", "series_id")} | {
            "week_start": block.weeks.column("week_start").take(pa.array(later)),
            "expected": _lists(block.expected(block.media())[:, later].T),
            "deviation": _lists(np.tile(deviation, (len(later), 1))),
        }

    blocks = _per_block(ctx, draws, work, "run_id string, series_id string, week_start date, expected array<double>, deviation array<double>", noise=True, with_mean=True)
    both = F.flatten(F.collect_list(F.arrays_zip("expected", "deviation")))
    return blocks.groupBy("run_id", "series_id", "week_start").agg(both.alias("d")).select("run_id", "series_id", "week_start", "d.expected", "d.deviation")


def mean_responses(ctx: ModelContext, draws: DataFrame, multipliers: list[float], scales: DataFrame | None = None) -> DataFrame:
    """Per run and channel: incremental KPI at multiples of the channel's spend, as means over posterior draws.

    ``scales (run_id, scale)`` may hold a further factor for each channel, in order. Returns
    ``run_id, channel, spend, scale`` and ``responses``, one value for each multiplier.
    """

    scaled = scales is not None

    def work(block: _Block) -> dict:
        scale = _matrix(block.draws, "scale")[0] if scaled else np.ones(len(CHANNELS))
        sums = np.stack([np.nan_to_num(block.incremental(k * scale[:, None, None])).sum(axis=1) for k in multipliers], axis=1)
        first = pa.array(np.zeros(len(CHANNELS), dtype=np.int64))
        return {
            "run_id": block.draws.column("run_id").take(first), "channel": pa.array(CHANNELS), "spend": _rows(block.spend), "scale": _rows(scale),
            "draws": pa.array(np.full(len(CHANNELS), block.draws.num_rows)), "sums": pa.array(list(sums)),
        }

    schema = "run_id string, channel string, spend double, scale double, draws long, sums array<double>"
    blocks = _per_block(ctx, draws, work, schema, extra=scales)
    key = ["run_id", "channel"]
    points = blocks.select(*key, "spend", "scale", "draws", F.posexplode("sums").alias("i", "sum")).groupBy(*key, "i").agg(
        F.first("spend").alias("spend"), F.first("scale").alias("scale"), (F.sum("sum") / F.sum("draws")).alias("mean")
    )
    means = F.transform(F.sort_array(F.collect_list(F.struct("i", "mean"))), lambda point: point["mean"])
    return points.groupBy(*key).agg(F.first("spend").alias("spend"), F.first("scale").alias("scale"), means.alias("responses"))
