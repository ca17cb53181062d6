"""Preparing staged rows for the model: names, types, roles, spend allocation and the split.

The staged rows are each series' latest file with repeated rows kept. Within a series
rows are ordered by week (nulls last), then load time, then the remaining columns in
table order; a row's 1-based ``position`` in that order decides the chronological
80/20 split: ``position <= floor(0.8 * n)`` is training.

The ordering window is partitioned by series and only ever sees one file of it, so its
size is bounded by one delivered history, not by how many files a series has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark.columns import BUDGET, CHANNELS, CONTROLS, INPUT_COLUMNS, KPI, TIME, TREATMENTS


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; values and order unchanged."""
    return df.toDF(*[c.lower() for c in df.columns])


def cast_model_types(df: DataFrame, time_col: str = TIME, budget_col: str = BUDGET) -> DataFrame:
    """Week as ``YYYY-MM-DD`` text and the budget as a double; everything else unchanged."""
    out = []
    for c in df.columns:
        if c == time_col:
            out.append(F.date_format(F.col(c), "yyyy-MM-dd").alias(c))
        elif c == budget_col:
            out.append(F.col(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def select_model_columns(df: DataFrame, with_series: bool = True) -> DataFrame:
    """Project onto the model's roles in order: time, media, treatments, controls, KPI."""
    cols = (["series_id"] if with_series else []) + [TIME, *CHANNELS, *TREATMENTS, *CONTROLS, KPI]
    return df.select(*cols)


def normalize_weights(weights: DataFrame, by: str = "count") -> DataFrame:
    """Divide each weight by the number of weights of its config (or by their sum).

    Dividing by the count is what the shipped configuration does; spend then adds up to
    the budget only when the weights average 1.
    """
    w = Window.partitionBy("config_id")
    divisor = F.count(F.lit(1)).over(w) if by == "count" else F.sum("weight").over(w)
    return weights.select(
        "config_id",
        "channel",
        F.col("weight").cast("double").alias("weight"),
        (F.col("weight").cast("double") / divisor).alias("normalized_weight"),
    )


def config_weights(weights: DataFrame, config_id: str = "default") -> DataFrame:
    """Normalised weights of one config: ``channel, normalized_weight``."""
    return normalize_weights(weights.where(F.col("config_id") == config_id)).select("channel", "normalized_weight")


def weight_literals(weights: DataFrame, config_id: str = "default", channels=CHANNELS) -> dict[str, float]:
    """One config's normalised weights as plain numbers, failing on a missing channel.

    A config has one weight per channel, so this is a handful of values read once;
    they become literals of the plan (constant folding), as the configuration file
    they stand for would be.
    """
    # Only the asked-for channels are read, one row each, so at most len(channels) rows
    # reach the driver whatever the table holds.
    rows = (
        config_weights(weights, config_id)
        .where(F.col("channel").isin(list(channels)))
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("n"), F.first("normalized_weight").alias("normalized_weight"))
        .collect()
    )
    repeated = sorted(r["channel"] for r in rows if r["n"] > 1)
    if repeated:
        raise ValueError(f"config {config_id!r} repeats weights for channels: {', '.join(repeated)}")
    found = {r["channel"]: float(r["normalized_weight"]) for r in rows}
    missing = [c for c in channels if c not in found]
    if missing:
        raise ValueError(f"config {config_id!r} has no weight for channels: {', '.join(missing)}")
    return {c: found[c] for c in channels}


def allocate_spend_long(staged: DataFrame, weights: DataFrame, config_id: str = "default") -> DataFrame:
    """One row per staged row and channel: ``spend = budget * normalised weight``.

    The config's weights are broadcast, restricted to the model's channels so the
    broadcast side holds at most one row per channel of a well-formed config; a channel
    without a weight fails the job through ``raise_error``.
    """
    cw = config_weights(weights, config_id).where(F.col("channel").isin(list(CHANNELS)))
    channels = F.array(*[F.lit(c) for c in CHANNELS])
    rows = staged.select(
        F.col("SERIES_ID").alias("series_id"),
        F.col("WEEK_START").alias("week_start"),
        F.col("LOAD_DT").alias("load_dt"),
        F.col("BRAND_SPEND").cast("double").alias("budget"),
        F.explode(channels).alias("channel"),
    )
    j = rows.join(F.broadcast(cw), "channel", "left")
    checked = F.when(
        F.col("normalized_weight").isNull(),
        F.raise_error(F.concat(F.lit("no weight for channel "), F.col("channel"))),
    ).otherwise(F.col("budget") * F.col("normalized_weight"))
    return j.select("series_id", "week_start", "load_dt", "channel", checked.cast("double").alias("spend"))


def allocate_spend_wide(df: DataFrame, weights: dict[str, float], budget_col: str = BUDGET) -> DataFrame:
    """Add ``<channel>_spend = budget * weight`` for every channel in one projection."""
    budget = F.col(budget_col).cast("double")
    return df.withColumns({f"{c}_spend": budget * F.lit(float(weights[c])) for c in CHANNELS})


def order_columns() -> list[F.Column]:
    """The within-series order: week (nulls last), load time, then the other columns."""
    rest = [c for c in INPUT_COLUMNS if c not in ("WEEK_START", "LOAD_DT", "SERIES_ID")]
    return [F.col("WEEK_START").asc_nulls_last(), F.col("LOAD_DT").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in rest
    ]


def chronological_split(staged: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Add ``position``, ``n_rows`` and ``split`` ('train' for the earliest fraction)."""
    w = Window.partitionBy("SERIES_ID").orderBy(*order_columns())
    n = Window.partitionBy("SERIES_ID")
    out = staged.withColumn("position", F.row_number().over(w).cast("bigint")).withColumn(
        "n_rows", F.count(F.lit(1)).over(n)
    )
    limit = F.floor(F.col("n_rows") * F.lit(float(fraction)))
    return out.withColumn("split", F.when(F.col("position") <= limit, "train").otherwise("test"))


def report_period(split: DataFrame) -> DataFrame:
    """First and last training week of each series with training rows."""
    return (
        split.where(F.col("split") == "train")
        .groupBy(F.col("SERIES_ID").alias("series_id"))
        .agg(
            F.min("WEEK_START").alias("start_week"),
            F.max("WEEK_START").alias("end_week"),
            F.count(F.lit(1)).alias("train_rows"),
        )
    )


def model_table(split: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The 46 model columns with series, position and split, spend allocated."""
    low = lowercase_columns(split)
    typed = cast_model_types(low)
    spent = allocate_spend_wide(typed, weights)
    return spent.select(
        "series_id",
        "position",
        "split",
        TIME,
        *CHANNELS,
        *[f"{c}_spend" for c in CHANNELS],
        *TREATMENTS,
        *CONTROLS,
        KPI,
    )
