"""Re-divide a run's media budget among its channels for the most incremental KPI."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark.columns import CHANNELS
from mixspark.operators.curves import mean_responses
from mixspark.operators.model import ModelContext
from mixspark.session import materialize


def optimize_budget(ctx: ModelContext, draws: DataFrame, most: float = 2.0, steps: int = 160) -> DataFrame:
    """Give every channel of every run a multiple, 0 to ``most``, of its spend, within the run's budget.

    A channel's response is the mean over posterior draws and concave, as saturation only
    grows. It is followed at ``steps`` points, closer together near zero where it bends most.
    The stretches between points are bought in order of what they bring for their money until the
    budget is spent, which is the best division of the followed curves; the last stretch may
    be bought in part. The response to the chosen spend is then worked out exactly. Money that
    brings nothing stays unspent, and a channel without training exposure gets none.
    """
    grid = [most * (i / steps) ** 2 for i in range(steps + 1)]
    curves = materialize(mean_responses(ctx, draws, grid), "response-curves")
    stretch = F.transform(
        F.sequence(F.lit(0), F.lit(steps - 1)),
        lambda i: F.struct(((2 * i + 1) * F.lit(most / steps**2)).alias("width"), (F.get("responses", i + 1) - F.get("responses", i)).alias("gain")),
    )
    budget = curves.groupBy("run_id").agg(F.sum("spend").alias("budget"))
    stretches = curves.select("run_id", "channel", "spend", F.inline(stretch)).where("gain > 0 and spend > 0").withColumn("cost", F.col("width") * F.col("spend"))
    # A run has at most one row for each channel and step here, whatever the size of the data.
    dearer = Window.partitionBy("run_id").orderBy(F.desc(F.col("gain") / F.col("cost")), "channel").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("cost").over(dearer), F.lit(0.0))
    bought = stretches.join(budget, "run_id").withColumn("share", F.greatest(F.lit(0.0), F.least(F.lit(1.0), left / F.col("cost"))))
    chosen = bought.groupBy("run_id", "channel").agg(F.sum(F.col("share") * F.col("width")).alias("k"))
    scales = curves.join(chosen, ["run_id", "channel"], "left").groupBy("run_id").agg(
        F.array(*[F.coalesce(F.max(F.when(F.col("channel") == c, F.col("k"))), F.lit(0.0)) for c in CHANNELS]).alias("scale")
    )
    scales = materialize(scales, "budget-scales")
    best = mean_responses(ctx, draws, [1.0], scales).select("run_id", "channel", F.get("responses", F.lit(0)).alias("optimal_incremental"), "scale")
    now = mean_responses(ctx, draws, [1.0]).select("run_id", "channel", "spend", F.get("responses", F.lit(0)).alias("incremental_mean"))
    return now.join(best, ["run_id", "channel"]).select("run_id", "channel", "spend", "incremental_mean", (F.col("scale") * F.col("spend")).alias("optimal_spend"), "optimal_incremental")
