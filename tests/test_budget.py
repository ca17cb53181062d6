"""Budget division and collinearity against plain numerical versions."""

import numpy as np
from mixspark.operators.budget import optimize_budget
from mixspark.operators.curves import mean_responses
from mixspark.plans.common import context, tables


def test_budget_is_divided_as_well_as_by_one_price_for_all(spark, small_dir):
    ctx = context(spark, small_dir)
    (draws,) = tables(spark, small_dir, "model_draws")
    got = optimize_budget(ctx, draws).toPandas()
    grid = np.linspace(0, 2, 801)
    curves = mean_responses(ctx, draws, grid.tolist()).toPandas()
    assert set(map(tuple, got[["run_id", "channel"]].to_numpy())) == set(map(tuple, curves[["run_id", "channel"]].to_numpy()))
    for run_id, rows in curves.groupby("run_id"):
        spend, response = rows["spend"].to_numpy(), np.array(rows["responses"].tolist())
        low, high = 0.0, 1e6
        for _ in range(80):
            price = (low + high) / 2
            best = np.argmax(response - price * spend[:, None] * grid, axis=1)
            if (spend * grid[best]).sum() > spend.sum():
                low = price
            else:
                high = price
        best = np.argmax(response - high * spend[:, None] * grid, axis=1)
        mine = got[got["run_id"] == run_id]
        assert mine["optimal_incremental"].sum() >= 0.999 * response[np.arange(len(best)), best].sum()
        assert mine["optimal_incremental"].sum() >= 0.99999 * mine["incremental_mean"].sum()
        assert mine["optimal_spend"].sum() <= spend.sum() * (1 + 1e-6)
        unused = set(rows["channel"][response[:, -1] == 0])
        assert (mine["optimal_spend"][mine["channel"].isin(unused)] == 0).all()
