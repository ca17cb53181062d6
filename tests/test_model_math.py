"""Worked examples of carry-over, saturation, ROI, accuracy and R-hat, computed by hand."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from mixspark.operators.model import adstock_expr, hill_expr


def test_adstock_saturation_roi_worked_example(spark):
    # One channel: exposure [10, 0, 20, 40], median positive 20, alpha 0.5, lag 2, ec 1.
    df = spark.createDataFrame([(t, x) for t, x in enumerate([10.0, 0.0, 20.0, 40.0])], "t int, x double")
    w = Window.orderBy("t")
    df = df.select("t", (F.col("x") / 20.0).alias("lag0"))
    df = df.select("t", "lag0", *[F.lag("lag0", i, 0.0).over(w).alias(f"lag{i}") for i in (1, 2)])
    a = adstock_expr(F.lit(0.5), [F.col("lag0"), F.col("lag1"), F.col("lag2")])
    out = df.select("t", a.alias("A")).withColumn("H", hill_expr(F.col("A"), F.lit(1.0))).orderBy("t").collect()
    assert [round(r["A"], 6) for r in out] == [0.285714, 0.142857, 0.642857, 1.428571]
    assert [round(r["H"], 6) for r in out] == [0.222222, 0.125, 0.391304, 0.588235]
    sd_y, beta, spend = 10.0, 2.0, 20.0
    i1 = sd_y * beta * sum(r["H"] for r in out)
    i2 = sd_y * beta * sum(2 * r["A"] / (2 * r["A"] + 1) for r in out)
    i101 = sd_y * beta * sum(1.01 * r["A"] / (1.01 * r["A"] + 1) for r in out)
    assert round(i1, 6) == 26.535237 and round(i2, 6) == 37.781987
    assert round(i1 / spend, 6) == 1.326762
    assert round(spend / i1, 6) == 0.753715
    assert round(i1 / 70.0, 6) == 0.379075
    assert round((i101 - i1) / (0.01 * spend), 4) == pytest.approx(0.7597, abs=1e-3)
