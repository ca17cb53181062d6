"""Lineage of deliveries, ROI changes and loading of drops, on small made-up tables."""

import datetime as dt

import pytest

from mixspark.operators.audit import refresh_status, roi_changes


def test_refresh_status(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    frames = spark.createDataFrame([("a", "f2", "ok"), ("b", "f1", "missing_week"), ("c", None, "no_file"), ("d", "f1", "ok")], "series_id string, source_file string, status string")
    inputs = [("r1", "a", "f1"), ("r2", "a", "f2"), ("r3", "a", "f2"), ("r3", "a", "f2"), ("r4", "a", "f2"), ("r5", "b", "f1"), ("r6", "d", "f1 "), ("r7", "d", "f1")]
    runs = [(f"r{i}", "FAILED" if i == 4 else "FINISHED") for i in range(1, 8)]
    metrics = [(f"r{i}", "train_time") for i in (1, 2, 3, 3, 4, 5, 6)] + [("r7", "MAPE")]
    published = [("r1", day(9)), ("r2", day(2)), ("r3", day(1)), ("r3", day(2)), ("r4", day(8)), ("r7", day(3))]
    got = refresh_status(
        frames,
        spark.createDataFrame(inputs, "run_id string, series_id string, source_file string"),
        spark.createDataFrame(runs, "run_id string, status string"),
        spark.createDataFrame(metrics, "run_id string, key string"),
        spark.createDataFrame(published, "run_id string, published_at timestamp"),
    )
    assert sorted(map(tuple, got.collect())) == [
        ("a", "f2", "ok", True, "r2", day(2)), ("b", "f1", "missing_week", True, None, None), ("c", None, "no_file", False, None, None), ("d", "f1", "ok", False, None, None)
    ]


def test_chance_that_roi_is_higher(spark):
    values = {"r1": [1.0, 2.0], "r2": [1.0, 3.0], "r3": [3.0, 1.0, 1.0]}
    draws = [(run, "s", "posterior", 0, i, "roi", "asa_app", v) for run, vs in values.items() for i, v in enumerate(vs)]
    draws = spark.createDataFrame(draws, "run_id string, series_id string, distribution string, chain int, draw int, parameter string, name string, value double")
    runs = spark.createDataFrame([("r1", dt.datetime(2024, 1, 1)), ("r2", dt.datetime(2024, 1, 2)), ("r3", dt.datetime(2024, 1, 2))], "run_id string, start_time timestamp")
    got = {r.run_id: r for r in roi_changes(draws, runs).collect()}
    assert set(got) == {"r2", "r3"}
    assert (got["r2"].previous_run_id, got["r2"].change, got["r2"].prob_higher) == ("r1", 0.5, 0.625)
    assert got["r3"].prob_higher == pytest.approx((0.5 + 1 + 0.5 + 0.5) / 6)
