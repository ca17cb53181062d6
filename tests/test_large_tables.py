"""How jobs treat tables that outgrow one task or have a folder for each series or run."""

import datetime as dt
import os
import re
from decimal import Decimal

from mixspark.columns import INPUT_COLUMNS, INPUT_SCHEMA
from mixspark.operators import frame, snapshot
from mixspark.operators.history import find_scale_errors
from mixspark.operators.model import model_context
from mixspark.operators.snapshot import latest_files, latest_snapshot
from mixspark.plans.staging import prepare_sets


def _weeks(spark, count=60):
    """Made-up weekly rows of two series, each delivered in one file."""
    rows = []
    for series in ("a", "b"):
        for week in range(count):
            own = {"WEEK_START": dt.date(2023, 1, 2) + dt.timedelta(weeks=week), "LOAD_DT": dt.datetime(2024, 6, 1), "SOURCE_FILE": "file_1.csv", "SERIES_ID": series}
            rows.append(tuple(own.get(c, Decimal(1 + week % 5)) for c in INPUT_COLUMNS))
    return spark.createDataFrame(rows, INPUT_SCHEMA)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_weeks_are_never_unpivoted(spark):
    weeks = model_context(_weeks(spark)).weeks
    assert "Generate" not in _plan(weeks)
    first = weeks.where("series_id = 'a' and t = 1").first()
    assert first.exposure[0] == 2.0 and abs(first.scaled[0] - 2 / 3) < 1e-12


def test_latest_files_hash_the_rows_before_any_sort(spark):
    latest = latest_files(_weeks(spark))
    assert re.findall(r"\w+Aggregate", _plan(latest))[-1] == "HashAggregate"
    assert {tuple(r) for r in latest.collect()} == {("a", "file_1.csv"), ("b", "file_1.csv")}


def test_rows_of_latest_files_are_not_sorted(spark, monkeypatch):
    monkeypatch.setattr(snapshot, "BROADCAST_SERIES", 1)
    latest = latest_snapshot(_weeks(spark))
    assert "ShuffledHashJoin" in _plan(latest) and "SortMergeJoin" not in _plan(latest)
    assert latest.count() == 120


def test_superseded_rows_are_dropped_before_any_shuffle(spark, tmp_path):
    _weeks(spark).write.parquet(str(tmp_path / "weeks"))
    latest = latest_snapshot(spark.read.parquet(str(tmp_path / "weeks")))
    assert "Exchange hashpartitioning" not in _plan(latest)
    assert latest.count() == 120


def test_more_rows_take_more_tasks_to_drop_repeated_ones(spark, monkeypatch):
    rows = _weeks(spark)
    monkeypatch.setattr(frame, "TASK_ROWS", 5)
    once = frame.frame_rows(rows.union(rows))
    assert once.rdd.getNumPartitions() == 48
    assert once.count() == 120


def test_prepared_sets_are_made_from_the_staged_rows(spark, tmp_path):
    _weeks(spark).write.parquet(str(tmp_path / "weeks"))
    weights = spark.createDataFrame([("default", c.lower(), 1.0) for c in INPUT_COLUMNS[1:21]], "config_id string, channel string, weight double")
    table = prepare_sets(spark, spark.read.parquet(str(tmp_path / "weeks")), weights, str(tmp_path / "work"))
    assert all("/stage_input/" in f for f in table.inputFiles())
    assert {(r.split, r["count"]) for r in table.groupBy("split").count().collect()} == {("train", 96), ("test", 24)}


def test_scale_errors_unpivot_only_values_that_are_far_off(spark):
    found = find_scale_errors(_weeks(spark), ["ASA_APP", "ORDERS"], most=2.0)
    assert not re.search(r"hashpartitioning\(series_id#\d+, column_name#\d+, ", _plan(found))
    assert {(r.column_name, int(r.value)) for r in found.collect()} == {("asa_app", 1), ("orders", 1)}
