"""Latest-snapshot selection and the chronological split on small built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from mixspark.columns import INPUT_SCHEMA
from mixspark.operators.prepare import chronological_split
from mixspark.operators.snapshot import latest_snapshot


def rows(series, files, weeks=1):
    out = []
    base = dt.date(2024, 1, 1)
    for f in files:
        for w in range(weeks):
            r = [None] * len(INPUT_SCHEMA.fields)
            r[0] = base + dt.timedelta(days=7 * w)
            r[-3] = dt.datetime(2024, 1, 1)
            r[-2] = f
            r[-1] = series
            out.append(tuple(r))
    return out


def test_latest_file_is_binary_greatest_and_nulls_never_match(spark):
    df = spark.createDataFrame(rows("s", ["f_9.csv", "f_10.csv", None]) + rows("t", [None]), INPUT_SCHEMA)
    got = latest_snapshot(df).select("SERIES_ID", "SOURCE_FILE").collect()
    assert [(r[0], r[1]) for r in got] == [("s", "f_9.csv")]
    assert latest_snapshot(spark.createDataFrame([], INPUT_SCHEMA)).count() == 0


def test_split_counts(spark):
    for n, train in [(1, 0), (4, 3), (5, 4), (345, 276)]:
        df = spark.createDataFrame(rows("s", ["f.csv"], weeks=n), INPUT_SCHEMA)
        got = chronological_split(df).where(F.col("split") == "train").count()
        assert got == train, n


def test_weight_literals_fail_on_missing_or_repeated_channels(spark, small_dir):
    import os

    import pytest

    from mixspark.columns import CHANNELS
    from mixspark.operators.prepare import weight_literals

    weights = spark.read.parquet(os.path.join(small_dir, "channel_weights.parquet"))
    got = weight_literals(weights, "default")
    assert list(got) == list(CHANNELS)
    assert all(abs(v - 1.0 / len(CHANNELS)) < 1e-12 for v in got.values())
    with pytest.raises(ValueError, match="liftoff_app"):
        weight_literals(weights, "legacy_2023")
    repeated = weights.unionByName(weights.where(F.col("channel") == CHANNELS[0]))
    with pytest.raises(ValueError, match=CHANNELS[0]):
        weight_literals(repeated, "default")
