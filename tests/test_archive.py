"""The input table and its archive together always hold every delivered row once."""

import os

import pytest
from pyspark.sql import functions as F

from mixspark.columns import INPUT_COLUMNS
from mixspark.operators.snapshot import latest_snapshot
from mixspark.sources.archive import ArchivedInput


def counted(df):
    return df.groupBy(*INPUT_COLUMNS).count()


def same(a, b):
    return counted(a).exceptAll(counted(b)).isEmpty() and counted(b).exceptAll(counted(a)).isEmpty()


def test_superseded_files_move_once(spark, odd_dir, tmp_path):
    read = lambda name: spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
    delivered, run_inputs, runs = read("model_input"), read("run_inputs"), read("runs")
    table = ArchivedInput(spark, str(tmp_path / "input"))
    with pytest.raises(ValueError, match="no input table"):
        table.current()
    table.store(delivered.withColumn("archived", F.lit(False)))
    # A move that stopped before its commit leaves a folder that nobody reads.
    delivered.withColumn("archived", F.lit(True)).write.partitionBy("archived").parquet(f"{table.root}/version=v1-stopped")
    assert same(table.current(), delivered) and table.archive().isEmpty()

    uses = table.archive_superseded(run_inputs, runs)
    moved = table.archive()
    assert uses.where("archived").agg(F.sum("rows")).first()[0] == moved.count() > 0
    assert same(table.current().union(moved), delivered)
    assert same(latest_snapshot(table.current()), latest_snapshot(delivered.select(*INPUT_COLUMNS)))

    assert table.archive_superseded(run_inputs, runs).where("archived").isEmpty()
    assert same(table.archive(), moved)
