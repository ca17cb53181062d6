"""What became of delivered files: weeks revised since a run was trained, and files no longer needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark.columns import VALUE_COLUMNS
from mixspark.operators.snapshot import latest_files

FILE = ["SERIES_ID", "SOURCE_FILE"]
_TOTALS = {"ORDERS": "orders", "BRAND_SPEND": "spend"}


def file_weeks(rows: DataFrame) -> DataFrame:
    """One row per file and week: a digest of its different rows and the week's totals.

    Digests are equal if both weeks hold the same set of different values in ``VALUE_COLUMNS``.
    They are sums, not lists, so a week with many rows needs no memory. ``orders`` and ``spend``
    are the values that were loaded last, the greatest of several.
    """
    values = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in VALUE_COLUMNS])
    keyed = rows.where("WEEK_START is not null").select(*FILE, "WEEK_START", "LOAD_DT", *_TOTALS, values.alias("row"))
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct("LOAD_DT", c))).alias(c) for c in _TOTALS]
    different = keyed.groupBy(*FILE, "WEEK_START", "row").agg(*last)
    digest = F.struct(F.count("*"), F.bit_xor(F.xxhash64("row")), F.bit_xor(F.xxhash64(F.lit("second"), "row")))
    weeks = different.groupBy(*FILE, "WEEK_START").agg(digest.alias("digest"), *[F.max(c).alias(c) for c in _TOTALS])
    return weeks.select(*FILE, "WEEK_START", "digest", *[F.col(c)[c].alias(name) for c, name in _TOTALS.items()])


def revised_runs(model_input: DataFrame, run_inputs: DataFrame, train_tenths: int = 8) -> DataFrame:
    """For each run, how many of its training weeks the series' latest file has changed or dropped.

    The earliest ``train_tenths`` tenths of the weeks in a run's file are its training weeks.
    ``orders_then`` and ``orders_now`` (and the spend) add up the training weeks that both
    files have. A run whose file is gone has no weeks.
    """
    latest = latest_files(model_input)
    used = run_inputs.select(F.col("series_id").alias("SERIES_ID"), F.col("source_file").alias("SOURCE_FILE")).distinct()
    needed = model_input.join(used.union(latest.select(*FILE)).distinct(), FILE, "left_semi")
    weeks = file_weeks(needed)
    calendar = Window.partitionBy(*FILE)
    place = F.row_number().over(calendar.orderBy("WEEK_START"))
    n_train = F.floor(F.count("*").over(calendar) * train_tenths / 10)
    then = weeks.join(used, FILE, "left_semi").withColumns({"place": place, "n_train": n_train}).where("place <= n_train")
    now = weeks.join(latest, FILE, "left_semi").select("SERIES_ID", "WEEK_START", *[F.col(c).alias(f"{c}_now") for c in ("digest", *_TOTALS.values())])
    both = F.col("digest_now").isNotNull()
    revised = then.join(now, ["SERIES_ID", "WEEK_START"], "left").groupBy(*FILE).agg(
        F.count("*").alias("train_weeks"),
        F.count(F.when(~F.col("digest").eqNullSafe(F.col("digest_now")), 1)).alias("revised_weeks"),
        *[F.sum(F.when(both, F.col(c))).alias(f"{c}_then") for c in _TOTALS.values()],
        *[F.sum(f"{c}_now").alias(f"{c}_now") for c in _TOTALS.values()],
    )
    none = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    found = run_inputs.join(revised.withColumnsRenamed({"SERIES_ID": "series_id", "SOURCE_FILE": "source_file"}), ["series_id", "source_file"], "left")
    found = found.join(latest.toDF("series_id", "latest_file"), "series_id", "left")
    return found.select(
        "run_id", "series_id", "source_file", "latest_file", none("train_weeks", "bigint"), none("revised_weeks", "bigint"),
        *[none(f"orders_{when}", "decimal(38,0)") for when in ("then", "now")], *[none(f"spend_{when}", "decimal(38,2)") for when in ("then", "now")],
    )


def file_uses(model_input: DataFrame, run_inputs: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per delivered file: its rows and why it is kept, or ``superseded`` if nothing needs it.

    Files without a name stay (``unnamed``), as do each series' ``latest`` file and those that a
    finished run was ``modelled`` on.
    """
    files = model_input.groupBy(*FILE).agg(F.count("*").alias("rows"))
    latest = files.groupBy(F.col("SERIES_ID").alias("of")).agg(F.max("SOURCE_FILE").alias("latest"))
    finished = run_inputs.join(runs.where("status = 'FINISHED'").select("run_id"), "run_id", "left_semi")
    modelled = finished.select(F.col("series_id").alias("run_series"), F.col("source_file").alias("run_file"), F.lit(True).alias("modelled")).distinct()
    found = files.join(latest, F.col("SERIES_ID").eqNullSafe(F.col("of"))).join(
        modelled, F.col("SERIES_ID").eqNullSafe(F.col("run_series")) & (F.col("SOURCE_FILE") == F.col("run_file")), "left"
    )
    reason = (
        F.when(F.col("SOURCE_FILE").isNull(), "unnamed")
        .when(F.col("SOURCE_FILE") == F.col("latest"), "latest")
        .when(F.col("modelled"), "modelled")
        .otherwise("superseded")
    )
    return found.select(F.col("SERIES_ID").alias("series_id"), F.col("SOURCE_FILE").alias("source_file"), "rows", reason.alias("reason")).withColumn("archived", F.col("reason") == "superseded")
