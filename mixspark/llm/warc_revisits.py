"""Resolve not-modified revisit records of a web archive to the full response they repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a not-modified answer may update in the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary", "last-modified")


def canonical_url(url: Column) -> Column:
    """Url key: no scheme, ``www.``, fragment, ``utm_`` parameters or last slash; host in lower case."""
    bare = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[wW]{3}\.)?|#.*$", "")
    bare = F.regexp_replace(bare, r"(?<=[?&])utm_[^&]*(?:&|$)", "")
    host = F.regexp_extract(bare, r"^[^/?]*", 0)
    return F.regexp_replace(F.concat(F.lower(host), F.substr(bare, F.length(host) + 1)), r"[?&/]+$", "")


def _lower_keys(headers: Column) -> Column:
    """Headers by name in lower case; of several spellings of a name the greatest value stays."""
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    value = lambda name: F.array_max(F.map_values(F.map_filter(headers, lambda k, _: F.lower(k) == name)))
    return F.coalesce(F.map_from_arrays(names, F.transform(names, value)), F.create_map().cast("map<string,string>"))


def _once(records: DataFrame) -> DataFrame:
    """One record of each type and ``record_id``: of several the latest captured, then the greatest url and headers."""
    order = [F.desc_nulls_last("at"), F.desc_nulls_last("url"), F.desc(F.array_sort(F.map_entries("h")))]
    return records.withColumn("place", F.row_number().over(Window.partitionBy("record_id", "full").orderBy(*order))).where("place = 1").drop("place")


def resolve_revisits(records: DataFrame, bucket: str = "hour") -> DataFrame:
    """One row for each revisit record, with the response it stands for.

    ``records`` has ``record_id`` (repeated ones of a type count once, the latest captured), ``type`` (``response`` or ``revisit``; others are
    ignored), ``url``, ``captured_at``, ``headers`` (map) and ``body``. A revisit belongs to
    the latest response of its canonical url captured strictly before it (of equal times the
    largest ``record_id``). ``status`` is then ``resolved`` if no validator contradicts it:
    ``etag``, or ``last-modified`` where either side lacks an ``etag``; otherwise
    ``validator_mismatch``. Without an earlier response, a url or a time it is ``no_response``.
    A resolved row has ``response_id``, the response's ``body`` and its headers, updated by
    those that a not-modified answer may change; the others have nulls there.

    The as-of join first looks within one url and time bucket, then at one latest response
    for each earlier bucket, so a url that holds much of the archive is spread over its
    buckets. Bodies are fetched last, by ``record_id``; the windows carry validators only.
    """
    full, at, h = F.col("type").eqNullSafe("response").alias("full"), F.col("captured_at").alias("at"), _lower_keys(F.col("headers")).alias("h")
    slim = _once(records.where("type in ('response', 'revisit')").select("record_id", full, "url", at, h))
    slim = slim.withColumn("key", canonical_url(F.col("url"))).drop("url")
    slim = slim.withColumn("bucket", F.date_trunc(bucket, "at")).withColumn(
        "candidate", F.when(F.col("full"), F.struct("at", "record_id", F.col("h")["etag"].alias("etag"), F.col("h")["last-modified"].alias("modified")))
    )
    dated = slim.where("key is not null and at is not null")
    # Within a bucket: at equal times revisits come first, so a response is always earlier.
    within = Window.partitionBy("key", "bucket").orderBy("at", "full", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    near = dated.withColumn("near", F.last("candidate", ignorenulls=True).over(within)).where("not full").select("record_id", "key", "bucket", "h", "near")
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    latest = dated.groupBy("key", "bucket").agg(F.max("candidate").alias("newest"))
    latest = latest.select("key", "bucket", F.last("newest", ignorenulls=True).over(before).alias("far")).where("far is not null")
    found = near.join(latest, ["key", "bucket"], "left").withColumn("match", F.coalesce("near", "far"))

    undated = slim.where("not full and (key is null or at is null)").select("record_id", "h", F.lit(None).cast(found.schema["match"].dataType).alias("match"))
    found = found.select("record_id", "h", "match").union(undated)
    same = F.coalesce(F.col("h")["etag"] == F.col("match.etag"), F.col("h")["last-modified"] == F.col("match.modified"), F.lit(True))
    status = F.when(F.col("match").isNull(), "no_response").when(same, "resolved").otherwise("validator_mismatch")
    found = found.withColumn("status", status).withColumn("response_id", F.when(F.col("status") == "resolved", F.col("match.record_id")))

    responses = _once(records.where("type = 'response'").select("record_id", full, "url", at, h, "body"))
    responses = responses.select(F.col("record_id").alias("response_id"), F.col("h").alias("stored"), "body")
    update = F.map_filter("h", lambda k, _: k.isin(*UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.array_contains(F.map_keys(update), k)), update)
    return found.join(responses, "response_id", "left").select("record_id", "status", "response_id", F.when(F.col("status") == "resolved", merged).alias("headers"), "body")
