"""Allow or block urls by host and path rules held in a sorted digest array."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTIONS = ("allow", "block")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


_LOWER = {c: c + 32 for c in range(0x41, 0x5B)}


def _save_array(rules: list[tuple[str, str]]) -> dict[str, np.ndarray]:
    """Digests in order, and where each rule's text and action stand."""
    best: dict[bytes, str] = {}
    for rule, action in rules:
        if action not in ACTIONS:
            raise ValueError(f"rule {rule!r}: unknown action {action!r}")
        best[rule.encode()] = max(action, best.get(rule.encode(), action))
    texts = sorted(best, key=xxhash.xxh64_intdigest)
    return {
        "digests": np.array([xxhash.xxh64_intdigest(t) for t in texts], dtype=np.uint64),
        "offsets": np.cumsum([0, *map(len, texts)], dtype=np.int64),
        "strings": np.frombuffer(b"".join(texts), dtype=np.uint8),
        "actions": np.array([ACTIONS.index(best[t]) for t in texts], dtype=np.uint8),
    }


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", max_rules: int = 5_000_000) -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``pages``, judged by its column ``url``.

    ``rules`` has ``rule`` (a host followed by the start of a path, such as ``example.org/es/``)
    and ``action`` (``allow`` or ``block``). A rule fits its host and all subdomains; the
    longest fitting rule wins, and of equal rules a blocking one. A url that no rule fits gets
    ``default`` and a null rule; so does a null or malformed url. Null rules are ignored.
    Columns of ``pages`` with the names of the new ones are replaced.

    The rules' 64-bit digests are sorted into an array that Spark copies to every executor and
    workers map into memory. Each url's candidate rules are found in it by binary search, and
    the stored text of a hit is compared in full. Longer rule lists are split by digest into
    arrays of about ``max_rules`` rules, which are asked one after the other without a shuffle.
    """
    spark = pages.sparkSession
    rules = rules.where("rule is not null").select("rule", "action").distinct()
    parts = max(1, -(-rules.count() // max_rules))
    added = [f for f in (T.StructField(n, T.StringType()) for n in ("host", "path", "rule", "verdict"))]
    judged = pages.drop("host", "path", "rule", "verdict")
    schema = T.StructType([*judged.schema.fields, *added])
    judged = judged.withColumns({"host": F.lit(None).cast("string"), "path": F.lit(None).cast("string"), "rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    for part in range(parts):
        rows = rules.where(F.pmod(F.xxhash64("rule"), F.lit(parts)) == part).collect()
        token = uuid.uuid4().hex
        folder = os.path.join(SparkFiles.getRootDirectory(), token)
        os.makedirs(folder)
        arrays = _save_array([(r.rule, r.action) for r in rows])
        lengths = sorted({len(r.rule) - len(r.rule.partition("/")[0]) for r in rows})
        longest_host = max((len(r.rule.partition("/")[0]) for r in rows), default=0)
        for name, array in arrays.items():
            np.save(os.path.join(folder, f"{token}-{name}.npy"), array)
            spark.sparkContext.addFile(os.path.join(folder, f"{token}-{name}.npy"))
        judged = judged.mapInArrow(_prober(token, lengths, longest_host), schema)
    return judged


def _prober(token: str, lengths: list[int], longest_host: int):
    """Task code: look up each url's hosts, up to the longest that rules have, and path starts of their lengths."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, offsets, strings, actions = (np.load(SparkFiles.get(f"{token}-{n}.npy"), mmap_mode="r") for n in ("digests", "offsets", "strings", "actions"))
        for batch in batches:
            found = [split_url(u) for u in batch.column("url").to_pylist()]
            keys: list[bytes] = []
            owner: list[int] = []
            for i, (host, path) in enumerate(found):
                starts = [path[:n] for n in lengths if n <= len(path)]
                if len(host) > longest_host:
                    host = host[-longest_host - 1 :].partition(".")[2]
                while host:
                    keys += [(host + s).encode() for s in starts]
                    owner += [i] * len(starts)
                    host = host.partition(".")[2]
            wanted = np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), np.uint64, len(keys))
            at = np.searchsorted(digests, wanted)
            rule, verdict = (batch.column(n).to_pylist() for n in ("rule", "verdict"))
            for k in np.flatnonzero(digests[np.minimum(at, len(digests) - 1)] == wanted) if len(digests) else ():
                i, j, key = owner[k], at[k], keys[k]
                while j < len(digests) and digests[j] == wanted[k]:
                    if bytes(strings[offsets[j] : offsets[j + 1]]) == key and (rule[i] is None or len(key) > len(rule[i].encode())):
                        rule[i], verdict[i] = key.decode(), ACTIONS[actions[j]]
                    j += 1
            new = {"host": [h for h, _ in found], "path": [p for _, p in found], "rule": rule, "verdict": verdict}
            yield pa.RecordBatch.from_arrays([pa.array(new[n], pa.string()) if n in new else batch.column(n) for n in batch.schema.names], names=batch.schema.names)

    return probe
