"""Remove passages that repeat anywhere in a corpus, found by a count-min prefilter."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark.llm.bits import SLICE_BITS, collect_slices, is_set, pack
from mixspark.llm.words import Words, mix, text_bytes, text_slices

#: Words in the run that stands for a window in the sketch.
_ANCHOR = 8


def rolling(best: Callable, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` (a minimum or maximum) of each ``width`` consecutive values."""
    if len(x) < width:
        return x[:0]
    span = 1
    while span < width:
        step = min(span, width - span)
        x, span = best(x[:-step], x[step:]), span + step
    return x


def window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows with their anchors: the smallest hash of a short word run inside each window.

    Returns window hashes, their first words, each window's anchor hash, and the hash of
    every run in the texts that is the anchor of some window, once for each place.
    """
    hashes, at = words.ngrams(window)
    short = min(_ANCHOR, window)
    runs = np.full(len(words.hashes), np.iinfo(np.uint64).max)
    values, places = words.ngrams(short)
    runs[places] = values
    inside = window - short + 1
    lowest = rolling(np.minimum, runs, inside)
    covering = np.zeros(len(runs) + inside - 1, dtype=np.uint64)
    covering[at + inside - 1] = lowest[at]
    anchored = places[rolling(np.maximum, covering, inside)[places] == runs[places]]
    return hashes, at, lowest[at], runs[anchored]


def _cells(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A cell for each anchor in both rows of the sketch."""
    return anchors >> np.uint64(64 - bits), (mix(anchors) >> np.uint64(64 - bits)) + np.uint64(1 << bits)


def repeated_cells(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """Bits of the sketch cells that count at least two anchor places in all of ``docs``.

    Tasks send the cells that they count, two at most for each anchor; every slice of the
    sketch is added up in a task of its own, and only one bit per cell reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in text_slices(batches):
            held.append(window_anchors(Words(text_bytes(batch)), window)[3])
            size += len(held[-1])
            if size > 1 << 21:
                yield packed(np.concatenate(held))
                held, size = [], 0
        if size:
            yield packed(np.concatenate(held))

    def packed(anchors: np.ndarray) -> pa.RecordBatch:
        anchors, times = np.unique(anchors, return_counts=True)
        cells = np.sort(np.concatenate(_cells(np.repeat(anchors, np.minimum(times, 2)), bits)))
        slices, starts = np.unique(cells >> np.uint64(SLICE_BITS), return_index=True)
        parts = np.split((cells & np.uint64((1 << SLICE_BITS) - 1)).astype(np.uint32), starts[1:])
        return pa.RecordBatch.from_arrays([pa.array(slices.astype(np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())], names=["slice", "cells"])

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        times = np.zeros(1 << SLICE_BITS, dtype=np.uint8)
        for cells in group["cells"]:
            found, n = np.unique(np.frombuffer(cells, dtype=np.uint32), return_counts=True)
            times[found] = np.minimum(times[found] + np.minimum(n, 2), 2)
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "bits": [pack(times > 1)]})

    slices = docs.select("text").mapInArrow(count, "slice int, cells binary").groupBy("slice").applyInPandas(add_up, "slice int, bits binary")
    return collect_slices(slices, 2 << bits)


def _free_name(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in (*docs.columns, "window", "at", "times", "places")}
    while name in taken:
        name += "_"
    return name


def remove_repeats(docs: DataFrame, window: int = 35, max_sketch_bits: int = 28) -> DataFrame:
    """Remove each word of ``docs.text`` that lies in a repeated window of ``window`` words.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the kept words joined by one space);
    columns with these names are replaced. Words are parted by blanks and compared as they
    are. A window is repeated if its words start in a row anywhere else, in the same text or
    in another; all its places go, judged on the input. A null or empty text has no words and
    an empty ``kept_text``; a text shorter than the window stays whole.

    A first pass counts, in a count-min sketch, the anchors of all windows. Equal windows have
    equal anchors, so the count of an anchor is never below that of its window, and windows
    whose anchor counts once are done with. A second pass groups the rest exactly by a 64-bit
    hash of the window, at most one row for each text and different window. The sketch grows
    with the corpus up to two rows of ``2 ** max_sketch_bits`` bits (64 MB), which is the most
    that is broadcast; beyond that more windows reach the second pass, and none is lost.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    text_key, repeated_at = (_free_name(name, docs) for name in ("text_key", "repeated_at"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(np.clip(int(size // 10).bit_length(), SLICE_BITS, max_sketch_bits))
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = shared.value
        for batch in text_slices(batches):
            words = Words(text_bytes(batch))
            hashes, at, anchors, _ = window_anchors(words, window)
            first, second = _cells(anchors, bits)
            hit = np.flatnonzero(is_set(sketch, first) & is_set(sketch, second))
            text = words.text_of[at[hit]]
            _, one, times = np.unique(mix(hashes[hit] + text.astype(np.uint64)), return_index=True, return_counts=True)
            hit, text = hit[one], text[one]
            keys = batch.column(text_key).to_numpy()[text]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[hit].view(np.int64)), pa.array(keys), pa.array((at[hit] - words.first[text]).astype(np.int32)), pa.array(np.minimum(times, 2).astype(np.int32))], names=["window", text_key, "at", "times"])

    keyed = docs.withColumn(text_key, F.xxhash64("text"))
    found = keyed.select("text", text_key).mapInArrow(suspects, f"window long, {text_key} long, at int, times int")
    repeated = found.withColumn("places", F.sum("times").over(Window.partitionBy("window"))).where("places > 1")
    marks = repeated.groupBy(text_key).agg(F.collect_set("at").alias(repeated_at))
    marked = keyed.join(marks, text_key, "left").drop(text_key)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words(text_bytes(batch))
            marks = batch.column(repeated_at)
            texts = np.repeat(np.arange(batch.num_rows), np.nan_to_num(marks.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
            places = marks.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + words.first[texts]
            hashes, at = words.ngrams(window)
            # A mark stands for all places of its window in the same text.
            tagged = mix(hashes + words.text_of[at].astype(np.uint64))
            again = at[np.isin(tagged, tagged[np.searchsorted(at, places)])] if len(places) else places
            change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            change[again] += 1
            change[again + window] -= 1
            kept = np.cumsum(change)[:-1] == 0
            n_kept = np.bincount(words.text_of[kept], minlength=batch.num_rows)
            new = [pa.array(words.counts), pa.array(words.counts - n_kept), join_words(words, np.flatnonzero(kept), n_kept)]
            columns = [c for c in batch.schema.names if c != repeated_at]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *new], names=[*columns, "n_words", "n_removed", "kept_text"])

    return marked.mapInArrow(remove, docs.schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string"))


def join_words(words: Words, kept: np.ndarray, per_text: np.ndarray) -> pa.Array:
    """Texts of the words ``kept``, ``per_text`` words each, joined by one space."""
    buffer = words.buffer.copy()
    buffer[words.ends[kept]] = 0x20
    last = np.cumsum(per_text)[per_text > 0] - 1
    ends = words.ends[kept] + 1
    ends[last] -= 1
    change = np.zeros(len(buffer) + 1, dtype=np.int8)
    change[words.starts[kept]] += 1
    change[ends] -= 1
    sizes = np.concatenate([[0], np.cumsum(ends - words.starts[kept])])
    offsets = sizes[np.concatenate([[0], np.cumsum(per_text)])].astype(np.int32)
    data = buffer[np.cumsum(change[:-1], dtype=np.int8) > 0]
    return pa.StringArray.from_buffers(len(per_text), pa.py_buffer(offsets), pa.py_buffer(data))
