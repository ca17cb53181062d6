"""Bit arrays of bounded size that are built on Spark and sent to every task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BITS = 20
_WIDTH = 1 << SLICE_BITS >> 3


def collect_slices(slices: DataFrame, n_bits: int) -> np.ndarray:
    """Put rows ``slice, bits`` together; only the bits reach the driver, never the rows behind them."""
    array = np.zeros(n_bits >> 3, dtype=np.uint8)
    for row in slices.toLocalIterator():
        array[row["slice"] * _WIDTH : (row["slice"] + 1) * _WIDTH] = np.frombuffer(row["bits"], dtype=np.uint8)
    return array


def pack(cells: np.ndarray) -> bytes:
    """The bits of one slice, from a flag for each of its cells."""
    return np.packbits(cells).tobytes()


def is_set(array: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the bits at these places are set."""
    return (array[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & np.uint8(1) == 1


def width_for(count: int, most: int) -> int:
    """Binary logarithm of a size that leaves most of the array unset, ``most`` at the most."""
    return int(np.clip((16 * count).bit_length(), SLICE_BITS, most))


def key_filter(rows: DataFrame, key: str, bits: int) -> np.ndarray:
    """Bit array of the 64-bit keys in ``rows``: a key's last ``bits`` bits say which bit is set."""
    cells = rows.select(F.pmod(key, F.lit(1 << bits)).alias("cell")).distinct()

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        flags = np.zeros(1 << SLICE_BITS, dtype=bool)
        flags[group["cell"].to_numpy() & ((1 << SLICE_BITS) - 1)] = True
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "bits": [pack(flags)]})

    slices = cells.withColumn("slice", F.shiftright("cell", SLICE_BITS).cast("int")).groupBy("slice").applyInPandas(fill, "slice int, bits binary")
    return collect_slices(slices, 1 << bits)
