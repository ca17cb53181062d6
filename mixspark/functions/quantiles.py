"""Exact quantiles of groups of bounded size, by one sort of each group's values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_values(column: Column | str) -> Column:
    """Aggregate: the group's values that are not null, in ascending order."""
    return F.sort_array(F.collect_list(column))


def quantile(values: Column, q: float) -> Column:
    """Quantile ``q`` of a sorted array, with linear interpolation; null for an empty one."""
    place = (F.size(values) - 1) * F.lit(q)
    low, high = (F.get(values, side(place).cast("int")) for side in (F.floor, F.ceil))
    return low + (high - low) * (place - F.floor(place))
