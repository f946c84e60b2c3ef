"""Column expressions over feedback series: file-name keys and slice arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsfacets.sources.tables import N_SLICES, SLICE_COLUMNS


def platform_of(file_name: Column) -> Column:
    """Platform of a ``{Platform}_{Topic}.csv`` file name: the text before the first ``_``."""
    return F.substring_index(file_name, "_", 1)


def topic_of(file_name: Column) -> Column:
    """Topic of a ``{Platform}_{Topic}.csv`` file name, as written (``Economy``)."""
    return F.regexp_extract(file_name, r"^[^_]*_(.*)\.csv$", 1)


def levels(prefix: str = "TS", n: int = N_SLICES) -> Column:
    """The slice columns TS1..TSn as one array, values as stored."""
    return F.array(*[F.col(f"{prefix}{i}") for i in range(1, n + 1)])


def sentinel_as_zero(c: Column) -> Column:
    """The level with the not-measured sentinel -1 read as 0; null stays null."""
    return F.when(c == -1, F.lit(0)).otherwise(c)


def mean_first_slices(n_slices: int, columns: list[str] | None = None) -> Column:
    """Mean of the first ``n_slices`` slice levels, -1 counting as 0 but staying in the divisor.

    Other negatives count as they are; a null among the summed slices makes the mean null.
    """
    cols = columns if columns is not None else SLICE_COLUMNS
    if n_slices < 1 or n_slices > len(cols):
        raise ValueError(f"n_slices must be within 1..{len(cols)}, got {n_slices}")
    total = sentinel_as_zero(F.col(cols[0]))
    for name in cols[1:n_slices]:
        total = total + sentinel_as_zero(F.col(name))
    return total / F.lit(float(n_slices))


def mean_of_levels(levels: Column, n_slices: Column) -> Column:
    """``mean_first_slices`` for an array of levels: the sum of its first ``n_slices`` over their number."""
    total = F.aggregate(F.slice(levels, F.lit(1), n_slices), F.lit(0).cast("long"), lambda s, x: s + sentinel_as_zero(x))
    return total / n_slices.cast("double")
