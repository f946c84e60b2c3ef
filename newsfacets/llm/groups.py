"""Links within groups and the components they form, for all near-duplicate operators.

Candidate groups (cells, buckets, components) can hold any share of the rows.  A group is
never gathered whole: its rows are dealt into blocks of bounded size, every pair of rows
meets in exactly one block, and a block hands on sums and spanning links, not its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfacets.operators.common import stage


def in_blocks(members: DataFrame, group: str, row: str, weight: Column, limit: int) -> DataFrame:
    """``members`` dealt into blocks of about ``2 * limit`` weight for comparing all rows of a group.

    A group of total weight w has c = ceil(w / limit) parts; part i meets part j in block
    (i, j), so each row goes to c blocks.  Adds ``block`` (the block's key) and ``side``: 0
    and 1 for the two parts, which are compared with each other, and 2 in the block of one
    part with itself.  A group of one row is left out.  The parts of a large group are
    counted before any row moves, and only groups of several parts are looked up.
    """
    sizes = stage(members.groupBy(group).agg(F.sum(weight).alias("__w"), F.count(F.lit(1)).alias("__n"))
                  .where(F.col("__n") > 1)
                  .select(F.col(group).alias("__g"), F.ceil(F.col("__w") / limit).cast("int").alias("__c")), "groups")
    rows = members.join(sizes, F.col(group) == F.col("__g"))
    part = F.pmod(F.xxhash64(F.lit("part"), row), F.col("__c")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("__c") - 1)).alias("__j")
    rows = rows.select("*", part.alias("__i")).select("*", other)
    low, high = F.least("__i", "__j"), F.greatest("__i", "__j")
    return (rows.withColumn("block", F.xxhash64(group, low, high))
            .withColumn("side", F.when(F.col("__i") == F.col("__j"), 2)
                        .when(F.col("__i") < F.col("__j"), 0).otherwise(1).cast("int"))
            .drop("__g", "__c", "__i", "__j"))


def per_block(blocks: DataFrame, solve: Callable[[pa.Table], list[np.ndarray] | None], schema: str) -> DataFrame:
    """Run ``solve`` on the rows of each ``block``; it returns one array per column of ``schema``.

    Blocks are small and many, so a task sorts its rows by block and walks through them
    instead of starting a Python call per group.
    """
    names = [field.split()[0] for field in schema.split(",")]
    types = [{"long": pa.int64(), "int": pa.int32()}[field.split()[1]] for field in schema.split(",")]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        last = None
        found: list[list[np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*found)]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        def take(pieces: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(pieces).combine_chunks()
            if table.num_rows > 1 and (got := solve(table)) is not None:
                found.append(got)

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if rest and keys[a] != last:
                    take(rest)
                    rest = []
                rest.append(batch.slice(a, b - a))
                last = keys[a]
            if found:
                yield packed()
        if rest:
            take(rest)
        if found:
            yield packed()

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(walk, schema)


def list_rows(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype).reshape(len(column), -1)


def allowed(side: np.ndarray) -> np.ndarray:
    """Which pairs of a block's rows are compared there: row i < j, of different parts or of one part alone."""
    return np.triu((side[:, None] != side[None, :]) | (side[:, None] == 2), 1)


def spanning(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect the same rows as the matrix ``linked``, fewer than there are rows."""
    both = linked | linked.T
    i, j = np.nonzero(both)
    label = np.arange(len(ids))
    if len(i):
        starts = np.flatnonzero(np.concatenate([[True], i[1:] != i[:-1]]))
        rows = i[starts]
        while True:
            new = label.copy()
            new[rows] = np.minimum(label[rows], np.minimum.reduceat(label[j], starts))
            new = new[new]
            if (new == label).all():
                break
            label = new
    far = label != np.arange(len(ids))
    return ids[far], ids[label[far]]


def components(links: DataFrame) -> DataFrame:
    """The component of every row named by a link (a, b): ``id`` and ``component``, its smallest id.

    Large-star and small-star steps hang rows below the smallest row they are linked to
    until every row but the smallest has that one link only, which takes a number of steps
    that grows with the logarithm of the component.  Each step is written to the shared
    folder.  The smallest neighbours are a table of their own, so the join may split a row
    with very many links over tasks.
    """
    stars = stage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "links")
    while not _only_stars(stars):
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stage(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
        large = stage(both.join(least, "u").where("v > u")
                      .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "large")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))))
        stars = stage(small.distinct(), "stars")
    return (stars.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .unionByName(stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()))


def _only_stars(stars: DataFrame) -> bool:
    """Whether each row has either one link downwards or links upwards only."""
    ends = (stars.select(F.col("u").alias("x"), F.lit(1).alias("down"), F.lit(0).alias("up"))
            .unionByName(stars.select(F.col("v").alias("x"), F.lit(0).alias("down"), F.lit(1).alias("up"))))
    return (ends.groupBy("x").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
            .where("down > 1 or (down = 1 and up = 1)").isEmpty())
