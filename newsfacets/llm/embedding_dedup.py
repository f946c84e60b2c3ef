"""Near-duplicate vectors by cosine, found through an inverted multi-index.

Each half of the vector has a codebook of its own; a vector's cell is the pair of its
nearest centres, so two small codebooks make a fine product grid.  Every vector is stored
in its own cell and also visits the next nearest cells, taken in order of the summed
distance (multi-sequence order).  How many it visits is set by the target recall, measured
on vectors turned by exactly the threshold angle, the hardest links there are.  Vectors
that meet in a cell are compared exactly; the components of these candidates are then
compared in full, so every link inside a component counts, found by the index or not.

Vectors of different lengths have no cosine.  Each length has cells of its own, and
codebooks of its own if it has vectors for more than one cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfacets.llm.groups import allowed, components, in_blocks, list_rows, per_block, spanning
from newsfacets.operators.common import stage
from newsfacets.sources.tables import table_path

# Vectors for each cell of the product grid, on average.
CELL_ROWS = 1000
# Largest codebook, and the vectors it is fitted on (the only sample taken here).
MAX_CENTRES = 4096
SAMPLE_ROWS = 20_000
# Rows of a group compared in one block.
BLOCK_ROWS = 1000


def _centres(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        near = np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        count = np.bincount(near, minlength=k)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def nearest_cells(unit: np.ndarray, books: list[np.ndarray], visits: int) -> np.ndarray:
    """The ``visits`` cells of the product grid nearest to each vector, nearest first.

    Of two lists of half distances in ascending order, the n smallest sums pair places i
    and j with (i + 1)(j + 1) <= n, so only those are formed.
    """
    k, half = len(books[0]), unit.shape[1] // 2
    visits = min(visits, k * k)
    top = min(k, visits)
    order, cost = [], []
    for part, book in zip((unit[:, :half], unit[:, half:]), books):
        d = (part ** 2).sum(1)[:, None] + (book ** 2).sum(1) - 2 * part @ book.T
        o = np.argsort(d, 1, kind="stable")[:, :top]
        order.append(o)
        cost.append(np.take_along_axis(d, o, 1))
    i, j = np.nonzero(np.outer(np.arange(1, top + 1), np.arange(1, top + 1)) <= visits)
    best = np.argsort(cost[0][:, i] + cost[1][:, j], 1, kind="stable")[:, :visits]
    return order[0][np.arange(len(unit))[:, None], i[best]] * k + order[1][np.arange(len(unit))[:, None], j[best]]


def centres_for(rows: int) -> int:
    """Centres of each of the two codebooks for ``rows`` vectors."""
    return int(min(max(round((rows / CELL_ROWS) ** 0.5), 1), MAX_CENTRES))


def fit_index(sample: np.ndarray, rows: int, threshold: float, recall: float) -> tuple[list[np.ndarray], int]:
    """Codebooks for ``rows`` vectors, and the cells to visit so that, of vectors at the
    threshold angle, at least ``recall`` of pairs meet in the cell of one of them."""
    rng = np.random.default_rng(0)
    k = min(centres_for(rows), len(sample))
    half = sample.shape[1] // 2
    books = [_centres(sample[:, :half], k, rng), _centres(sample[:, half:], k, rng)]
    query = sample[rng.choice(len(sample), min(len(sample), 2000), replace=False)]
    turn = rng.normal(size=query.shape)
    turn -= (turn * query).sum(1)[:, None] * query
    turn /= np.maximum(np.linalg.norm(turn, axis=1), 1e-12)[:, None]
    other = threshold * query + np.sqrt(1 - threshold ** 2) * turn
    visits = 1
    while visits < k * k:
        a, b = nearest_cells(query, books, visits), nearest_cells(other, books, visits)
        met = (a == b[:, :1]).any(1) | (b == a[:, :1]).any(1)
        if met.mean() >= recall:
            break
        visits = max(visits + 1, int(visits * 1.25))
    return books, min(visits, k * k)


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.9, recall: float = 0.99) -> DataFrame:
    """One row per row of ``vectors``: ``id_col``, ``n_links`` (other rows whose cosine with
    this one is at least ``threshold``), ``component_id`` (smallest id reachable by links)
    and ``kept`` (whether that is its own id).

    Null and zero vectors and vectors holding a null, NaN or infinity link with nothing;
    others link with vectors of their own length only.  Equal vectors are compared once and counted each;
    rows that repeat an id and a vector link with each other.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec"),
                          F.col(vector_col).cast("array<double>").alias("values"))
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda s, x: s + x * x))
    good = F.coalesce((F.size("values") > 0) & F.forall("values", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                      & (norm > 0) & (norm < float("inf")), F.lit(False))
    classes = stage(rows.where(good).groupBy("values").agg(F.min("vec").alias("vec"), F.count(F.lit(1)).alias("copies"))
                    .withColumn("row", F.monotonically_increasing_id()), "vectors")
    found = _links(classes, _indexes(classes, threshold, recall), threshold)
    lowest = (found.join(classes.select("row", "vec"), "row").groupBy("component")
              .agg(F.min("vec").alias("component_id")))
    solved = (classes.join(found.join(lowest, "component"), "row", "left")
              .select(F.col("values").alias("__values"), F.coalesce("component_id", "vec").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    solved = stage(solved, "vector_links")
    return (rows.withColumn("key", F.when(good, F.col("values")))
            .join(solved, F.col("key") == F.col("__values"), "left")
            .select(F.col("vec").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _indexes(classes: DataFrame, threshold: float, recall: float) -> dict[int, tuple[list[np.ndarray], int]]:
    """Codebooks and cells to visit for each length of vectors that needs more than one cell."""
    length = F.size("values")
    found = {}
    # A length needs thousands of vectors to get here, so there are few.
    for n, rows in classes.groupBy(length).count().where(F.col("count") > CELL_ROWS).collect():
        if centres_for(rows) == 1:
            continue
        share = min(1.0, SAMPLE_ROWS / rows)
        sample = (classes.where((length == n) & (F.pmod(F.xxhash64(F.lit("sample"), "row"), F.lit(1 << 30))
                                                 < int(share * (1 << 30)) + 1))
                  .select("values").limit(2 * SAMPLE_ROWS).toPandas()["values"])
        sample = np.stack(sample.to_numpy())
        found[n] = fit_index(sample / np.linalg.norm(sample, axis=1)[:, None], rows, threshold, recall)
    return found


def _links(classes: DataFrame, indexes: dict[int, tuple[list[np.ndarray], int]], threshold: float) -> DataFrame:
    """Per linked row: the vectors it links with, copies included, and its component."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                lengths = pc.list_value_length(part.column("values")).to_numpy()
                for length in np.unique(lengths).tolist():
                    yield placed(part.filter(pa.array(lengths == length)), length)

    def placed(part: pa.RecordBatch, length: int) -> pa.RecordBatch:
        unit = list_rows(part.column("values"), np.float64)
        unit = unit / np.linalg.norm(unit, axis=1)[:, None]
        cells = nearest_cells(unit, *indexes[length]) if length in indexes else np.zeros((len(unit), 1), np.int64)
        n = cells.shape[1]
        values = pa.array(np.repeat(unit.astype(np.float32), n, 0).ravel())
        return pa.RecordBatch.from_arrays(
            [pa.array(cells.ravel().astype(np.int64) + length * MAX_CENTRES ** 2), pa.array(np.repeat(part.column("row").to_numpy(), n)),
             pa.array(np.tile(np.arange(n) == 0, len(unit)).astype(np.int32)),
             pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, length, np.int32)), values)],
            names=["cell", "row", "home", "unit"])

    # Single precision narrows the candidates; the margin covers its rounding.
    margin = threshold - 1e-4

    def candidates(table: pa.Table) -> list[np.ndarray] | None:
        unit, home = list_rows(table.column("unit"), np.float32), table.column("home").to_numpy() > 0
        row, side = table.column("row").to_numpy(), table.column("side").to_numpy()
        at = np.flatnonzero(home)
        if not len(at):
            return None
        near = unit[at] @ unit.T >= margin
        near[np.arange(len(at)), at] = False
        # Most rows of a cell are close to none, so the links are worked out among the others only.
        some = near.any(0)
        some[at] |= near.any(1)
        row, side, inside = row[some], side[some], home[some]
        close = np.zeros((len(row), len(row)), bool)
        close[inside] = near[some[at]][:, some] & ((side[inside][:, None] != side) | (side[inside][:, None] == 2))
        return list(spanning(row, close)) if close.any() else None

    def exact(table: pa.Table) -> list[np.ndarray] | None:
        values = list_rows(table.column("values"), np.float64)
        unit = values / np.linalg.norm(values, axis=1)[:, None]
        row, copies = table.column("row").to_numpy(), table.column("copies").to_numpy()
        close = (unit @ unit.T >= threshold) & allowed(table.column("side").to_numpy())
        if not close.any():
            return None
        a, b = spanning(row, close)
        links = (close | close.T) @ copies
        return [np.concatenate([row, a]), np.concatenate([np.full(len(row), -1), b]),
                np.concatenate([links, np.zeros(len(a), np.int64)])]

    visiting = classes.select("row", "values").mapInArrow(visit, "cell long, row long, home int, unit array<float>")
    met = per_block(in_blocks(stage(visiting, "cells"), "cell", "row", F.lit(1), BLOCK_ROWS * 4), candidates, "a long, b long")
    groups = components(met).select(F.col("id").alias("row"), F.col("component").alias("near"))
    members = stage(classes.join(groups, "row"), "near_vectors")
    found = stage(per_block(in_blocks(members, "near", "row", F.lit(1), BLOCK_ROWS), exact, "row long, other long, links long"),
                  "exact_links")
    linked = components(found.where("other >= 0").select(F.col("row").alias("a"), F.col("other").alias("b")))
    return (found.groupBy("row").agg(F.sum("links").alias("links"))
            .join(linked.select(F.col("id").alias("row"), "component"), "row"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links, component and keeper of every vector of the embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
