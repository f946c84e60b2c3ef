"""Near-duplicate documents by the Jaccard similarity of their word shingles, found with a
chosen-path join.

Each distinct text has min-hashes of its shingle set.  A run puts every text into the
bucket of one of its min-hashes; buckets that are too large are split again, each by a few
min-hashes sampled for that bucket, so texts that share only a common passage part and
similar texts stay together.  Texts of small buckets are compared by their min-hashes, and
runs are repeated until a pair at the threshold is found with the target recall.  The
components of these candidates are then compared on their whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfacets.llm.groups import allowed, components, in_blocks, list_rows, per_block, spanning
from newsfacets.llm.words import shingles, slices, squeezed, words
from newsfacets.operators.common import materialize_small, maybe_broadcast, stage
from newsfacets.sources.tables import table_path

THRESHOLD = 0.8
RECALL = 0.999
MIN_HASHES = 64
# Texts of a bucket compared at once, and how often a larger bucket is split.
BUCKET_ROWS = 512
SPLITS = 3
# Shingles held by one part of a group while whole sets are compared.
BLOCK_SHINGLES = 400_000
# Columns of the text-by-shingle matrix built at a time.
SLAB = 4096
# Largest table of candidate texts sent to all executors.
BROADCAST_TEXTS = 1_000_000


def runs_for(recall: float, threshold: float, splits: int) -> int:
    """Runs that find a pair of similarity ``threshold`` with probability ``recall``, were its
    bucket split ``splits`` times, each time by one min-hash or, a quarter of the time, two."""
    lost = 0.0
    for _ in range(splits):
        one = 1 - threshold + threshold * lost
        lost = 0.75 * one + 0.25 * one * one
    return min(MIN_HASHES, math.ceil(math.log(1 - recall) / math.log(1 - threshold * (1 - lost))))


def min_hashes(hashes: np.ndarray, starts: np.ndarray, n: int = MIN_HASHES) -> np.ndarray:
    """The smallest value of each of ``n`` hash functions over each non-empty shingle set."""
    rng = np.random.default_rng(7)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    factors = rng.integers(0, 1 << 31, n).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    masks = rng.integers(0, 1 << 32, n).astype(np.uint32)
    out = np.empty((len(starts), n), np.uint32)
    for k in range(n):
        out[:, k] = np.minimum.reduceat((low ^ masks[k]) * factors[k], starts)
    return out


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            _, hashes, _, _, first = words(part.column("text"))
            sets, starts = shingles(hashes, first)
            full = np.diff(starts) > 0
            mins = np.zeros((part.num_rows, MIN_HASHES), np.uint32)
            if full.any():
                mins[full] = min_hashes(sets, starts[:-1][full])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("key"), pa.array(np.diff(starts)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(mins) + 1, dtype=np.int32) * MIN_HASHES),
                                          pa.array(mins.ravel().view(np.int32)))],
                names=["id", "key", "n", "mins"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            _, hashes, _, _, first = words(part.column("text"))
            sets, starts = shingles(hashes, first)
            each = [np.unique(sets[a:b]) for a, b in zip(starts, starts[1:])]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in each])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("row", "near", "copies")), pa.array(np.diff(ends).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(each).view(np.int64)))],
                names=["row", "near", "copies", "size", "shingles"])


def shared_shingles(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """For n sets given as (owner, value) entries, the size of each pair's intersection."""
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.cumsum(new & common)[common] - 1
    out = np.zeros((n, n), np.float32)
    cuts = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + SLAB, SLAB))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        slab = np.zeros((n, min(SLAB, int(column[b - 1]) - k * SLAB + 1) if b > a else 0), np.float32)
        slab[owner[a:b], column[a:b] - k * SLAB] = 1
        out += slab @ slab.T
    return out


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                    recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_links`` (other documents whose shingle sets
    have at least ``threshold`` of their union in common with this one's), ``component_id``
    (smallest id reachable by links), ``kept`` (whether that is its own id) and ``text_key``
    (digest of its words).

    Shingles are runs of five words; a shorter text is one shingle.  Documents with the same
    words are copies: they are compared once and counted each.  Null texts count as empty,
    and texts without words are copies of each other.  Rows that repeat an id and a text
    link with each other; rows without an id are compared like others.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.md5(F.trim(squeezed(F.col(text_col)))).alias("key"))
    signed = stage(rows.mapInArrow(_signed, "id long, key string, n long, mins array<int>"), "signed")
    texts = stage(signed.groupBy("key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                            F.first("n").alias("n"), F.first("mins").alias("mins"))
                  .withColumn("row", F.monotonically_increasing_id()), "texts")
    found = _links(rows, texts, _candidates(texts.where("n > 0"), threshold, recall), threshold)
    lowest = found.join(texts.select("row", "id"), "row").groupBy("component").agg(F.min("id").alias("component_id"))
    linked = (texts.select("key", "row", "id", "copies").join(found.join(lowest, "component"), "row", "left")
              .where("links is not null or copies > 1")
              .select("key", F.coalesce("component_id", "id").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (signed.select("id", "key").join(stage(linked, "text_links"), "key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"), F.col("key").alias("text_key"))
            .select(id_col, "n_links", "component_id", F.col(id_col).eqNullSafe(F.col("component_id")).alias("kept"),
                    "text_key"))


def _candidates(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links (a, b) that connect all texts whose min-hashes look similar."""
    child = lambda path, k: F.xxhash64(path, k, F.element_at("mins", k + 1))
    level = stage(texts.select("row", F.explode(F.array(*[
        child(F.lit("run"), F.lit(r)) for r in range(runs_for(recall, threshold, SPLITS))])).alias("path")), "paths")
    buckets = []
    for _ in range(SPLITS):
        large = stage(level.groupBy("path").count().where(F.col("count") > BUCKET_ROWS).select("path"), "large")
        if large.isEmpty():
            break
        buckets.append(level.join(large, "path", "left_anti"))
        pick = [F.pmod(F.xxhash64("path", F.lit(j)), F.lit(MIN_HASHES)).cast("int") for j in (0, 1)]
        again = F.pmod(F.xxhash64("path", F.lit("again")), F.lit(4)) == 0
        # Only texts of large buckets need their min-hashes again; few of them are looked up where those lie.
        crowded, few = materialize_small(level.join(large, "path"), BROADCAST_TEXTS)
        level = stage(texts.select("row", "mins").join(maybe_broadcast(crowded, few), "row")
                      .select("row", F.explode(F.when(again, F.array(*[child(F.col("path"), k) for k in pick]))
                                               .otherwise(F.array(child(F.col("path"), pick[0])))).alias("path")), "paths")
    buckets.append(level)
    # Four standard deviations below the threshold: an estimate this low rules a link out.
    least = (threshold - 4 * math.sqrt(threshold * (1 - threshold) / MIN_HASHES)) * MIN_HASHES

    def alike(table: pa.Table) -> list[np.ndarray] | None:
        mins, n = list_rows(table.column("mins"), np.int32), table.num_rows
        same = np.zeros((n, n), np.uint8)
        for k in range(MIN_HASHES):
            same += mins[:, k, None] == mins[None, :, k]
        close = (same >= least) & allowed(table.column("side").to_numpy())
        return list(spanning(table.column("row").to_numpy(), close)) if close.any() else None

    met = in_blocks(reduce(DataFrame.unionByName, buckets), "path", "row", F.lit(1), BUCKET_ROWS)
    return per_block(met.join(texts.select("row", "mins"), "row"), alike, "a long, b long")


def _links(rows: DataFrame, texts: DataFrame, candidates: DataFrame, threshold: float) -> DataFrame:
    """Per linked text: the documents it links with, copies included, and its component."""
    groups = components(candidates).select(F.col("id").alias("row"), F.col("component").alias("near"))
    members, small = materialize_small(texts.join(groups, "row").select("key", F.col("id").alias("first"), "row", "near",
                                                                        "copies"), BROADCAST_TEXTS)
    whole = (rows.join(maybe_broadcast(members, small), "key").where(F.col("id").eqNullSafe(F.col("first")))
             .select("row", "near", "copies", "text")
             .mapInArrow(_shingled, "row long, near long, copies long, size long, shingles array<long>")
             .dropDuplicates(["row"]))

    def exact(table: pa.Table) -> list[np.ndarray] | None:
        row, copies, size = (table.column(c).to_numpy() for c in ("row", "copies", "size"))
        values = table.column("shingles").combine_chunks().flatten().to_numpy()
        both = shared_shingles(np.repeat(np.arange(len(row)), size), values, len(row))
        close = (both >= (threshold - 1e-9) * (size[:, None] + size - both)) & allowed(table.column("side").to_numpy())
        if not close.any():
            return None
        a, b = spanning(row, close)
        return [np.concatenate([row, a]), np.concatenate([np.full(len(row), -1), b]),
                np.concatenate([(close | close.T) @ copies, np.zeros(len(a), np.int64)])]

    blocks = in_blocks(stage(whole, "shingle_sets"), "near", "row", F.col("size"), BLOCK_SHINGLES)
    found = stage(per_block(blocks, exact, "row long, other long, links long").where("links > 0 or other >= 0"),
                  "exact_links")
    linked = components(found.where("other >= 0").select(F.col("row").alias("a"), F.col("other").alias("b")))
    return (found.groupBy("row").agg(F.sum("links").alias("links"))
            .join(linked.select(F.col("id").alias("row"), "component"), "row"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps: one document of each component.

    The ids and digests of the others are looked up where the texts lie, so texts move only
    when there are too many of them to send to all executors."""
    dropped, small = materialize_small(near_duplicates(docs, id_col, text_col).where(~F.col("kept"))
                                       .select(F.col(id_col).alias("id"), F.col("text_key").alias("key")).distinct(),
                                       BROADCAST_TEXTS)
    return (docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"),
                        F.md5(F.trim(squeezed(F.col(text_col)))).alias("key"))
            .join(maybe_broadcast(dropped, small), ["id", "key"], "left_anti").select("row.*"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links, component and keeper of every document of the documents table."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents"))).drop("text_key")
