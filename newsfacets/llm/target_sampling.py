"""Importance resampling: draw the documents whose words are most like those of a target text.

Documents and target texts are compared by hashed counts of their word runs.  A bucket's gain
is the log of how much more common it is in the target; a document's weight is the sum over
its features.  Adding Gumbel noise to the weights and taking the highest scores draws without
replacement in proportion to the likelihood ratio.

Corpora repeat many lines, and no word spans two of them.  So texts are cut into lines, the
features of each distinct line are found once and counted as often as the line occurs, and
only runs of words that go on over a line's end are found text by text.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfacets.llm.words import slices
from newsfacets.operators.common import numbered, stage
from newsfacets.sources.tables import table_path

BUCKETS = 10_000
NGRAM_WORDS = 1
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

# Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z.
TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def word_runs(words: list[bytes], size: int) -> list[bytes]:
    """All runs of 1 to ``size`` consecutive words, joined by a space."""
    runs = list(words)
    for n in range(2, size + 1):
        runs += map(b" ".join, zip(*(words[k:] for k in range(n))))
    return runs


def buckets_of(features: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, features), np.int64, len(features)) % buckets


def runs_over_line_ends(lines: list[list[bytes]], size: int) -> list[bytes]:
    """The runs of 2 to ``size`` words that have words of several lines."""
    words = [w for line in lines for w in line]
    line = [k for k, of in enumerate(lines) for _ in of]
    return [b" ".join(words[k:k + n]) for n in range(2, size + 1) for k in range(len(words) - n + 1)
            if line[k] != line[k + n - 1]]


def _texts(docs: DataFrame, text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def _documents(docs: DataFrame, id_col: str, text_col: str, size: int, buckets: int) -> DataFrame:
    """One row per row of ``docs``: its number ``row``, ``id``, its distinct lines' digests as
    ``lines`` with their ``times``, and the buckets of the runs over line ends as ``joints``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text"):
                lines, times, joints = [], [], []
                for text in part.column("text").to_pylist():
                    own = text.split(b"\n")
                    seen = Counter(own)
                    lines.append([hashlib.md5(line).digest() for line in seen])
                    times.append(list(seen.values()))
                    over = runs_over_line_ends([line.translate(TO_WORDS).split() for line in own], size) if size > 1 else []
                    joints.append(buckets_of(over, buckets))
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array(range(row, row + len(lines)), pa.int64()), "id": part.column("id"),
                    "lines": pa.array(lines, pa.list_(pa.binary())), "times": pa.array(times, pa.list_(pa.int64())),
                    "joints": pa.array(joints, pa.list_(pa.int32()))})
                row += len(lines)

    return stage(docs.select(F.col(id_col).cast("long").alias("id"), _texts(docs, text_col).alias("text"))
                 .mapInArrow(cut, "row long, id long, lines array<binary>, times array<long>, joints array<int>"), "documents")


def _lines(docs: DataFrame, text_col: str, size: int, buckets: int) -> DataFrame:
    """One row per distinct line: its digest ``line``, ``n`` (how often it occurs), ``words`` and
    the buckets of its features as ``features``.  Lines without words are left out."""

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").to_pylist()
                words = [t.translate(TO_WORDS).split() for t in texts]
                yield pa.RecordBatch.from_pydict({
                    "line": pa.array([hashlib.md5(t).digest() for t in texts], pa.binary()), "n": part.column("n"),
                    "words": pa.array(map(len, words), pa.int64()),
                    "features": pa.array([buckets_of(word_runs(w, size), buckets) for w in words], pa.list_(pa.int32()))})

    lines = docs.select(F.explode(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")).alias("text"))
    return stage(lines.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("n"))
                 .select(F.col("text").cast("binary").alias("text"), "n")
                 .mapInArrow(featured, "line binary, n long, words long, features array<int>").where("words > 0"), "lines")


def _bucket_counts(lines: DataFrame, documents: DataFrame, buckets: int) -> list[int]:
    """How often each bucket occurs: the lines' features times their occurrences, and the runs over line ends."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            features = batch.column("features")
            times = np.repeat(batch.column("n").to_numpy(), features.value_lengths().to_numpy())
            # Sums in doubles are exact here: a batch has far fewer than 2^53 features.
            total += np.bincount(features.flatten().to_numpy(), times, buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used), "n": pa.array(total[used])})

    both = lines.select("n", "features").union(documents.where("size(joints) > 0").select(F.lit(1).cast("long"), "joints"))
    counts = [0] * buckets
    for r in both.mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Per bucket, a thousand times the log ratio of its smoothed shares in target and corpus, rounded down."""
    s_all, t_all, k = sum(corpus), sum(target), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + k) / ((s + 1) * (t_all + k))))
                     for s, t in zip(corpus, target)], np.int64)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
             ngram: int = NGRAM_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the rows of ``docs`` with at least ``min_words`` words, by likeness to ``target``.

    One row per row of ``docs``: ``id_col``, ``n_features``, ``weight``, ``score`` and ``rank``
    (1, 2, 3... by descending score, then id; null if not drawn).  The noise in a score comes
    from ``seed`` and the id, so reruns agree; rows that repeat an id are drawn each for
    itself, equal ones in any order.  A null text has no features and a null id is drawn as an
    empty one.  A table without rows gives none, an empty target makes rare words gain most.
    Other columns are ignored.
    """
    documents = _documents(docs, id_col, text_col, ngram, buckets)
    lines = _lines(docs, text_col, ngram, buckets)
    goal = _bucket_counts(_lines(target, target_text_col, ngram, buckets),
                          _documents(target.select(F.lit(0).alias("id"), F.col(target_text_col).alias("text")),
                                     "id", "text", ngram, buckets), buckets)
    gain = gains(_bucket_counts(lines, documents, buckets), goal)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features")
            ends = np.concatenate([[0], np.cumsum(features.value_lengths().to_numpy())])
            sums = np.concatenate([[0], np.cumsum(gain[features.flatten().to_numpy()])])
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "words": batch.column("words"), "features": pa.array(np.diff(ends)),
                "weight": pa.array(sums[ends[1:]] - sums[ends[:-1]])})

    schema = "words long, features long, weight long"
    by_line = lines.select(F.col("line").alias("key"), "words", "features").mapInArrow(weigh, f"key binary, {schema}")
    used = (documents.select("row", F.explode(F.arrays_zip("lines", "times")).alias("u"))
            .select("row", F.col("u.lines").alias("key"), F.col("u.times").alias("times")))
    parts = (used.join(by_line, "key")
             .select("row", *[(F.col(c) * F.col("times")).alias(c) for c in ("words", "features", "weight")]))
    if ngram > 1:
        over = documents.select(F.col("row").alias("key"), F.lit(0).cast("long").alias("words"),
                                F.col("joints").alias("features")).mapInArrow(weigh, f"key long, {schema}")
        parts = parts.union(over)
    sums = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("words", "features", "weight")])
    total = [F.coalesce(c, F.lit(0)).alias(c) for c in ("words", "features", "weight")]
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256),
                               1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 4294967296.0)))
    scored = stage(documents.select("row", "id").join(sums, "row", "left").select("row", "id", *total)
                   .withColumn("score", F.col("weight") + noise), "scored")
    fit = scored.where(F.col("words") >= min_words)
    take = fit.count() * percent // 100
    ranks = (numbered(fit.select(F.col("row").alias("ranked"), "id", "score"), [],
                      [F.desc("score"), F.asc("id"), F.asc("ranked")], "rank")
             .where(F.col("rank") <= take).select("ranked", "rank"))
    return (scored.join(ranks, F.col("row") == F.col("ranked"), "left")
            .select(F.col("id").alias(id_col), F.col("features").alias("n_features"), "weight", "score",
                    F.col("rank").cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents table that is most like the texts of the benchmark table."""
    return resample(spark.read.parquet(table_path(tables_dir, "documents")),
                    spark.read.parquet(table_path(tables_dir, "benchmark")))
