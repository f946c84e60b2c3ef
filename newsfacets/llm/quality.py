"""Text quality from a small convolutional network over bytes, in numpy.

Learned filters slide over the bytes of the whole document.  A document is covered by
overlapping chunks; each filter's strongest response in a chunk is kept, and the responses
of all chunks are averaged and combined into one probability.  The network is fitted on a
bounded sample of labelled documents; every whole text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfacets.llm.language_id import held_out
from newsfacets.llm.words import text_bytes
from newsfacets.sources.tables import table_path

FILTERS = 16
# Bytes that a filter sees, and the bytes between two places where it looks.
WIDTH = 8
STEP = 4
# Places in a chunk; its last filters reach into the next chunk.
CHUNK = 64
# Labelled documents of each class that the network is fitted on; characters of each that it learns
# from, and the pieces that a longer one gives them in.
SAMPLE_PER_CLASS = 1500
SAMPLE_CHARS = 20_000
SAMPLE_PIECES = 20
PASSES = 12
# Text bytes scored at once.
BATCH_BYTES = 1 << 20
# Score from which a document counts as good.
GOOD = 0.3


def chunked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, each filled up with zeros to whole chunks; the places where filters
    look; and the first chunk of each text (one more entry than texts)."""
    data, starts = text_bytes(texts)
    chunks = np.maximum(1, -(-np.diff(starts) // (CHUNK * STEP)))
    first = np.concatenate([[0], np.cumsum(chunks)])
    # Zeros follow each text, so its last filters see nothing of the next one.
    begin = first * CHUNK * STEP + np.arange(len(first)) * WIDTH
    padded = np.zeros(begin[-1], np.uint8)
    padded[np.arange(len(data)) + np.repeat(begin[:-1] - starts[:-1], np.diff(starts))] = data
    gap = np.repeat(np.arange(len(chunks)) * WIDTH, chunks * CHUNK)
    return padded, np.arange(first[-1] * CHUNK) * STEP + gap, first


class ByteNetwork:
    """One table of byte weights per place in a filter, then a logistic combination."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.params = [rng.normal(0, 0.2, (WIDTH, 256, FILTERS)).astype(np.float32),
                       rng.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, np.float32)]

    def _responses(self, data: np.ndarray, places: np.ndarray) -> np.ndarray:
        out = np.take(self.params[0][0], data[places], 0)
        for k in range(1, WIDTH):
            out += np.take(self.params[0][k], data[places + k], 0)
        return out.reshape(-1, CHUNK, FILTERS)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of good quality for each text, in runs of bounded size."""
        size = np.array(pa.compute.fill_null(pa.compute.binary_length(texts), 0), np.int64)
        part = np.cumsum(size) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
        return np.concatenate([np.empty(0), *(self._score(texts.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if b > a)])

    def _score(self, texts: pa.Array) -> np.ndarray:
        data, places, first = chunked(texts)
        step = BATCH_BYTES // STEP // CHUNK * CHUNK
        best = np.concatenate([self._responses(data, places[a:a + step]).max(1) for a in range(0, len(places), step)])
        mean = np.add.reduceat(np.maximum(best, 0), first[:-1], 0) / np.diff(first)[:, None]
        return 1 / (1 + np.exp(-np.clip(mean @ self.params[1] + self.params[2], -30, 30).astype(np.float64)))

    def gradients(self, texts: pa.Array, good: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        data, places, first = chunked(texts)
        response = self._responses(data, places)
        where = response.argmax(1)
        best = np.take_along_axis(response, where[:, None], 1)[:, 0]
        n = np.diff(first)
        mean = np.add.reduceat(np.maximum(best, 0), first[:-1], 0) / n[:, None]
        p = 1 / (1 + np.exp(-np.clip(mean @ self.params[1] + self.params[2], -30, 30)))
        slope = (p - good) * weight / weight.sum()
        back = np.repeat(slope / n, n)[:, None] * self.params[1] * (best > 0)
        at = places[np.arange(len(best))[:, None] * CHUNK + where]
        table = np.zeros_like(self.params[0])
        column = np.broadcast_to(np.arange(FILTERS), at.shape)
        for k in range(WIDTH):
            table[k] = np.bincount((data[at + k].astype(np.int64) * FILTERS + column).ravel(), back.ravel(),
                                   256 * FILTERS).reshape(256, FILTERS)
        return [table, mean.T @ slope, slope.sum(keepdims=True)]

    def fit(self, texts: pa.Array, good: np.ndarray, weight: np.ndarray, passes: int = PASSES, batch: int = 64,
            rate: float = 0.02, seed: int = 0) -> ByteNetwork:
        """Adam on shuffled batches; ``weight`` restores the classes' shares in the corpus."""
        rng = np.random.default_rng(seed)
        first, second = ([np.zeros_like(p) for p in self.params] for _ in range(2))
        done = 0
        for k in range(passes):
            order = rng.permutation(len(good))
            for a in range(0, len(order), batch):
                rows = order[a:a + batch]
                done += 1
                pace = rate * (1 - k / passes) * (1 - 0.999 ** done) ** 0.5 / (1 - 0.9 ** done)
                for p, g, m, v in zip(self.params, self.gradients(texts.take(pa.array(rows)), good[rows], weight[rows]),
                                      first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= (pace * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
        return self


def learnt_part(text: Column) -> Column:
    """The text, or of one longer than ``SAMPLE_CHARS`` equal pieces from its start to its end."""
    piece = SAMPLE_CHARS // SAMPLE_PIECES
    pieces = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_PIECES - 1)), lambda k: F.substring(
        text, (k.cast("long") * (F.char_length(text) - piece) / (SAMPLE_PIECES - 1)).cast("int") + 1, F.lit(piece)))
    return F.when(F.char_length(text) > SAMPLE_CHARS, F.array_join(pieces, "")).otherwise(text)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ByteNetwork:
    """Fit on about ``per_class`` documents of each class, drawn by a hash of their id, whatever their
    length; of very long ones on the pieces that ``learnt_part`` gives.  ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1); rows with
    a null in either are not learnt from.  Without labels every text scores one half."""
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)")
    sizes = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    network = ByteNetwork()
    if not sizes:
        network.params[1][:] = 0
        return network
    share = F.when(F.col("quality") == 1, min(1.0, per_class / sizes.get(1, 1))).otherwise(min(1.0, per_class / sizes.get(0, 1)))
    drawn = labels.where(F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    sample = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
              .select(learnt_part(F.col("text")).alias("text"), "quality").orderBy(F.xxhash64("text"), "quality").toArrow())
    if not sample.num_rows:
        network.params[1][:] = 0
        return network
    good = sample.column("quality").to_numpy().astype(np.float32)
    n = np.bincount(good.astype(int), minlength=2)
    weight = np.where(good == 1, sizes.get(1, 0) / max(n[1], 1), sizes.get(0, 0) / max(n[0], 1)).astype(np.float32)
    return network.fit(sample.column("text").combine_chunks(), good, weight)


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """The probability that a text is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            yield pa.array(network.scores(part), pa.float64())

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels of four fifths of the documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    out = held_out(F.col("doc_id"), 5, 0)
    network = fit_quality(docs, labels.where(~out))
    return (docs.select("doc_id", out.alias("held_out"), quality_score(network, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))
