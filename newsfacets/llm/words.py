"""Words of whole texts as numpy arrays, hashed a batch at a time.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return.  Nothing here makes a Python object per word: the functions work on the
UTF-8 bytes of an Arrow string column.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The white space that separates words.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_BYTES = np.zeros(256, bool)
SPACE_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Words in a shingle.
SHINGLE_WORDS = 5
# Text bytes hashed at once, which bounds the memory of the byte-wise arrays.
STEP_BYTES = 1 << 20


def squeezed(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_PATTERN, " ")


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows holding about ``max_bytes`` of text each (one row at least)."""
    sizes = np.array(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0), np.int64)
    part = np.cumsum(sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python workers at most ``rows`` rows at once in jobs that run inside this block."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts and each text's start in them (one more entry than texts)."""
    texts = pa.compute.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or starts[0] == starts[-1]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range [start, end)."""
    lengths = ends - starts
    powers = np.full(int(lengths.max(initial=1)), 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    total = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(total, total[a] + STEP_BYTES, "right")) - 1)
        n = lengths[a:b]
        first = total[a:b] - total[a]
        place = np.arange(int(total[b] - total[a])) - np.repeat(first, n)
        values = (data[np.repeat(starts[a:b], n) + place].astype(np.uint64) + np.uint64(1)) * powers[place]
        out[a:b] = np.add.reduceat(values, first)
        a = b
    return mix(out)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts in order: (bytes, hashes, byte starts, byte ends, first word of
    each text); the last has one more entry than there are texts."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return data, np.empty(0, np.uint64), none, none, np.zeros(len(offsets), np.int64)
    inside = ~SPACE_BYTES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return data, word_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text by text, and each text's first shingle.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    n = np.diff(first)
    count = np.where(n == 0, 0, np.maximum(n - size + 1, 1))
    starts = np.concatenate([[0], np.cumsum(count)])
    place = np.repeat(first[:-1], count) + np.arange(starts[-1]) - np.repeat(starts[:-1], count)
    last = np.repeat(first[1:], count)
    out = np.zeros(len(place), np.uint64)
    for k in range(size):
        at = place + k
        word = np.where(at < last, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0)) if len(hashes) else out
        out = out * np.uint64(0xD6E8FEB86659FD93) + word
    return mix(out), starts
