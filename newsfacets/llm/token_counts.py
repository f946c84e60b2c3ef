"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

The tokenizer is a byte-level BPE whose split pattern joins at most one space to the word
after it and never looks back.  Such a text can be cut before the last space of a run that a
word follows, so texts of common size are counted word by word and common words only once.

A huge text goes through the tokenizer in overlapping chunks, on many tasks at once.  Where
two neighbours overlap, both list the places at which a word of the split pattern starts.  A
place on both lists is a boundary in the whole text too, and from there on the later chunk
is right: the counts are spliced there.  Texts whose neighbours share no such place are cut
again with wider overlaps, in the end into a single chunk.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsfacets.llm.packing import read_tokenizer
from newsfacets.llm.words import slices
from newsfacets.operators.common import stage
from newsfacets.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT_TOKENS = 1024
# Characters in a chunk of a huge text, and in the overlap of neighbours.
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1024
# How much wider overlaps get where neighbours share no boundary.
WIDEN = 8
# Words whose counts a Python worker remembers.
CACHE_WORDS = 400_000
# The end of a chunk can change the split of the last characters: a contraction has up to three.
CONTRACTION_CHARS = 3

# Bytes that start a character which is surely no white space: visible ASCII, and the lead bytes
# of all other characters but those that share one with a white space (C2, E1, E2 and E3).
VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = VISIBLE[0xC3:0xE1] = VISIBLE[0xE4:0xF5] = True
# A byte that UTF-8 never has.
CUT = b"\xff"


class TokenCounter:
    """Counts the tokens of texts and remembers those of ``cache_words`` words."""

    def __init__(self, definition: str, cache_words: int = CACHE_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._cache_words = cache_words
        self._known: dict[bytes, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def counts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        starts: list[str] = []
        words: list[list[bytes]] = []
        for text in texts:
            if any(s in text for s in self.special):
                # The white space before a special token belongs to no word.
                starts.append(text)
                words.append([])
                continue
            data = np.frombuffer(text.encode(), np.uint8).copy()
            data[:-1][(data[:-1] == 0x20) & VISIBLE[data[1:]]] = CUT[0]
            first, *rest = data.tobytes().split(CUT)
            starts.append(first.decode())
            words.append(rest)
        new = list({w for rest in words for w in rest}.difference(self._known))
        self._known.update(zip(new, self._encoded([" " + w.decode() for w in new])))
        found = [n + sum(map(self._known.__getitem__, rest)) for n, rest in zip(self._encoded(starts), words)]
        if len(self._known) > self._cache_words:
            for word in new:
                del self._known[word]
        return found

    def boundaries(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """The number of tokens, the places (in characters) at which words start, and the tokens before each."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        word = np.array(encoding.word_ids, np.int64)
        before = np.flatnonzero(np.diff(word, prepend=-1))
        offsets = encoding.offsets
        return len(word), np.array([offsets[k][0] for k in before.tolist()], np.int64), before

    def unsure_chars(self) -> int:
        """How far from the end of a chunk boundaries can be wrong."""
        return max([CONTRACTION_CHARS, *map(len, self.special)])


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS, cache_words: int = CACHE_WORDS) -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``tokenizer`` is the JSON definition of a tokenizer as the module describes it; no begin or
    end tokens are added, and nothing is cut off.  A null text counts as empty and has no
    tokens.  Repeated rows are counted as often as they come, whatever their ids; a table
    without rows gives none, and other columns are ignored.  Bytes that are no UTF-8 count as
    the replacement character.  Texts of more than ``chunk`` characters are huge.
    """
    spark = docs.sparkSession
    # A Python worker keeps a broadcast value from task to task, and with it the counter put there.
    shared = spark.sparkContext.broadcast({"definition": tokenizer})

    def counter() -> TokenCounter:
        kept = shared.value
        if "counter" not in kept:
            kept["counter"] = TokenCounter(kept["definition"], cache_words)
        return kept["counter"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                texts = part.column("text").to_pylist()
                huge = [len(t) > chunk for t in texts]
                counts = iter(counter().counts([t for t, h in zip(texts, huge) if not h]))
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "n_bytes": part.column("n_bytes"),
                    "row": pa.array(range(row, row + len(texts)), pa.int64()),
                    "n_tokens": pa.array([None if h else next(counts) for h in huge], pa.int64()),
                    "text": pa.array([t if h else None for t, h in zip(texts, huge)], pa.string())})
                row += len(texts)

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = stage(docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                                F.make_valid_utf8(text).alias("text"))
                    .mapInArrow(count, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, row long, "
                                       "n_tokens long, text string"), "token_counts")
    done = counted.where("n_tokens is not null").select("id", "n_bytes", "n_tokens")
    left = counted.where("n_tokens is null")
    while not left.isEmpty():
        spliced = stage(_spliced(left.select("row", "text"), counter, chunk, overlap), "spliced")
        done = done.union(left.join(spliced.where("aligned"), "row").select("id", "n_bytes", spliced["n_tokens"]))
        left = left.join(spliced.where("not aligned"), "row", "left_semi")
        overlap *= WIDEN
        chunk = max(chunk, WIDEN * overlap)
    return done.select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def _spliced(texts: DataFrame, counter, chunk: int, overlap: int) -> DataFrame:
    """``row``, ``n_tokens`` and ``aligned`` (whether all neighbouring chunks share a boundary)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                text = text.as_py()
                for start in range(0, max(len(text) - overlap, 1), chunk - overlap):
                    yield pa.RecordBatch.from_pydict({
                        "row": pa.array([row], pa.int64()), "start": pa.array([start], pa.int64()),
                        "last": [start + chunk >= len(text)], "text": [text[start:start + chunk]]})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unsure = counter().unsure_chars()
        for batch in batches:
            for part in slices(batch, "text", 1):
                start, text = part.column("start")[0].as_py(), part.column("text")[0].as_py()
                n, places, before = counter().boundaries(text)
                zones = {"head": places < overlap,
                         "tail": (places >= len(text) - overlap) & (places < len(text) - unsure)}
                yield pa.RecordBatch.from_pydict({
                    "row": part.column("row"), "start": part.column("start"), "last": part.column("last"),
                    "n": pa.array([n], pa.int64()),
                    **{name: pa.array([list(zip((places[z] + start).tolist(), before[z].tolist()))],
                                      pa.map_(pa.int64(), pa.int64())) for name, z in zones.items()}})

    chunks = (texts.mapInArrow(cut, "row long, start long, last boolean, text string").repartition("row", "start")
              .mapInArrow(encode, "row long, start long, last boolean, n long, head map<long,long>, tail map<long,long>"))
    following = F.lead("head").over(Window.partitionBy("row").orderBy("start"))
    place = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("next")))
    # The tokens before the shared boundary are this chunk's, those after it the next one's.
    own = F.when(F.col("last"), F.col("n")).otherwise(F.element_at("tail", F.col("place")) - F.element_at("next", F.col("place")))
    return (chunks.withColumn("next", following).withColumn("place", place)
            .groupBy("row").agg(F.sum(own).alias("n_tokens"), F.bool_and(F.col("last") | F.col("place").isNotNull()).alias("aligned")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document of the documents table, and whether it exceeds 1024 tokens."""
    counts = count_tokens(spark.read.parquet(table_path(tables_dir, "documents")), read_tokenizer(name=TOKENIZER_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT_TOKENS)
