"""Best-fit packing of tokenised documents into sequences of a fixed length.

The packing is planned over the histogram of piece lengths, which has at most as many
rows as the sequence has tokens, however many documents there are: longest first, all
pieces of one length go together into the open sequences that they fill best.  The plan
gives runs of slots to each length; a piece takes the slot of its rank among the pieces of
its length.  Ranks come from the place of a piece in its task plus the counts of the tasks
before, so no length, however common, is gathered or sorted in one task.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsfacets.llm.words import arrow_batches, slices
from newsfacets.operators.common import stage
from newsfacets.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
# Words whose ids a Python worker remembers.
CACHE_WORDS = 700_000
# Text that is tokenised at once, and rows that Spark hands to a worker at once: both bound its memory.
STEP_BYTES = 1 << 20
BATCH_ROWS = 1000


class _Places(dict):
    """Numbers words in the order in which they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes | None] = []

    def __missing__(self, word: bytes | None) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that never joins words over white space.

    The ids of the first ``cache_words`` distinct words, which hold nearly all common ones,
    are remembered; those of later words only until their batch is done.
    """

    def __init__(self, definition: str, end_id: int = END_ID, cache_words: int = CACHE_WORDS):
        # Spark already runs a worker per core; threads of the tokenizer would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._cache_words = cache_words
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = {i: t.content for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._places = _Places()
        # All words' ids one after the other, and where each word's end.
        self._ids, self._ends = np.full(1, end_id, np.uint32), np.array([0, 1])
        self._places[None] = 0

    def _encoded(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words, many words at a time with a special token after each to tell them apart."""
        texts = [w.decode("utf-8", "replace") for w in words]
        mark = next(iter(self._special), None)
        every = " ".join(texts)
        if mark is None or any(token in every for token in self._special.values()):
            ids = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([i for x in ids for i in x], np.uint32), np.cumsum([len(x) for x in ids])
        between = f" {self._special[mark]} "
        parts = [between.join(texts[k:k + 500]) + between for k in range(0, len(texts), 500)]
        ids = np.concatenate([np.array(e.ids, np.uint32)
                              for e in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)])
        marked = ids == mark
        return ids[~marked], np.cumsum(~marked)[marked]

    def ids(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, each followed by the end id, and where each text starts
        (one more entry than there are texts)."""
        words: list[bytes | None] = []
        stops = [0]
        for text in texts:
            words += (text or b"").split()
            words.append(None)
            stops.append(len(words))
        place = np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))
        ids, ends = self._ids, self._ends
        if new := self._places.new:
            more, stop = self._encoded(new)
            ids, ends = np.concatenate([ids, more]), np.concatenate([ends, stop + len(ids)])
            if len(self._places) <= self._cache_words:
                self._ids, self._ends = ids, ends
            else:
                for word in new:
                    del self._places[word]
            self._places.new = []
        first, n = ends[place], ends[place + 1] - ends[place]
        total = np.concatenate([[0], np.cumsum(n)])
        at = np.repeat(first - total[:-1], n) + np.arange(total[-1])
        return ids[at], total[np.array(stops)]


def plan(counts: dict[int, int], size: int) -> np.ndarray:
    """Slots for ``counts[n]`` pieces of each length n in sequences of ``size`` tokens.

    Rows (length, first rank, first sequence, offset): the piece of that length and rank r
    goes to sequence ``first sequence + r - first rank`` at that offset; rows are in order
    of length and rank.  Longest pieces come first, each run of equal pieces filling the
    open sequences with the least room that still holds it.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    slots: list[tuple[int, int, int, int]] = []
    made = 0

    def leave(space: int, first: int, n: int) -> None:
        if space and n:
            if space not in room:
                room[space] = []
                bisect.insort(rooms, space)
            room[space].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left and (k := bisect.bisect_left(rooms, length)) < len(rooms):
            space = rooms[k]
            first, n = room[space].pop()
            if not room[space]:
                del room[space], rooms[k]
            take = min(n, left)
            slots.append((length, rank, first, size - space))
            leave(space, first + take, n - take)
            leave(space - length, first, take)
            rank, left = rank + take, left - take
        each = size // length
        for full, per in ((left // each, each), (1, left % each)):
            if full and per:
                for j in range(per):
                    slots.append((length, rank, made, j * length))
                    rank += full
                leave(size - per * length, made, full)
                made += full
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                   text_col: str = "text", keep_ids: bool = False, cache_words: int = CACHE_WORDS) -> DataFrame:
    """Pack every row of ``docs`` into sequences of at most ``size`` tokens.

    ``tokenizer`` is the JSON definition of a tokenizer.  A document is the ids of its text
    (null counts as empty) and one end id; only documents longer than ``size`` are cut.  One
    row per piece: ``id_col``, ``piece`` from 0, ``start`` in the document, ``length``,
    ``ids_crc32`` over the little-endian unsigned 32-bit ids, ``sequence_id`` and ``offset``;
    with ``keep_ids`` also ``ids``, the tokens.  Repeated rows are packed as often as they
    come; a table without rows gives none.  Other columns are ignored.  ``cache_words`` bounds
    the words that each Python worker remembers, at some 170 bytes each.
    """
    spark = docs.sparkSession
    # A Python worker keeps a broadcast value from task to task, and with it the tokenizer
    # that its first task puts there and the words that one has seen.
    shared = spark.sparkContext.broadcast({"definition": tokenizer})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        words = kept.get("words") or WordTokenizer(kept["definition"], cache_words=cache_words)
        kept["words"] = words
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text", STEP_BYTES):
                ids, starts = words.ids(part.column("text").cast(pa.binary()).to_pylist())
                lengths = np.diff(starts)
                pieces = -(-lengths // size)
                doc = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * size
                length = np.minimum(lengths[doc] - start, size)
                order = np.argsort(length, kind="stable")
                heads = np.searchsorted(length[order], length[order])
                place = np.empty(len(doc), np.int64)
                place[order] = np.arange(len(doc)) - heads
                place += seen[length]
                seen += np.bincount(length, minlength=size + 1)
                begin = starts[doc] + start
                crc = [zlib.crc32(ids[a:a + n]) for a, n in zip(begin.tolist(), length.tolist())]
                columns = {"doc": part.column("doc").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                           "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(crc, pa.int64()),
                           "task": pa.array(np.full(len(doc), task, np.int32)), "place": pa.array(place)}
                if keep_ids:
                    ends = np.concatenate([begin, starts[-1:]]).astype(np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc long, piece int, start long, length long, ids_crc32 long, task int, place long"
    with arrow_batches(spark, BATCH_ROWS):
        pieces = stage(docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
                       .mapInArrow(cut, schema + (", ids array<int>" if keep_ids else "")), "pieces")
    by_task = stage(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = plan(counts, size)
    # Ranks stay far below 2^48, so length and rank make one sorted key.
    keys = (slots[:, 0] << 48) + slots[:, 1]

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            slot = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, "right") - 1
            columns = {c: batch.column(c) for c in batch.schema.names if c != "rank"}
            columns["sequence_id"] = pa.array(slots[slot, 2] + rank - slots[slot, 1])
            columns["offset"] = pa.array(slots[slot, 3])
            yield pa.RecordBatch.from_pydict(columns)

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stage(by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")),
                    "ranks")
    fields = ["doc", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    return (pieces.join(offsets, ["length", "task"])
            .select(*fields, (F.col("before") + F.col("place")).alias("rank"))
            .mapInArrow(seat, "doc long, piece int, start long, length long, ids_crc32 long, "
                        + ("ids array<int>, " if keep_ids else "") + "sequence_id long, offset long")
            .withColumnRenamed("doc", id_col))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from ``pack_documents(..., keep_ids=True)``.

    A sequence gathers no more than its fixed number of tokens."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["ids"])).alias("ids"))


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The definition ``name`` in ``folder``, which defaults to the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the documents table packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(tables_dir, "documents")), read_tokenizer())
