"""Exact de-duplication with a stateful stream over text digests.

Every document's digest, id and place in the files pass through a streaming aggregation
whose state, one row per distinct text, lives on disk (RocksDB) and never expires, so a
copy is found however late it arrives.  The state keeps the smallest id with its place and
the number of copies.  Texts whose digest was seen before are then compared byte for byte.
Only DataFrame operations run on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfacets.llm.words import squeezed
from newsfacets.operators.common import materialize_small, maybe_broadcast, stage, staged_path
from newsfacets.session import run_dir
from newsfacets.sources.tables import table_path
from newsfacets.streaming.sinks import UpdateLog, run_update_log

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# RocksDB would otherwise reserve some 4 MB for every state partition, however few rows it holds.
RESERVE_DISK = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
# Where a row stands in the files it was read from.
FILE_PLACE = ("_metadata.file_path", "_metadata.row_index")
# Largest table of repeated digests (8 bytes each) sent to all executors.
BROADCAST_DIGESTS = 5_000_000
# Largest table of places of dropped rows (16 bytes each) sent to all executors.
BROADCAST_PLACES = 2_000_000


@contextmanager
def _disk_state(spark: SparkSession) -> Iterator[None]:
    """Keep the state of streams started in this block on disk."""
    settings = {STATE_PROVIDER: DISK_STATE, RESERVE_DISK: "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def digest_state(prints: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Fold a stream of (digest, id, file, place) into one row per digest: ``first``, the
    smallest (id, file, place), and ``copies``.  Rerun with the same folders to add what has
    arrived since."""
    seen = prints.groupBy("digest").agg(F.min(F.struct("id", "file", "place")).alias("first"),
                                        F.count(F.lit(1)).alias("copies"))
    log = UpdateLog(table, ["digest"])
    with _disk_state(prints.sparkSession):
        run_update_log(seen, log, checkpoint)
    return log.current(prints.sparkSession)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``, which must be read from Parquet files: ``id_col``,
    ``keep_id`` (smallest id with an equal text), ``group_size``, ``kept``, ``digest``, and the
    row's place in its file as ``file`` and ``place``.

    Texts are equal when identical after each run of white space became one space; null
    counts as empty.  Of rows that repeat an id and its text, the first by file and place
    stays.  A null id comes before others, as in Spark's order.  A table without rows gives
    none; other columns are ignored.
    """
    spark = docs.sparkSession
    text = squeezed(F.col(text_col))
    file, place = FILE_PLACE
    located = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(file).alias("file"),
                          F.col(place).alias("place"), text.alias("body"))
    path = staged_path(located.select("id", "file", "place", digest(F.col("body")).alias("digest")), "digests")
    prints = spark.read.parquet(path)
    if prints.isEmpty():
        groups = prints.select(F.col("digest").alias("key"), F.struct("id", "file", "place").alias("first"),
                               F.lit(1).cast("long").alias("copies"))
    else:
        base = run_dir(spark, "exact_dedup")
        state = digest_state(spark.readStream.schema(prints.schema).parquet(path), f"{base}/state", f"{base}/checkpoint")
        groups = stage(state.where("copies > 1").select(F.col("digest").alias("key"), "first", "copies"), "copies")
    rows = (prints.join(groups, F.col("digest") == F.col("key"), "left")
            .select("id", "file", "place", "digest", "first", "copies"))
    other = _other_texts(located, groups, digest)
    if other is not None:
        rows = (rows.join(other, ["file", "place"], "left")
                .select("id", "file", "place", "digest", F.coalesce("own_first", "first").alias("first"),
                        F.coalesce("own_copies", "copies").alias("copies")))
    mine = F.struct("id", "file", "place")
    return rows.select(F.col("id").alias(id_col),
                       F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
                       F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                       (F.col("first").isNull() | (F.col("first") == mine)).alias("kept"), "digest", "file", "place")


def _other_texts(located: DataFrame, groups: DataFrame, digest: Callable[[Column], Column]) -> DataFrame | None:
    """Compare the whole texts that share a digest; where they differ, the groups by text.

    Copies collapse before they are shuffled, so a text with very many copies moves once
    per task."""
    keys, small = materialize_small(groups.select(F.xxhash64("key").alias("near")).distinct(), BROADCAST_DIGESTS)
    hits = (located.withColumn("digest", digest(F.col("body"))).withColumn("near", F.xxhash64("digest"))
            .join(maybe_broadcast(keys, small), "near", "left_semi"))
    bodies = hits.groupBy("digest", "body").agg(F.count(F.lit(1)).alias("n"))
    clashing = stage(bodies.groupBy("digest").agg(F.count(F.lit(1)).alias("bodies")).where("bodies > 1")
                     .select("digest"), "clashing")
    if clashing.isEmpty():
        return None
    apart = hits.join(clashing, "digest", "left_semi")
    own = apart.groupBy("digest", "body").agg(F.min(F.struct("id", "file", "place")).alias("own_first"),
                                              F.count(F.lit(1)).alias("own_copies"))
    return stage(apart.join(own, ["digest", "body"]).select("file", "place", "own_first", "own_copies"), "other_texts")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` (read from Parquet files) that ``exact_duplicates`` keeps.

    Texts move only when too many rows are dropped to send their places to all executors."""
    dropped, small = materialize_small(exact_duplicates(docs, id_col, text_col).where(~F.col("kept"))
                                       .select("file", "place"), BROADCAST_PLACES)
    file, place = FILE_PLACE
    return (docs.select(F.struct("*").alias("row"), F.xxhash64(file).alias("file"), F.col(place).alias("place"))
            .join(maybe_broadcast(dropped, small), ["file", "place"], "left_anti").select("row.*"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact copies of every document of the documents table, and which one stays."""
    found = exact_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
