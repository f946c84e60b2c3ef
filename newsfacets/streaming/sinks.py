"""Durable, restart-safe sinks for streaming aggregates.

Running aggregates run in ``update`` mode: each micro-batch emits the new value of every
key it changed.  ``UpdateLog`` writes those rows to ``batch_id=<n>`` folders; a replayed
batch overwrites its own folder, so a restart never doubles a count.  The current table
is, per key, the row of the highest batch.  Every so many batches the log is compacted:
the current table is written once as a snapshot covering all batches so far, and later
reads combine the newest complete snapshot with only the batches after it (partition
pruning on ``batch_id``), so reads do not grow with the life of the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsfacets.session import committed_numbers


class UpdateLog:
    """A keyed table kept as one folder of changed rows per micro-batch, compacted into a
    snapshot every ``compact_every`` batches."""

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 20):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshots"
        self.keys = list(keys)
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, batch_id)

    def _snapshot_upto(self, spark: SparkSession, below: int | None = None) -> int | None:
        """The highest batch id covered by a complete snapshot (at most ``below``)."""
        return max((n for n in committed_numbers(spark, self.snapshots, "upto") if below is None or n <= below),
                   default=None)

    def _rows(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        """Key, values and batch_id of the newest snapshot (at batch_id = what it covers)
        and of the batches after it, up to ``upto``."""
        try:
            log = spark.read.parquet(self.path)
        except AnalysisException:
            return None
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        snap = self._snapshot_upto(spark, upto)
        if snap is None:
            return log
        covered = (spark.read.parquet(f"{self.snapshots}/upto={snap}")
                   .withColumn("batch_id", F.lit(snap)))
        return covered.unionByName(log.where(F.col("batch_id") > snap))

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
        return latest.select(*self.keys, *[F.col(f"__v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the table as of batch ``upto`` as a snapshot.  It is used only once its
        write has committed (``_SUCCESS``), so a stop half way leaves reads unchanged."""
        rows = self._rows(spark, upto)
        if rows is not None:
            self._latest(rows).write.mode("overwrite").parquet(f"{self.snapshots}/upto={upto}")

    def current(self, spark: SparkSession) -> DataFrame | None:
        """Per key, the values of the latest batch that changed it (None before any batch)."""
        rows = self._rows(spark)
        return None if rows is None else self._latest(rows)


def run_update_log(aggregated: DataFrame, log: UpdateLog, checkpoint: str) -> StreamingQuery:
    """Run an update-mode aggregate into ``log`` over all available input, then stop."""
    query = (aggregated.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(log.write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def run_append_files(rows: DataFrame, path: str, checkpoint: str,
                     partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append rows to a Parquet table through the file sink, whose commit log records
    each batch once, over all available input, then stop."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.start(path)
    query.awaitTermination()
    return query
