"""Popularity measures of an item's first hour, attached to the item while both still arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from newsfacets.operators.common import maybe_broadcast, stage, staged_tables_removed
from newsfacets.session import committed_numbers

FIRST_MINUTES = 60
# How far rows may come out of order within their stream.
OUT_OF_ORDER = "10 minutes"
# Most news rows of a batch that are sent to all executors, where they meet the measures in place.
BROADCAST_NEWS = 1_000_000

PAIR = ("IDLink bigint, Source string, Topic string, PublishDate timestamp_ntz, "
        "Platform string, measured_at timestamp_ntz, level bigint")


class FirstHourTable:
    """One folder per batch with the pairs it found, and beside it one with the rows that still wait for a partner.

    A measure waits until news of its time has arrived, and news until measures of its first
    hour have, so the running state holds the ends of the streams only.  A batch that runs
    again after a stop writes over its own folders, so each pair is there once."""

    def __init__(self, path: str, minutes: int = FIRST_MINUTES, out_of_order: str = OUT_OF_ORDER):
        self.path = path.rstrip("/")
        self.waiting = f"{self.path}_waiting"
        self.hour, self.late = F.make_dt_interval(mins=F.lit(minutes)), F.expr(f"INTERVAL '{out_of_order}'")

    def write_batch(self, arrived: DataFrame, batch_id: int) -> None:
        """Pair the news (rows without ``measured_at``) and measures (without ``PublishDate``) that arrived
        with each other and with those that wait."""
        spark = arrived.sparkSession
        before = [n for n in committed_numbers(spark, self.waiting, "batch_id") if n < batch_id]
        rows = arrived.withColumn("waited", F.lit(False))
        if before:
            waiting = spark.read.schema(PAIR).parquet(f"{self.waiting}/batch_id={max(before)}")
            rows = rows.unionByName(waiting.withColumn("waited", F.lit(True)))
        with staged_tables_removed(spark):
            # The pass that stores the news also sees how far both streams have come.
            newest = Observation()
            seen = rows.observe(newest, *[F.max(c).cast("string").alias(c) for c in ("PublishDate", "measured_at")])
            news = stage(seen.where("IDLink IS NOT NULL AND PublishDate IS NOT NULL AND measured_at IS NULL"), "arrived_news")
            measures = rows.where("IDLink IS NOT NULL AND measured_at IS NOT NULL AND PublishDate IS NULL")
            self._pairs(news, measures).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

            reached = {c: F.lit(newest.get[c]).cast("timestamp_ntz") for c in ("PublishDate", "measured_at")}
            open_news = F.col("PublishDate") + self.hour + self.late >= reached["measured_at"]
            open_measures = F.col("measured_at") + self.late >= reached["PublishDate"]
            # A row without IDLink remembers how far the streams were.
            mark = spark.range(1).select(*[reached.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in news.drop("waited").schema])
            (news.where(F.coalesce(open_news, F.lit(True))).unionByName(measures.where(F.coalesce(open_measures, F.lit(True))))
             .drop("waited").unionByName(mark).write.mode("overwrite").parquet(f"{self.waiting}/batch_id={batch_id}"))

    def _pairs(self, news: DataFrame, measures: DataFrame) -> DataFrame:
        items = maybe_broadcast(news.select("IDLink", "Source", "Topic", "PublishDate", F.col("waited").alias("item_waited")), news.count() <= BROADCAST_NEWS)
        taken = measures.select(F.col("IDLink").alias("item"), "Platform", "measured_at", "level", "waited")
        within = (F.col("measured_at") > F.col("PublishDate")) & (F.col("measured_at") <= F.col("PublishDate") + self.hour)
        # Two rows that waited have met in an earlier batch.
        new = ~(F.col("waited") & F.col("item_waited"))
        return taken.join(items, (F.col("item") == F.col("IDLink")) & within & new).select(*news.drop("waited").columns)


def first_hour_measures(news: DataFrame, measures: DataFrame, table: str, checkpoint: str,
                        minutes: int = FIRST_MINUTES, out_of_order: str = OUT_OF_ORDER) -> DataFrame:
    """Append each pair of a news row and a measure of its item taken within ``minutes`` after it.

    ``news`` has IDLink, Source, Topic and PublishDate, ``measures`` IDLink, Platform, measured_at
    and level.  Both are streams in order of their time, give or take ``out_of_order``, and either
    may run ahead.  Each batch is joined as a whole, and only rows that may still find a partner
    are kept for the next.  Rows without an id or time match nothing, and repeats on both sides
    multiply.
    """
    both = (news.select("IDLink", "Source", "Topic", "PublishDate")
            .unionByName(measures.select("IDLink", "Platform", "measured_at", "level"), allowMissingColumns=True))
    pairs = FirstHourTable(table, minutes, out_of_order)
    (both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(pairs.write_batch)
     .trigger(availableNow=True).start().awaitTermination())
    spark = news.sparkSession
    folders = [f"{pairs.path}/batch_id={n}" for n in committed_numbers(spark, pairs.path, "batch_id")]
    return spark.read.schema(PAIR).parquet(*folders) if folders else spark.createDataFrame([], PAIR)
