"""Repeated passages of lines, found by overlapping windows of three lines.

Every three consecutive lines that are not blank are hashed; windows found more than once
in the corpus stay where they come first and are removed elsewhere.  The lines covered by
the removed windows of a document are merged into spans before its text is put together
again.  Only DataFrame operations run on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsfacets.operators.common import materialize_small, maybe_broadcast, stage
from newsfacets.sources.tables import table_path

WINDOW_LINES = 3
# A line of these alone is blank; Windows ends lines with a carriage return before the newline.
BLANKS = " \t\r\v\f"
# Largest table of documents with removed lines sent to all executors.
BROADCAST_ROWS = 1_000_000


def line_windows(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """One row per window: the document's id and place in its file, the numbers of the window's
    first and last line, and its hash in two parts."""
    lines = F.filter(F.transform(F.split(F.col(text_col), "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line"))),
                     lambda x: F.btrim(x["line"], F.lit(BLANKS)) != "")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64("_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("place"), lines.alias("lines")).where(F.size("lines") >= size)
    part = lambda i: [F.get("lines", i + k)["line"] for k in range(size)]
    window = lambda i: F.struct(F.get("lines", i)["at"].alias("start"), F.get("lines", i + size - 1)["at"].alias("end"),
                                F.xxhash64(*part(i)).alias("h1"), F.xxhash64(F.lit(size), *part(i)).alias("h2"))
    return rows.select("id", "file", "place",
                       F.inline(F.transform(F.sequence(F.lit(0), F.size("lines") - size), window)))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           size: int = WINDOW_LINES) -> DataFrame:
    """Every row of ``docs`` (read from Parquet files) with the later occurrences of repeated
    windows taken out of ``text_col``, and ``n_lines`` and ``n_removed``, its lines before and
    the number taken out.

    The first occurrence is that of the smallest id, then file and place.  Where a window
    repeats within its own document and overlaps its first occurrence, that one stays whole.
    Blank lines are no part of a window but go with the lines around them.  Documents of
    fewer lines than a window, and null texts, come back unchanged.
    """
    windows = stage(line_windows(docs, id_col, text_col, size), "windows")
    first = stage(windows.groupBy("h1", "h2")
                  .agg(F.min(F.struct("id", "file", "place", "start", "end")).alias("first"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").drop("n"), "repeated_windows")
    own = (F.col("file") == F.col("first.file")) & (F.col("place") == F.col("first.place"))
    later = (windows.join(first, ["h1", "h2"]).where(~(own & (F.col("start") == F.col("first.start"))))
             .select("file", "place", "end", F.when(own, F.greatest("start", F.col("first.end") + 1))
                     .otherwise(F.col("start")).alias("start")).where("start <= end").distinct())
    by_start = Window.partitionBy("file", "place").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = (later.withColumn("new", F.coalesce(F.col("start") > before + 1, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("file", "place", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .groupBy("file", "place")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    spans, small = materialize_small(spans, BROADCAST_ROWS)
    lines = F.col("lines")
    # The text between one removed span and the next, then what follows the last.
    kept = F.flatten(F.transform(
        F.sequence(F.lit(0), F.size("spans")),
        lambda i: F.slice(lines, F.coalesce(F.get("spans", i - 1)["end"] + 2, F.lit(1)),
                          F.coalesce(F.get("spans", i)["start"], F.size(lines))
                          - F.coalesce(F.get("spans", i - 1)["end"] + 1, F.lit(0)))))
    removed = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"] + 1)
    text = F.col("row")[text_col]
    own_columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return (docs.select(F.struct(*own_columns).alias("row"), F.xxhash64("_metadata.file_path").alias("file"),
                        F.col("_metadata.row_index").alias("place"), F.split(F.col(text_col), "\n").alias("lines"))
            .join(maybe_broadcast(spans, small), ["file", "place"], "left")
            .withColumn("row", F.col("row").withField(text_col, F.when(F.col("spans").isNull(), text)
                                                      .otherwise(F.array_join(kept, "\n"))))
            .select("row.*", F.when(lines.isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
                    F.coalesce(removed, F.lit(0)).alias("n_removed")))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the documents table without passages of lines that came earlier."""
    return without_repeated_lines(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
