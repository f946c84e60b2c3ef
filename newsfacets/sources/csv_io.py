"""CSV sinks and sources that round-trip text exactly.

Spark's CSV defaults trim edge spaces and escape quotes with a backslash; these options
quote with doubled quotes, keep edge spaces and read multi-line fields, so quotes,
commas, newlines, tabs and non-ASCII letters survive a write and a read.  The one change
a round trip makes is that an empty string reads back as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsfacets.sources.tables import NEWS_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}

WORD_COUNTS_SCHEMA = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])


def write_csv(df: DataFrame, path: str, header: bool = True, partition_by: list[str] | None = None
              ) -> None:
    """Write ``df`` as a folder of CSV part files, replacing an earlier output."""
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS).option("header", str(header).lower())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read CSV with a declared schema (no inference), which a header must agree with."""
    return (spark.read.schema(schema).options(**READ_OPTIONS).option("enforceSchema", str(not header).lower())
            .option("header", str(header).lower()).csv(path))


def read_news_csv(spark: SparkSession, path: str) -> DataFrame:
    """News items from CSV with a header, typed by the declared 11-column schema."""
    return read_csv(spark, path, NEWS_SCHEMA)


def read_word_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Per-topic word counts (field, topic, word, count) from CSV with a header."""
    return read_csv(spark, path, WORD_COUNTS_SCHEMA)


def read_feedback_files(spark: SparkSession, folder: str,
                        platforms: list[str] | None = None,
                        topics: list[str] | None = None) -> DataFrame:
    """The feedback file family ``{Platform}_{Topic}.csv`` as one table.

    Files are CSV with a header: IDLink and as many slices TS1, TS2, ... as the files have.
    They hold numbers only, so a large file is read in splits.  The
    platform and topic exist only in the file name, which each row keeps as FileName
    (from the scan's file metadata).  A member of the family may be a single file or, as
    Spark writes it, a folder of that name holding part files.  With ``platforms`` /
    ``topics`` only those members are listed, so unwanted files are never opened.
    """
    base = folder.rstrip("/")
    if platforms is None and topics is None:
        paths = [f"{base}/*_*.csv"]
    else:
        ps = platforms or ["*"]
        ts = topics or ["*"]
        paths = [f"{base}/{p}_{t}.csv" for p in ps for t in ts]
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", "false").option("header", "true")
    columns = reader.csv(paths).columns
    df = (reader.schema(T.StructType([T.StructField(c, T.LongType()) for c in columns]))
          .option("enforceSchema", "false").csv(paths))
    return df.select(_member_name().alias("FileName"), *columns)


def _member_name() -> Column:
    """The last path segment shaped like {Platform}_{Topic}.csv: the file itself, or the
    folder around a part file."""
    return F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+_[^/]+\.csv)(/part-[^/]*)?$", 1)


def read_feedback_levels(spark: SparkSession, folder: str) -> DataFrame:
    """A feedback file family whose files differ in their number of slices: FileName, IDLink, levels.

    The files hold numbers only, so one scan reads them all as lines, large ones in splits,
    and each row's ``levels`` has the slices of its own file.  A heading other than IDLink,
    TS1, TS2, ... in this order is an error, as is a cell that is no number.
    """
    lines = (spark.read.text(f"{folder.rstrip('/')}/*_*.csv").where(F.col("value") != "")
             .select(_member_name().alias("FileName"), F.split("value", ",", -1).alias("cells")))
    cells = F.col("cells")
    slices = F.transform(F.sequence(F.lit(1), F.size(cells) - 1), lambda i: F.concat(F.lit("TS"), i.cast("string")))
    wrong = F.raise_error(F.concat(F.lit("Unexpected heading in "), F.col("FileName")))
    heading = F.when(cells == F.concat(F.array(F.lit("IDLink")), slices), True).otherwise(wrong)
    numbers = F.transform(cells, lambda x: F.when(x != "", x.cast("long")))
    return (lines.where(F.when(cells[0].rlike("[A-Za-z]"), ~heading).otherwise(True))
            .select("FileName", numbers.alias("numbers"))
            .select("FileName", F.col("numbers")[0].alias("IDLink"),
                    F.slice("numbers", F.lit(2), F.size("numbers") - 1).alias("levels")))
