"""Small DataFrame building blocks shared by the analyses."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsfacets.session import run_dir


def stack_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str],
                  name_col: str, value_col: str) -> DataFrame:
    """One row per input row and listed column: ``keep`` columns, the column name and its value.

    A generator in the same stage as the scan, so it adds no shuffle.
    """
    entries = F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).alias(value_col)) for c in columns
    ])
    return df.select(*keep, F.inline(entries))


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``df``.

    The one-row side is broadcast (its size is one row by construction); Spark plans the
    constant-key join as a broadcast nested-loop join against that single row, so it is
    one pass over ``df`` with no shuffle.
    """
    key = "__scalar_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
            .drop(key))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (row_number, so ranks never tie).

    The ``rank <= k`` filter over a row_number lets Spark insert a partial group limit
    before the shuffle, so each task ships at most k rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate; null for fewer than two rows or a zero variance.

    A constant input is recognised by its range: its deviation, merged over partitions, may
    come out slightly above zero.
    """
    denom = F.stddev_pop(x) * F.stddev_pop(y)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when((F.count(F.lit(1)) >= 2) & varies, F.try_divide(F.covar_pop(x, y), F.when(denom > 0, denom)))


def numbered(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
             name: str, start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` within each group in the given order, without
    putting a whole group into one task.

    The rows are range-partitioned on (group, order) and sorted inside each partition, so
    every partition holds a contiguous stretch of the ordering.  Each row gets its position
    inside its partition; a small table of per-partition counts (at most partitions x
    groups-per-partition rows) gives every partition its offset.  The partitioned rows are
    checkpointed to the shared folder first, so the counts and the positions come from the
    same materialised partitioning.  Rows equal in all order columns are numbered in any
    order; their position in the input breaks the tie, so the range partitioning can split
    even a large group of identical rows over many tasks.
    """
    keys = [F.col(c) for c in group_cols]
    tie = F.col("__tie")
    ordered = (df.withColumn("__tie", F.monotonically_increasing_id())
               .repartitionByRange(*keys, *order_cols, tie)
               .sortWithinPartitions(*keys, *order_cols, tie)
               .drop("__tie")
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__local", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ordered = stage(ordered, "numbered")
    per_part = (ordered.groupBy("__pid", *group_cols)
                .agg(F.count(F.lit(1)).alias("__n"), F.min("__local").alias("__first")))
    w = (Window.partitionBy(*group_cols).orderBy("__pid")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_part.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    join_keys = ["__pid", *group_cols]
    return (ordered.join(F.broadcast(offsets.select(*join_keys, "__offset", "__first")),
                         on=[ordered[c].eqNullSafe(offsets[c]) for c in join_keys])
            .select(ordered["*"], "__offset", "__first")
            .withColumn(name, F.col("__offset") + F.col("__local") - F.col("__first") + F.lit(start))
            .drop("__pid", "__local", "__offset", "__first"))


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[Column], values: dict[str, Column]) -> DataFrame:
    """``df`` with, for each of ``values``, its sum over the rows of the group up to this one.

    The rows are dealt by ranges of (group, order), so a group of any size is spread over many
    tasks.  A group that goes on from one range to the next needs the sums of the ranges
    before, which are fewer than there are ranges.  Rows equal in ``order`` come in any order.
    """
    tie, names = F.col("__tie"), list(values)
    placed = stage(df.select("*", *[v.alias(f"__{n}") for n, v in values.items()])
                   .withColumn("__tie", F.monotonically_increasing_id())
                   .repartitionByRange(*group, *order, tie).withColumn("__part", F.spark_partition_id()), "running")
    parts = placed.groupBy("__part", *group).agg(*[F.sum(f"__{n}").alias(n) for n in names])
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (parts.select(F.col("__part").alias("__p"), *[F.col(g).alias(f"__g_{g}") for g in group],
                            *[F.sum(n).over(before).alias(f"__before_{n}") for n in names])
               .where(F.col(f"__before_{names[0]}").isNotNull()))
    upto = Window.partitionBy("__part", *group).orderBy(*order, tie).rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col("__part") == F.col("__p"), *[F.col(g).eqNullSafe(F.col(f"__g_{g}")) for g in group]]
    return (placed.select("*", *[F.sum(f"__{n}").over(upto).alias(f"__upto_{n}") for n in names])
            .join(F.broadcast(earlier), same, "left")
            .select(*df.columns, *[(F.col(f"__upto_{n}") + F.coalesce(f"__before_{n}", F.lit(0))).alias(n) for n in names]))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage like a checkpoint, but computes the plan a single time (a
    reliable RDD checkpoint of an uncached plan computes it twice), and the stored table
    survives the loss of any executor.
    """
    return df.sparkSession.read.parquet(staged_path(df, name))


def staged_path(df: DataFrame, name: str) -> str:
    """Like ``stage``, but gives the folder, for readers that need one (such as streams)."""
    path = run_dir(df.sparkSession, f"stage/{name}")
    df.write.mode("overwrite").parquet(path)
    _staged_paths().append(path)
    return path


_local = threading.local()


def _staged_paths() -> list[str]:
    if not hasattr(_local, "paths"):
        _local.paths = []
    return _local.paths


@contextmanager
def staged_tables_removed(spark: SparkSession) -> Iterator[None]:
    """Remove, when the block ends, the tables that ``stage`` wrote inside it (in this
    thread).  For work whose results are written elsewhere before the block ends, so
    the shared folder does not keep every run's intermediates."""
    paths = _staged_paths()
    start = len(paths)
    try:
        yield
    finally:
        mine = paths[start:]
        del paths[start:]
        _remove(spark, mine)


def drop_staged(spark: SparkSession, *names: str) -> None:
    """Remove the table that ``stage`` wrote last (in this thread) under each of ``names``, once
    every table made from it is staged itself: large steps need not all lie on disk at once."""
    paths = _staged_paths()
    for name in names:
        last = next(path for path in reversed(paths) if f"/stage/{name}/" in path)
        paths.remove(last)
        _remove(spark, [last])


def _remove(spark: SparkSession, paths: list[str]) -> None:
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(conf).delete(hpath, True)


def materialize_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Stage a derived table and report whether it is small enough to broadcast.

    The table is written once to the shared folder, so counting it and every later use
    read the stored rows instead of recomputing them.  Callers broadcast it only when it
    holds at most ``max_rows`` rows and fall back to a shuffle join beyond.
    """
    stored = stage(df, "small")
    return stored, stored.count() <= max_rows


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """``F.broadcast(df)`` when the size check passed, else ``df`` unchanged."""
    return F.broadcast(df) if small else df


# Most rows that one task takes on before they are dealt to more tasks.
TASK_ROWS = 100_000


def tasks_for(df: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """The number of tasks that keeps all cores busy and gives none over ``task_rows`` rows on average."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // task_rows))


def spread(df: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Round-robin the rows over all cores, and over more tasks when a task would get over ``task_rows`` rows.

    A scan is split by the size of its files, which compress well: one task may get millions of
    rows, and all per-row work before the first shuffle, with the memory it takes, would be in
    few tasks.  Input in enough partitions is returned unchanged.  Call it after selecting the
    needed columns, so only those are moved.  Streams pass through unchanged.
    """
    if df.isStreaming:
        return df
    tasks = tasks_for(df, task_rows)
    if df.rdd.getNumPartitions() < tasks:
        return df.repartition(tasks)
    return df


def spread_evenly(df: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """The rows dealt in equal parts to tasks in multiples of the cores, for work that goes over them many
    times.  Up to ``task_rows`` rows stay where they are."""
    if df.count() <= task_rows:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(-(-tasks_for(df, task_rows) // cores) * cores)


# Rows of one join key that one task handles on each side before the key is split.
HOT_KEY_ROWS = 1_000_000
# Pairs of one join key that one task builds before the key is split.
HOT_KEY_PAIRS = 100_000_000
# Largest hot-key table (rows) that is broadcast; a larger one is joined by a shuffle.
BROADCAST_HOT_KEYS = 100_000


def _salt_of_row(parts: Column) -> Column:
    """A bucket 0..parts-1 for each row from its position in its partition (partition id
    and row number), so exact repeats of a row spread over the buckets too.  Computed in
    the stage that reads the rows, where their order is fixed, a recomputed task gives
    the same buckets."""
    return F.pmod(F.xxhash64(F.monotonically_increasing_id()), parts).cast("int")


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
              hot_rows: int = HOT_KEY_ROWS, hot_pairs: int = HOT_KEY_PAIRS) -> DataFrame:
    """Inner equi-join on ``keys`` (same names on both sides, nulls never match) that
    splits hot keys over many tasks instead of joining each one in a single task.

    A key is hot when either side holds more than ``hot_rows`` rows of it, or both together
    make more than ``hot_pairs`` pairs.  A hot key with nl left and nr right rows becomes an
    sl x sr grid of buckets, sl = ceil(nl / part), sr = ceil(nr / part), where ``part`` is
    ``hot_rows``, or the square root of ``hot_pairs`` for a key with too many pairs: each left
    row takes one row of the grid and is repeated over its sr columns, each right row takes
    one column and is repeated over its sl rows, so every matching pair meets in exactly one
    bucket.  Other keys keep a single bucket.  The key counts are partial aggregations, so
    they shuffle at most one row per key and task.
    """
    keys = list(keys)
    present = [F.col(k).isNotNull() for k in keys]
    cond = present[0]
    for c in present[1:]:
        cond = cond & c

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    # A key missing on one side has no pairs, so only keys of both sides can be hot.
    crowded = F.col("__nl").cast("double") * F.col("__nr") > hot_pairs
    part = F.when(crowded, F.least(F.lit(hot_rows), F.lit(max(1, int(hot_pairs ** 0.5))))).otherwise(F.lit(hot_rows))
    hot = (counted(left, "__nl").join(counted(right, "__nr"), keys)
           .where(crowded | (F.col("__nl") > hot_rows) | (F.col("__nr") > hot_rows))
           .select(*keys, F.ceil(F.col("__nl") / part).cast("int").alias("__sl"),
                   F.ceil(F.col("__nr") / part).cast("int").alias("__sr")))
    hot = maybe_broadcast(*materialize_small(hot, BROADCAST_HOT_KEYS))

    def buckets(n: Column) -> Column:
        return F.sequence(F.lit(0), F.coalesce(n, F.lit(1)) - 1)

    lft = (left.join(hot, keys, "left")
           .withColumn("__a", F.when(F.col("__sl").isNull(), F.lit(0))
                       .otherwise(_salt_of_row(F.col("__sl"))))
           .withColumn("__b", F.explode(buckets(F.col("__sr"))))
           .drop("__sl", "__sr"))
    rgt = (right.join(hot, keys, "left")
           .withColumn("__b", F.when(F.col("__sr").isNull(), F.lit(0))
                       .otherwise(_salt_of_row(F.col("__sr"))))
           .withColumn("__a", F.explode(buckets(F.col("__sl"))))
           .drop("__sl", "__sr"))
    return lft.join(rgt, [*keys, "__a", "__b"]).drop("__a", "__b")
