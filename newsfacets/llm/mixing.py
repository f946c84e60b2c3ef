"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the mix by its weight, up to a number of copies of all it has.
Whole copies of a source are certain for all its documents; the rest of its target is drawn
without replacement, each document with a probability in proportion to its words.  Documents
so long that this reaches one are certain.  Documents are ranked by their random odds divided
by the odds of their inclusion, and the lowest ranks are taken while they fit; one more
document closes the gap.  The draw depends on document ids and on where rows stand in their
files, so reruns over the same files agree.

No source is ever ranked as a whole: a histogram of the ranks finds the narrow range in
which the target is reached, and only that range is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsfacets.llm.words import WORD_PATTERN
from newsfacets.operators.common import materialize_small, maybe_broadcast, numbered, stage
from newsfacets.sources.tables import table_path

# Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
# Words in the mix for each word of the corpus, and the most copies of one document.
MIX_RATIO = 1.5
MAX_COPIES = 2
# Steps of the histogram over a source's ranks.
RANK_STEPS = 65_536
# Largest table of sources sent to all executors.
BROADCAST_SOURCES = 1_000_000


def n_words(text: Column) -> Column:
    """Words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def targets(sources: DataFrame, total: float, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to sources with a ``weight`` and a ``source_size``: ``total`` shared by weight, where
    no source gets more than ``max_copies`` of its size and what it leaves goes to the others by weight."""
    cap = F.col("source_size") * float(max_copies)
    capped, level = -1, 0.0
    while True:
        full = F.col("weight") * level > cap
        row = sources.agg(F.count_if(full), F.sum(F.when(full, cap).otherwise(0.0)),
                          F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if row[0] == capped or not row[2]:
            break
        capped, level = row[0] if level else -1, (total - row[1]) / row[2]
    return sources.withColumn("target", F.least(F.col("weight") * level, cap))


def _rates(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """The inclusion probability for each word of a document, for every source of ``plan`` with a ``rest`` to draw.

    With the longest documents certain, the others share what is left of the rest by their
    words.  Going down from the longest, the first size that does not come out as certain
    gives the rate.  Documents of one size are counted before anything is sorted.
    """
    downwards = Window.partitionBy("s").orderBy(F.desc("size"))
    upwards = Window.partitionBy("s").orderBy("size")
    same = (sizes.where("size > 0").groupBy(F.col("source").alias("s"), "size").agg(F.sum("size").alias("words"))
            .join(plan.where("rest > 0").select("source", "rest"), F.col("s").eqNullSafe(F.col("source"))))
    rate = (F.col("rest") - (F.sum("words").over(downwards) - F.col("words"))) / F.sum(
        F.col("words") * F.col("size").cast("double")).over(upwards)
    return (same.select("s", "size", rate.alias("rate")).groupBy("s")
            .agg(F.coalesce(F.max(F.when(F.col("rate") * F.col("size") < 1, F.col("rate"))), F.lit(1.0)).alias("rate")))


def _rank(row: Column, size: Column, rate: Column, seed: int) -> Column:
    """Random odds over inclusion odds, r, as r / (1 + r), which keeps the order and lies in [0, 1); 0 if certain."""
    inclusion = F.least(F.lit(1.0), rate * size)
    u = (F.pmod(F.xxhash64(F.lit(seed), row), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = u / (1 - u) * (1 - inclusion)
    return F.try_divide(odds, odds + inclusion)


def mixture_plan(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, ratio: float = MIX_RATIO,
                 max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """Per source of ``rows`` (id, source, size): its size, target, certain ``whole`` copies, the ``rate`` of
    inclusion per word for one more, and the ranks that get it: those less than ``below``, then up to
    ``upto``, and ``last``, that of the remaining document which best closes the gap."""
    sizes = stage(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    order = numbered(sizes, [], [F.col("source").asc_nulls_last()], "n", start=0)
    sources = stage(order.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                            (F.col("n") % len(weights) + 1).cast("int"))), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    copies = F.try_divide(F.col("target"), F.col("source_size"))
    whole = F.coalesce(F.floor(copies + 1e-9), F.lit(0))
    plan = stage(targets(sources, total * ratio, max_copies)
                 .select("source", "source_size", "target", whole.alias("whole"))
                 .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))), "targets")
    plan = stage(plan.join(_rates(rows, plan), F.col("source").eqNullSafe(F.col("s")), "left").drop("s"), "rates")
    plan, small = materialize_small(plan, BROADCAST_SOURCES)
    open_ = maybe_broadcast(plan.where("rest > 0").select(F.col("source").alias("s"), "rate", "rest"), small)
    ranked = (rows.where("size > 0").join(open_, F.col("source").eqNullSafe(F.col("s")))
              .select("s", "rest", "size", "id", _rank(F.col("id"), F.col("size"), F.col("rate"), seed).alias("rank"))
              .withColumn("step", F.floor(F.col("rank") * RANK_STEPS)))
    upwards = Window.partitionBy("s").orderBy("step")
    steps = (ranked.groupBy("s", "rest", "step").agg(F.sum("size").alias("words"))
             .withColumn("before", F.sum("words").over(upwards) - F.col("words"))
             .where("before <= rest and before + words > rest"))
    steps, few = materialize_small(steps.select(F.col("s").alias("t"), F.col("step").alias("at"), "before"), BROADCAST_SOURCES)
    inside = (ranked.join(maybe_broadcast(steps, few), F.col("s").eqNullSafe(F.col("t")) & (F.col("step") == F.col("at")))
              .withColumn("done", F.col("before") - F.col("size")
                          + F.sum("size").over(Window.partitionBy("s").orderBy("rank", "id")
                                               .rowsBetween(Window.unboundedPreceding, 0))))
    fits = F.col("done") + F.col("size") <= F.col("rest")
    cuts = (inside.groupBy(F.col("s").alias("t"), "rest", "before")
            .agg((F.first("at") / RANK_STEPS).alias("below"), F.max(F.when(fits, F.col("rank"))).alias("upto"),
                 F.max(F.when(fits, F.col("done") + F.col("size"))).alias("filled"))
            .select("t", "below", "upto", (F.col("rest") - F.coalesce("filled", "before")).alias("gap")))
    cuts, few = materialize_small(cuts, BROADCAST_SOURCES)
    off = F.abs(F.col("size") - F.col("gap"))
    last = (ranked.join(maybe_broadcast(cuts, few), F.col("s").eqNullSafe(F.col("t")))
            .where((F.col("rank") >= F.col("below")) & (F.col("upto").isNull() | (F.col("rank") > F.col("upto")))
                   & (off < F.col("gap")))
            .groupBy(F.col("s").alias("u")).agg(F.min(F.struct(off, "rank"))["rank"].alias("last")))
    return stage(plan.join(cuts.drop("gap"), F.col("source").eqNullSafe(F.col("t")), "left")
                 .join(last, F.col("source").eqNullSafe(F.col("u")), "left").drop("t", "u", "rest"), "mixture")


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0,
          **plan: object) -> DataFrame:
    """Every row of ``docs`` (read from Parquet files) as the struct ``row``, with its ``size``, ``source_size``, ``target`` and ``copies`` (how
    often the mix takes it), by ``mixture_plan(**plan)``.

    A null source is a source of its own, after all others; a null or empty text has no
    words and is taken as often as the whole copies of its source.  Rows that repeat an id
    are drawn one by one.  A table without rows gives none.
    """
    place = F.xxhash64(F.col(id_col).cast("long"), "_metadata.file_name", "_metadata.row_index")
    rows = docs.select(F.struct("*").alias("row"), place.alias("id"), F.col(source_col).alias("from"),
                       n_words(F.col(text_col)).alias("size"))
    sizes = stage(rows.select("id", F.col("from").alias("source"), "size"), "sizes")
    sources, small = materialize_small(mixture_plan(sizes, seed=seed, **plan), BROADCAST_SOURCES)
    rank = _rank(F.col("id"), F.col("size"), F.col("rate"), seed)
    chosen = [rank < F.col("below"), rank <= F.col("upto"), rank == F.col("last")]
    drawn = (F.col("size") > 0) & F.col("rate").isNotNull() & F.exists(F.array(*chosen), lambda c: F.coalesce(c, F.lit(False)))
    return (rows.join(maybe_broadcast(sources, small), F.col("from").eqNullSafe(F.col("source")))
            .select("row", "size", "source_size", "target", (F.col("whole") + drawn.cast("int")).cast("int").alias("copies")))


def mixture(docs: DataFrame, **options: object) -> DataFrame:
    """The documents of the mix, each row as often as it is taken."""
    return (mixed(docs, **options).select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("one"))
            .select("row.*"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document of the documents table go into a mix of its sources."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "source")
    return mixed(docs).select("row.doc_id", "size", "source_size", "target",
                              (F.col("size") * F.col("copies")).alias("taken"), "row.source")
