"""Words that stand together, three or more at a time, counted one set size after the other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfacets.functions.text import word_tokens
from newsfacets.operators.common import attach_scalar, spread, stage
from newsfacets.operators.events import plain_topic

LEAST_ITEMS = 10
LEAST_PERCENT = 1
LEAST_WORDS = 3
# Sets that are counted together, which bounds the memory of a task.
SETS_AT_ONCE = 4096
RULES = "topic string, antecedent string, consequent string, n_items bigint, confidence double, lift double"


def topic_word_rules(news: DataFrame, stop_words: DataFrame, least_items: int = LEAST_ITEMS,
                     least_percent: float = LEAST_PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per topic, set of words and word of the set, the ``consequent``; ``antecedent`` has the others.

    A set counts if at least ``least_items`` of the topic's headlines hold all its words, and more
    than ``least_percent`` of them.  ``confidence`` is the share of the headlines with the
    antecedent that also hold the consequent, and ``lift`` how many times its usual share that is.
    Repeated rows count each; how often a headline repeats a word does not matter.
    """
    rows = spread(news.where(F.col("Topic").isNotNull() & F.col("Headline").isNotNull())
                  .select(plain_topic().alias("topic"), "Headline"))
    left_out = stop_words.agg(F.collect_set("word").alias("left_out"))
    baskets = stage(attach_scalar(rows.select("topic", word_tokens(F.col("Headline")).alias("words")), left_out)
                    .select("topic", F.array_except("words", "left_out").alias("words")), "baskets")
    # The query topics of the collection are few and do not grow with it.
    sizes = {r["topic"]: r["n"] for r in baskets.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).collect()}
    least = {t: max(least_items, int(n * least_percent // 100) + 1) for t, n in sizes.items()}
    # A share of the headlines bounds the number of frequent words and sets, however many headlines there are.
    words = baskets.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n"))
    enough = F.lit(False)
    for t, n in least.items():
        enough = enough | ((F.col("topic") == t) & (F.col("n") >= n))
    level = {(r["topic"], (r["word"],)): r["n"] for r in words.where(enough).collect()}
    if not level:
        return news.sparkSession.createDataFrame([], RULES)
    frequent = F.create_map(*[x for t in sizes for x in (F.lit(t), F.array(*[F.lit(w) for of, (w,) in sorted(level) if of == t]).cast("array<string>"))])
    kept = stage(baskets.select("topic", F.array_intersect("words", frequent[F.col("topic")]).alias("words")).where(F.size("words") > 1), "frequent_words")
    found = dict(level)
    while candidates := _one_larger(level):
        counts = _held_together(kept, candidates)
        level = {(r["topic"], candidates[r["topic"]][r["set"]]): r["n"] for r in counts.collect() if r["n"] >= least[r["topic"]]}
        found |= level
    sets = stage(news.sparkSession.createDataFrame([(t, sizes[t], list(ws), n) for (t, ws), n in found.items()],
                                                   "topic string, n bigint, words array<string>, freq bigint"), "word_sets")
    one = sets.where(F.size("words") == 1).select(F.col("topic").alias("t1"), F.col("words")[0].alias("word"), F.col("freq").alias("with_word"))
    rest = sets.select(F.col("topic").alias("t2"), F.col("words").alias("others"), F.col("freq").alias("with_others"))
    rules = (sets.where(F.size("words") >= least_words).select("*", F.explode("words").alias("consequent"))
             .withColumn("antecedent", F.array_remove("words", F.col("consequent"))))
    return (rules.join(rest, (F.col("topic") == F.col("t2")) & (F.col("antecedent") == F.col("others")))
            .join(one, (F.col("topic") == F.col("t1")) & (F.col("consequent") == F.col("word")))
            .withColumn("confidence", F.col("freq") / F.col("with_others"))
            .select("topic", F.array_join("antecedent", " ").alias("antecedent"), "consequent", F.col("freq").alias("n_items"),
                    "confidence", (F.col("confidence") * F.col("n") / F.col("with_word")).alias("lift")))


def _one_larger(level: dict[tuple[str, tuple[str, ...]], int]) -> dict[str, list[tuple[str, ...]]]:
    """Per topic, the sets with one word more all of whose parts are in ``level``; words ascend within a set."""
    starts: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    for topic, words in sorted(level):
        starts.setdefault((topic, words[:-1]), []).append(words[-1])
    larger: dict[str, list[tuple[str, ...]]] = {}
    for (topic, start), ends in starts.items():
        for pair in combinations(ends, 2):
            words = start + pair
            if all((topic, part) in level for part in combinations(words, len(words) - 1)):
                larger.setdefault(topic, []).append(words)
    return larger


def _held_together(baskets: DataFrame, candidates: dict[str, list[tuple[str, ...]]]) -> DataFrame:
    """How many baskets of its topic hold all words of each set: topic, set (its place in ``candidates``) and n.

    A word is a row of bits, one per basket, so a set is counted by joining the bits of its words."""
    coded = {}
    for topic, sets in candidates.items():
        words = sorted({w for s in sets for w in s})
        place = {w: i for i, w in enumerate(words)}
        coded[topic] = words, np.array([[place[w] for w in s] for s in sets])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {t: np.zeros(len(sets), np.int64) for t, (_, sets) in coded.items()}
        for batch in batches:
            for topic, (words, sets) in coded.items():
                lists = batch.filter(pc.equal(batch["topic"], topic))["words"]
                codes = pc.index_in(lists.flatten(), pa.array(words, lists.type.value_type))
                known = codes.is_valid().to_numpy(zero_copy_only=False)
                held = np.zeros((len(words), len(lists)), bool)
                held[codes.drop_null().to_numpy(), pc.list_parent_indices(lists).to_numpy()[known]] = True
                bits = np.packbits(held, axis=1)
                for i in range(0, len(sets), SETS_AT_ONCE):
                    together = np.bitwise_and.reduce([bits[c] for c in sets[i:i + SETS_AT_ONCE].T])
                    totals[topic][i:i + SETS_AT_ONCE] += np.bitwise_count(together).sum(axis=1, dtype=np.int64)
        for topic, n in totals.items():
            yield pa.RecordBatch.from_pydict({"topic": pa.array([topic] * len(n), pa.string()), "set": pa.array(np.arange(len(n))), "n": pa.array(n)})

    return (baskets.mapInArrow(count, "topic string, set bigint, n bigint")
            .groupBy("topic", "set").agg(F.sum("n").alias("n")))
