"""Word-level reports over a folder of news tables.

Each report is a function ``(spark, tables_dir) -> DataFrame``.  The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables; the test suite
runs them side by side with the Spark plans.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfacets.functions.timeparts import timestamp_text
from newsfacets.functions.text import apply_steps, clean_text, delete_punctuation, squeeze_space
from newsfacets.operators import cooccurrence as co
from newsfacets.operators import distribution as dist
from newsfacets.operators import frequency as fq
from newsfacets.operators import graph
from newsfacets.sources.tables import TEXT_FIELDS, read_news, read_stop_words

# DuckDB fragment: both text fields stacked and cleaned like functions.text.cleaned_lower.
_CLEAN = (
    "lower(regexp_replace(regexp_replace({c}, '[''’]s|-', ' ', 'g'), "
    "'[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r]', '', 'g'))"
)
_STACKED_SQL = f"""
stacked AS (
  SELECT IDLink, Topic, PublishDate, 'Title' AS field, {_CLEAN.format(c='Title')} AS text FROM news_items
  UNION ALL
  SELECT IDLink, Topic, PublishDate, 'Headline' AS field, {_CLEAN.format(c='Headline')} AS text FROM news_items
),
tokens AS (
  SELECT IDLink, Topic, PublishDate, field, unnest(regexp_extract_all(text, '[a-z0-9_]+')) AS word
  FROM stacked WHERE text IS NOT NULL
)"""


def clean_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every news row with Title and Headline stripped of possessives, hyphens and punctuation."""
    news = read_news(spark, tables_dir)
    return news.select("IDLink", clean_text(F.col("Title")).alias("Title"),
                       clean_text(F.col("Headline")).alias("Headline"))


CLEAN_TEXT_FIELDS_SQL = """
SELECT IDLink,
  regexp_replace(regexp_replace(Title, '[''’]s|-', ' ', 'g'), '[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r]', '', 'g') AS Title,
  regexp_replace(regexp_replace(Headline, '[''’]s|-', ' ', 'g'), '[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r]', '', 'g') AS Headline
FROM news_items
"""


def word_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of both text fields per calendar day of publication."""
    return fq.word_counts_by_day(read_news(spark, tables_dir))


WORD_COUNTS_BY_DAY_SQL = f"""
WITH {_STACKED_SQL}
SELECT field, CAST(PublishDate AS DATE) AS date, word, count(*) AS count
FROM tokens GROUP BY ALL
"""


def word_counts_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word of each text field over all news rows."""
    return fq.word_counts(read_news(spark, tables_dir)).select("field", "word", "count")


WORD_COUNTS_TOTAL_SQL = f"""
WITH {_STACKED_SQL}
SELECT field, word, count(*) AS count FROM tokens GROUP BY ALL
"""


def word_counts_by_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per field and whole publication timestamp (as yyyy-MM-dd HH:mm:ss text)."""
    news = read_news(spark, tables_dir).select(
        timestamp_text(F.col("PublishDate")).alias("date"), *TEXT_FIELDS)
    return fq.word_counts(news, by=["date"]).select("field", "date", "word", "count")


WORD_COUNTS_BY_TIMESTAMP_SQL = f"""
WITH {_STACKED_SQL}
SELECT field, strftime(PublishDate, '%Y-%m-%d %H:%M:%S') AS date, word, count(*) AS count
FROM tokens GROUP BY ALL
"""


def word_counts_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per field and Topic as stored (a null Topic is its own group)."""
    news = read_news(spark, tables_dir).select(F.col("Topic").alias("topic"), *TEXT_FIELDS)
    return fq.word_counts(news, by=["topic"]).select("field", "topic", "word", "count")


def word_counts_indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall word counts per field with their 0-based position in the count ranking."""
    return fq.indexed_word_counts(read_news(spark, tables_dir))


WORD_COUNTS_INDEXED_SQL = f"""
WITH {_STACKED_SQL},
counts AS (SELECT field, word, count(*) AS count FROM tokens GROUP BY ALL)
SELECT field, row_number() OVER (PARTITION BY field ORDER BY count DESC, word) - 1 AS index, word, count
FROM counts
"""


def top_words_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent words of each topic and text field, with counts and ranks."""
    return fq.top_words_by_topic(read_news(spark, tables_dir), k=100)


TOP_WORDS_BY_TOPIC_SQL = f"""
WITH {_STACKED_SQL},
counts AS (SELECT field, Topic AS topic, word, count(*) AS count FROM tokens GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY field, topic ORDER BY count DESC, word) AS rank FROM counts)
SELECT field, topic, word, count, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 100
"""


def distinct_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct Topic values, exactly as stored (null included when present)."""
    return read_news(spark, tables_dir).select(F.col("Topic").alias("topic")).distinct()


DISTINCT_TOPICS_SQL = "SELECT DISTINCT Topic AS topic FROM news_items"


def cooccurrence_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item counts of vocabulary word pairs (word_a < word_b) per field and topic."""
    return co.cooccurrence_pairs(read_news(spark, tables_dir), k=100)


_VOCAB_SETS_SQL = f"""
WITH {_STACKED_SQL},
counts AS (SELECT field, Topic AS topic, word, count(*) AS count FROM tokens WHERE Topic IS NOT NULL GROUP BY ALL),
vocab AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY field, topic ORDER BY count DESC, word) AS rank FROM counts) WHERE rank <= 100),
rows AS (SELECT row_number() OVER () AS rid, field, Topic AS topic, text FROM stacked WHERE Topic IS NOT NULL AND text IS NOT NULL),
pieces AS (SELECT DISTINCT rid, field, topic, unnest(string_split(text, ' ')) AS word FROM rows),
hits AS (SELECT p.* FROM pieces p JOIN vocab v USING (field, topic, word))"""

COOCCURRENCE_PAIRS_SQL = f"""
{_VOCAB_SETS_SQL}
SELECT a.field, a.topic, a.word AS word_a, b.word AS word_b, count(*) AS count
FROM hits a JOIN hits b ON a.rid = b.rid AND a.field = b.field AND a.word < b.word
GROUP BY ALL
"""


def cooccurrence_matrix_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic's 100 x 100 co-occurrence matrix in wide form, columns c1..c100 by rank."""
    cells = co.cooccurrence_matrix(read_news(spark, tables_dir), k=100)
    return co.matrix_wide(cells, k=100)


def cooccurrence_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic's 100 x 100 co-occurrence grid in long form: one row per (row, column)
    rank pair with both words and the mirrored pair count (0 on the diagonal)."""
    return co.cooccurrence_matrix(read_news(spark, tables_dir), k=100)


def word_pmi_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pointwise mutual information of co-occurring vocabulary words per field and topic."""
    return co.word_pmi(read_news(spark, tables_dir), k=100)


WORD_PMI_BY_TOPIC_SQL = f"""
{_VOCAB_SETS_SQL},
n AS (SELECT field, topic, count(*) AS N FROM rows GROUP BY ALL),
df AS (SELECT field, topic, word, count(*) AS df FROM hits GROUP BY ALL),
pairs AS (SELECT a.field, a.topic, a.word AS word_a, b.word AS word_b, count(*) AS n_ab
          FROM hits a JOIN hits b ON a.rid = b.rid AND a.field = b.field AND a.word < b.word GROUP BY ALL)
SELECT p.field, p.topic, p.word_a, p.word_b, p.n_ab, ln(p.n_ab * n.N / (da.df * db.df)) AS pmi
FROM pairs p JOIN n USING (field, topic)
JOIN df da ON da.field = p.field AND da.topic = p.topic AND da.word = p.word_a
JOIN df db ON db.field = p.field AND db.topic = p.topic AND db.word = p.word_b
"""


def cooccurrence_word_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-walk importance of each vocabulary word in its topic's co-occurrence graph."""
    news = read_news(spark, tables_dir)
    vocab, _ = co.materialize_small(co.topic_vocabulary(news, 100), co.BROADCAST_VOCAB_ROWS)
    pairs = co.cooccurrence_pairs(news, vocab=vocab, k=100)
    return graph.word_rank(vocab, pairs)


def word_graph_components(spark: SparkSession, tables_dir: str,
                          min_pairs: int = 5) -> DataFrame:
    """Connected components of each topic's association graph (n_ab >= 5 and pmi > 0)."""
    news = read_news(spark, tables_dir)
    vocab, _ = co.materialize_small(co.topic_vocabulary(news, 100), co.BROADCAST_VOCAB_ROWS)
    pmi = co.word_pmi(news, k=100, vocab=vocab)
    edges = pmi.where((F.col("n_ab") >= min_pairs) & (F.col("pmi") > 0))
    return graph.word_components(vocab, edges)


def trending_words_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent title words per topic and day, stop words left out."""
    return fq.trending_words(read_news(spark, tables_dir), read_stop_words(spark, tables_dir), k=10)


TRENDING_WORDS_BY_DAY_SQL = f"""
WITH {_STACKED_SQL},
counts AS (SELECT Topic, CAST(PublishDate AS DATE) AS day, word, count(*) AS count FROM tokens
           WHERE field = 'Title' AND PublishDate IS NOT NULL AND word NOT IN (SELECT word FROM stop_words)
           GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY Topic, day ORDER BY count DESC, word) AS rank FROM counts)
SELECT Topic, day, CAST(rank AS INTEGER) AS rank, word, count FROM ranked WHERE rank <= 10
"""


def approx_distinct_words_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences and an estimated distinct-word count per field and topic."""
    return fq.approx_distinct_words(read_news(spark, tables_dir))


def approx_top_words_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words holding at least 1% of their field and topic's token occurrences."""
    return fq.frequent_words(read_news(spark, tables_dir), support=0.01)


# Word counts of every field in the three scopes of the word-count job.
WORD_COUNT_SCOPES_SQL = f"""
WITH {_STACKED_SQL}
SELECT field, 'total' AS scope, CAST(NULL AS VARCHAR) AS group_value, word, count(*) AS count FROM tokens GROUP BY ALL
UNION ALL
SELECT field, 'timestamp', strftime(PublishDate, '%Y-%m-%d %H:%M:%S'), word, count(*) FROM tokens GROUP BY ALL
UNION ALL
SELECT field, 'topic', Topic, word, count(*) FROM tokens GROUP BY ALL
"""

# Word counts per field and Topic as stored.
WORD_COUNTS_BY_TOPIC_SQL = f"""
WITH {_STACKED_SQL}
SELECT field, Topic AS topic, word, count(*) AS count FROM tokens GROUP BY ALL
"""

# The k x k co-occurrence grid of every (field, topic) vocabulary, k = 100.
COOCCURRENCE_CELLS_SQL = f"""
{_VOCAB_SETS_SQL},
pairs AS (SELECT a.field, a.topic, a.word AS word_a, b.word AS word_b, count(*) AS n
          FROM hits a JOIN hits b ON a.rid = b.rid AND a.field = b.field AND a.word < b.word GROUP BY ALL)
SELECT r.field, r.topic, CAST(r.rank AS INTEGER) AS row_rank, CAST(c.rank AS INTEGER) AS col_rank,
  r.word AS row_word, c.word AS col_word,
  CASE WHEN r.word = c.word THEN 0 ELSE coalesce(p.n, 0) END AS count
FROM vocab r JOIN vocab c ON r.field = c.field AND r.topic = c.topic
LEFT JOIN pairs p ON p.field = r.field AND p.topic = r.topic
  AND p.word_a = least(r.word, c.word) AND p.word_b = greatest(r.word, c.word)
"""


def spell_percent(c: Column) -> Column:
    """Each ``%`` as the word percent."""
    return F.replace(c, F.lit("%"), F.lit(" percent"))


# Chains of text steps by name.  Deleting punctuation first also deletes the percent signs.
HEADLINE_CHAINS: dict[str, Sequence[Callable[[Column], Column]]] = {
    "percent_first": [F.lower, spell_percent, delete_punctuation, squeeze_space],
    "punct_first": [F.lower, delete_punctuation, spell_percent, squeeze_space],
    "none": [],
}


def headline_step_chains(spark: SparkSession, tables_dir: str,
                         chains: Mapping[str, Sequence[Callable[[Column], Column]]] = HEADLINE_CHAINS) -> DataFrame:
    """Every headline after each of the named chains of text steps, in the chain's order."""
    texts = F.array(*[F.struct(F.lit(name).alias("chain"), apply_steps(F.col("Headline"), steps).alias("text"))
                      for name, steps in chains.items()])
    return read_news(spark, tables_dir).select("IDLink", F.inline(texts))


HEADLINE_STEP_CHAINS_SQL = """
WITH low AS (SELECT IDLink, Headline, lower(Headline) AS t FROM news_items),
chained AS (
  SELECT IDLink, 'percent_first' AS chain, regexp_replace(replace(t, '%', ' percent'), '[!-/:-@\\[-`{-~]', '', 'g') AS t FROM low
  UNION ALL
  SELECT IDLink, 'punct_first', replace(regexp_replace(t, '[!-/:-@\\[-`{-~]', '', 'g'), '%', ' percent') FROM low)
SELECT IDLink, chain, regexp_replace(t, '[ \\t\\n\\v\\f\\r]+', ' ', 'g') AS text FROM chained
UNION ALL
SELECT IDLink, 'none', Headline FROM low
"""


def distinctive_words_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 words of titles and of headlines that most set each topic apart from the others."""
    return fq.distinctive_words(read_news(spark, tables_dir), k=25)


DISTINCTIVE_WORDS_BY_TOPIC_SQL = f"""
WITH {_STACKED_SQL},
counts AS (SELECT field, lower(trim(Topic, ' ')) AS tp, word, count(*) AS a FROM tokens WHERE Topic IS NOT NULL GROUP BY ALL),
sums AS (SELECT *, sum(a) OVER (PARTITION BY field, word) - a AS b, sum(a) OVER (PARTITION BY field, tp) AS c,
           sum(a) OVER (PARTITION BY field) - sum(a) OVER (PARTITION BY field, tp) AS d FROM counts),
scored AS (SELECT *, 2 * (a * ln(a / (c * (a + b) / (c + d)))
             + CASE WHEN b > 0 THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END) AS score FROM sums WHERE a * d > b * c),
ranked AS (SELECT *, row_number() OVER (PARTITION BY field, tp ORDER BY score DESC, word) AS rank FROM scored)
SELECT field, tp AS topic, CAST(rank AS INTEGER) AS rank, word, a AS n_topic, CAST(b AS BIGINT) AS n_other, score
FROM ranked WHERE rank <= 25
"""


def word_popularity_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log popularity of the items holding a title word beside their topic's mean, per platform."""
    return dist.word_popularity(read_news(spark, tables_dir))


WORD_POPULARITY_EFFECT_SQL = f"""
WITH items AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, Topic, {_CLEAN.format(c='Title')} AS text, Facebook, GooglePlus, LinkedIn
  FROM news_items WHERE Topic IS NOT NULL AND Title IS NOT NULL),
long AS (SELECT rid, Topic, 'Facebook' AS platform, Facebook AS value FROM items
  UNION ALL SELECT rid, Topic, 'GooglePlus', GooglePlus FROM items
  UNION ALL SELECT rid, Topic, 'LinkedIn', LinkedIn FROM items),
logs AS (SELECT rid, Topic, platform, ln(value) AS y FROM long WHERE value > 0),
means AS (SELECT platform, Topic, avg(y) AS m FROM logs GROUP BY ALL),
words AS (SELECT DISTINCT rid, unnest(regexp_extract_all(text, '[a-z0-9_]+')) AS word FROM items)
SELECT l.platform, l.Topic AS topic, w.word, count(*) AS n_items, avg(l.y) AS mean_log_popularity,
  any_value(m.m) AS topic_mean_log_popularity
FROM logs l JOIN words w USING (rid) JOIN means m ON m.platform = l.platform AND m.Topic = l.Topic
GROUP BY l.platform, l.Topic, w.word
"""
