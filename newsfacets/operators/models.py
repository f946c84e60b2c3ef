"""Learned models over the news and feedback tables, with Spark ML.

Features are built with native expressions and Spark ML transformers; fitting and
scoring are distributed.  Hold-out rows are those whose IDLink ends in 0 (IDLink % 10 = 0),
so every repeat of an item falls on the same side.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import (
    CountVectorizerModel, HashingTF, IndexToString, Interaction, OneHotEncoder, StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfacets.functions.feedback import levels, platform_of, sentinel_as_zero, topic_of
from newsfacets.functions.text import word_tokens
from newsfacets.operators.common import TASK_ROWS, spread, spread_evenly, stage
from newsfacets.sources.tables import N_SLICES, TOPICS


def is_held_out(id_col: Column) -> Column:
    """Rows kept out of training: IDLink % 10 = 0."""
    return F.pmod(id_col, F.lit(10)) == 0


def _squared_error(a: Column, b: Column) -> Column:
    return F.pow(a - b, 2)


# ---------------------------------------------------------------- final popularity


def early_feature_rows(feedback: DataFrame, early_slices: int = 6) -> DataFrame:
    """Series with the first ``early_slices`` levels and TS144 set: FileName, IDLink,
    Platform, Topic, x1..xn = ln(1 + level) (-1 read as 0), label y = ln(1 + TS144)."""
    early = [f"TS{i}" for i in range(1, early_slices + 1)]
    cond = F.col(f"TS{N_SLICES}").isNotNull()
    for c in early:
        cond = cond & F.col(c).isNotNull()
    log1p0 = lambda c: F.log1p(F.greatest(sentinel_as_zero(F.col(c)), F.lit(0)))
    return spread(feedback.where(cond)).select(
        "FileName", "IDLink",
        platform_of(F.col("FileName")).alias("Platform"), topic_of(F.col("FileName")).alias("Topic"),
        *[log1p0(c).alias(f"x{i}") for i, c in enumerate(early, start=1)],
        log1p0(f"TS{N_SLICES}").alias("y"))


def fit_final_popularity(rows: DataFrame, early_slices: int = 6):
    """Linear regression of y on the early log levels, their growth and the topic, with
    every term also crossed with the platform (growth differs by platform).  One
    distributed pass of normal-equation statistics; returns the fitted pipeline."""
    xs = [f"x{i}" for i in range(1, early_slices + 1)]
    rows = rows.withColumn("growth", F.col(xs[-1]) - F.col(xs[0]))
    stages = [
        StringIndexer(inputCols=["Platform", "Topic"], outputCols=["p_idx", "t_idx"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["p_idx", "t_idx"], outputCols=["p_vec", "t_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*xs, "growth", "p_vec", "t_vec"], outputCol="base"),
        Interaction(inputCols=["p_vec", "base"], outputCol="by_platform"),
        VectorAssembler(inputCols=["base", "by_platform"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="y", regParam=0.0),
    ]
    return Pipeline(stages=stages).fit(rows)


def score_final_popularity(model, rows: DataFrame, early_slices: int = 6) -> DataFrame:
    """FileName, IDLink, prediction, y and the baseline ln(1 + TS_n) for the given rows."""
    xs = [f"x{i}" for i in range(1, early_slices + 1)]
    rows = rows.withColumn("growth", F.col(xs[-1]) - F.col(xs[0]))
    return model.transform(rows).select("FileName", "IDLink", "prediction", "y",
                                        F.col(xs[-1]).alias("baseline"))


def regression_report(scored: DataFrame) -> DataFrame:
    """Held-out mean squared error of the prediction and of the baseline."""
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg(_squared_error(F.col("prediction"), F.col("y"))).alias("mse"),
                      F.avg(_squared_error(F.col("baseline"), F.col("y"))).alias("baseline_mse"))


# ---------------------------------------------------------------- headline sentiment


# Places that a word's count is hashed to, whatever its frequency.
WORD_FEATURES = 1 << 18


def fit_headline_sentiment(train: DataFrame):
    """Ridge regression of SentimentHeadline on the headline's token counts."""
    stages = [
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=WORD_FEATURES),
        LinearRegression(featuresCol="features", labelCol="SentimentHeadline", regParam=0.05,
                         elasticNetParam=0.0, maxIter=30),
    ]
    return Pipeline(stages=stages).fit(train)


def headline_rows(news: DataFrame) -> DataFrame:
    """News rows with a headline and a headline score: IDLink, tokens, SentimentHeadline."""
    return (spread(news.where(F.col("Headline").isNotNull() & F.col("SentimentHeadline").isNotNull())
                   .select("IDLink", "Headline", "SentimentHeadline"))
            .select("IDLink", word_tokens(F.col("Headline")).alias("tokens"), "SentimentHeadline"))


# ---------------------------------------------------------------- topic classifier


def topic_rows(news: DataFrame, topics: list[str] = TOPICS) -> DataFrame:
    """Rows whose trimmed, lower-cased Topic is a known topic: IDLink, label text, tokens of
    Title and Headline together."""
    label = F.lower(F.trim(F.col("Topic")))
    tokens = F.concat(F.coalesce(word_tokens(F.col("Title")), F.array().cast("array<string>")),
                      F.coalesce(word_tokens(F.col("Headline")), F.array().cast("array<string>")))
    return (spread(news.where(label.isin(*topics)).select("IDLink", "Topic", "Title", "Headline"))
            .select("IDLink", label.alias("topic"), tokens.alias("tokens")))


def fit_topic_classifier(train: DataFrame):
    """Multinomial naive Bayes over token counts; predicted labels are topic names."""
    indexer = StringIndexer(inputCol="topic", outputCol="label").fit(train)
    stages = [
        indexer,
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=WORD_FEATURES),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
    ]
    return Pipeline(stages=stages).fit(train)


# ---------------------------------------------------------------- headline topic model


def fit_headline_topics(docs: DataFrame, vocabulary: list[str], k: int = 5, seed: int = 3):
    """LDA over document term counts restricted to ``vocabulary``; returns (vectorizer, lda)."""
    cv = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features")
    # Every pass takes the whole corpus, so equal tasks count: a few files of unequal length leave cores idle.
    counted = spread_evenly(stage(cv.transform(_with_terms(cv, docs)).select("features"), "topic_counts"))
    lda = LDA(k=k, maxIter=15, seed=seed, optimizer="online", subsamplingRate=1.0, featuresCol="features").fit(counted)
    return cv, lda


def _with_terms(cv, docs: DataFrame) -> DataFrame:
    """Documents holding at least one vocabulary term (others have no mixture)."""
    return docs.where(F.arrays_overlap("terms", F.array(*map(F.lit, cv.vocabulary))))


def topic_mixtures(cv, lda, docs: DataFrame) -> DataFrame:
    """doc_no, IDLink, the topic mixture and its most likely topic per document that holds
    at least one vocabulary term."""
    out = lda.transform(cv.transform(_with_terms(cv, docs)))
    mix = vector_to_array(F.col("topicDistribution"))
    return out.select("doc_no", "IDLink", mix.alias("mixture"),
                      (F.array_position(mix, F.array_max(mix)) - 1).cast("int").alias("top_topic"))


# ---------------------------------------------------------------- curve clusters


def curve_rows(feedback: DataFrame) -> DataFrame:
    """Series with no null slice and TS144 > 0: FileName, IDLink and the normalised curve
    (each level over TS144, -1 read as 0)."""
    final = F.col(f"TS{N_SLICES}")
    lv = levels()
    complete = F.forall(lv, lambda x: x.isNotNull())
    curve = F.transform(lv, lambda x: F.when(x == -1, F.lit(0)).otherwise(x).cast("double") / final)
    return spread(feedback.where(complete & (final > 0))).select("FileName", "IDLink", curve.alias("curve"))


def _assign(rows: DataFrame, centers: list[list[float]]) -> DataFrame:
    dists = [F.aggregate(F.zip_with("curve", F.array(*[F.lit(float(v)) for v in c]),
                                    lambda a, b: (a - b) * (a - b)),
                         F.lit(0.0), lambda acc, x: acc + x) for c in centers]
    arr = F.array(*dists)
    best = (F.array_position(arr, F.array_min(arr)) - 1).cast("int")
    return rows.withColumn("cluster", best).withColumn("dist", F.array_min(arr))


def curve_vectors(rows: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """The curves as ``features``, a bounded number in each task: stored curves are a small part
    of the size that they have in memory, where the fit keeps them."""
    return spread(rows.select("curve"), task_rows).select(array_to_vector("curve").alias("features"))


def cluster_curves(rows: DataFrame, k: int = 5, seed: int = 5) -> DataFrame:
    """k-means of the curves to a fixed point: centroids equal the mean curve of their rows
    and every row sits with a nearest centroid.

    Spark ML's k-means|| gives the start; Lloyd rounds then run until the centroids stop
    moving or the total distance falls no further.  Each round is one distributed pass whose result is k centroids (k x 144
    numbers), so nothing grows with the row count on the driver and no lineage builds up.
    A cluster left empty is restarted at the row farthest from its centroid, which lowers
    the total distance, so the rounds end.  Fewer distinct curves than ``k`` make a cluster
    each; no complete curve gives no rows.
    """
    rows = stage(rows.select("FileName", "IDLink", "curve"), "curves")
    if rows.isEmpty():
        return rows.select("FileName", "IDLink", F.lit(None).cast("int").alias("cluster"),
                           F.lit(None).cast("double").alias("dist"))
    k = rows.select("curve").distinct().limit(k).count()
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, initMode="k-means||").fit(curve_vectors(rows))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    dim = N_SLICES
    least = float("inf")
    while True:
        assigned = _assign(rows, centers)
        stats = assigned.groupBy("cluster").agg(
            F.sum("dist").alias("total"), *[F.avg(F.col("curve")[i]).alias(f"m{i}") for i in range(dim)])
        clusters = stats.collect()
        found = {r["cluster"]: [r[f"m{i}"] for i in range(dim)] for r in clusters}
        total = sum(r["total"] for r in sorted(clusters))
        new = []
        for j in range(k):
            if j in found:
                new.append(found[j])
            else:
                far = assigned.orderBy(F.desc("dist")).select("curve").first()
                new.append(list(map(float, far["curve"])))
        moved = max(abs(a - b) for c_old, c_new in zip(centers, new) for a, b in zip(c_old, c_new))
        centers = new
        # Means of large ratios carry rounding noise, so they may never stand still.
        if moved <= 1e-12 or total >= least:
            break
        least = total
    return _assign(rows, centers).select("FileName", "IDLink", "cluster", "dist")
