"""Model-based reports: each fits on the training rows, saves the fitted model under the
output folder and returns predictions for the held-out rows (or per-row assignments)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfacets.operators import bag_of_words as bow
from newsfacets.operators import models
from newsfacets.session import run_dir
from newsfacets.sources.tables import read_feedback_series, read_news, read_stop_words


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else run_dir(spark, name)


def final_popularity_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Predict ln(1 + popularity after two days) from the first two hours of a series.

    Saves the model and a held-out report (mse beside the ln(1 + TS6) baseline)."""
    out = _out(spark, "final_popularity_model", out_dir)
    rows = models.early_feature_rows(read_feedback_series(spark, tables_dir))
    held = models.is_held_out(F.col("IDLink"))
    model = models.fit_final_popularity(rows.where(~held))
    model.write().overwrite().save(f"{out}/model")
    scored = models.score_final_popularity(model, rows.where(held))
    scored.write.mode("overwrite").parquet(f"{out}/holdout")
    scored = spark.read.parquet(f"{out}/holdout")
    models.regression_report(scored).write.mode("overwrite").json(f"{out}/report")
    return scored.select("FileName", "IDLink", "prediction")


def headline_sentiment_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Learn headline sentiment from headline words; predictions for held-out rows."""
    out = _out(spark, "headline_sentiment_model", out_dir)
    rows = models.headline_rows(read_news(spark, tables_dir))
    held = models.is_held_out(F.col("IDLink"))
    model = models.fit_headline_sentiment(rows.where(~held))
    model.write().overwrite().save(f"{out}/model")
    return model.transform(rows.where(held)).select("IDLink", "prediction")


def topic_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify items into their query topic from title and headline words."""
    out = _out(spark, "topic_classifier", out_dir)
    rows = models.topic_rows(read_news(spark, tables_dir))
    held = models.is_held_out(F.col("IDLink"))
    model = models.fit_topic_classifier(rows.where(~held))
    model.write().overwrite().save(f"{out}/model")
    return model.transform(rows.where(held)).select("IDLink", "predicted")


def headline_topic_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         k: int = 5) -> DataFrame:
    """LDA topic mixtures of economy headlines over the kept bag-of-words vocabulary."""
    out = _out(spark, "headline_topic_model", out_dir)
    pattern = bow.stop_pattern_from(read_stop_words(spark, tables_dir))
    docs = bow.documents(read_news(spark, tables_dir), pattern, topic="economy")
    vocab, _ = bow.materialize_small(bow.frequent_terms(docs, bow.term_counts(docs)),
                                     bow.BROADCAST_TERMS_ROWS)
    terms = [r["term"] for r in vocab.orderBy("term").select("term").collect()]
    with_terms = docs.where(F.col("terms").isNotNull())
    cv, lda = models.fit_headline_topics(with_terms, terms, k=k)
    lda.write().overwrite().save(f"{out}/lda")
    cv.write().overwrite().save(f"{out}/vocabulary")
    return models.topic_mixtures(cv, lda, with_terms)


def feedback_curve_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five clusters of normalised popularity growth curves, with each row's distance."""
    return models.cluster_curves(models.curve_rows(read_feedback_series(spark, tables_dir)), k=k)
