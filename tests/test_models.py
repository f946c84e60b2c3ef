"""Held-out quality of the learned models and the fixed-point law of the curve clusters."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsfacets.operators import models
from newsfacets.plans import model_reports
from newsfacets.sources.tables import read_feedback_series, read_news


def test_final_popularity_beats_baseline(spark, sf01):
    out = tempfile.mkdtemp(prefix="fp-")
    pred = model_reports.final_popularity_model(spark, sf01, out)
    report = spark.read.json(f"{out}/report").first()
    assert pred.count() == report["n"] > 0
    assert report["mse"] <= 0.8 * report["baseline_mse"]


def test_headline_sentiment_correlates(spark, sf01):
    pred = model_reports.headline_sentiment_model(spark, sf01, tempfile.mkdtemp(prefix="hs-"))
    rows = models.headline_rows(read_news(spark, sf01))
    held = rows.where(models.is_held_out(F.col("IDLink")))
    train_mean = rows.where(~models.is_held_out(F.col("IDLink"))).agg(F.avg("SentimentHeadline")).first()[0]
    # Predictions line up with held-out rows by IDLink; repeats of an item share one row here.
    joined = pred.dropDuplicates(["IDLink"]).join(held.dropDuplicates(["IDLink"]), "IDLink")
    stats = joined.agg(F.corr("prediction", "SentimentHeadline").alias("r"),
                       F.avg(F.pow(F.col("prediction") - F.col("SentimentHeadline"), 2)).alias("mse"),
                       F.avg(F.pow(F.lit(train_mean) - F.col("SentimentHeadline"), 2)).alias("base")).first()
    assert stats["r"] >= 0.5
    assert stats["mse"] < stats["base"]


def test_topic_classifier_accuracy(spark, sf01):
    pred = model_reports.topic_classifier(spark, sf01, tempfile.mkdtemp(prefix="tc-"))
    rows = models.topic_rows(read_news(spark, sf01)).where(models.is_held_out(F.col("IDLink")))
    assert pred.count() == rows.count()
    truth = rows.select("IDLink", "topic").dropDuplicates(["IDLink"])
    acc = pred.join(truth, "IDLink").agg(F.avg((F.col("predicted") == F.col("topic")).cast("double"))).first()[0]
    share = rows.groupBy("topic").count().agg(F.max("count")).first()[0] / rows.count()
    assert acc >= 0.8 and acc > share


def test_curve_clusters_are_a_fixed_point(spark, sf001):
    rows = models.curve_rows(read_feedback_series(spark, sf001))
    out = models.cluster_curves(rows, k=5)
    joined = out.join(rows.select("FileName", "IDLink", "curve").dropDuplicates(["FileName", "IDLink"]),
                      ["FileName", "IDLink"]).toPandas()
    assert len(out.toPandas()) == rows.count()
    curves = np.array(joined["curve"].tolist())
    labels = joined["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    centers = np.array([curves[labels == j].mean(axis=0) for j in range(5)])
    d = ((curves[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(labels)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert np.allclose(own, joined["dist"], atol=1e-9)


def test_headline_topic_mixtures_sum_to_one(spark, sf001):
    mix = model_reports.headline_topic_model(spark, sf001, tempfile.mkdtemp(prefix="lda-"), k=3)
    for r in mix.collect():
        assert sum(r.mixture) == pytest.approx(1.0, abs=1e-6)
        assert 0 <= r.top_topic < 3


def test_curve_clusters_without_complete_curves(spark, data_root):
    # In the dirty tables every series misses at least one slice, so no curve qualifies.
    feedback = read_feedback_series(spark, f"{data_root}/odd")
    rows = models.curve_rows(feedback)
    assert rows.count() == 0
    out = models.cluster_curves(rows)
    assert out.columns == ["FileName", "IDLink", "cluster", "dist"]
    assert out.count() == 0
