"""The all-analyses entry point resumes without redoing finished analyses."""

from __future__ import annotations

import os
import tempfile

from newsfacets.plans import jobs
from newsfacets.plans.restart import run_all


def test_resume_skips_finished_and_reruns_unfinished(spark, sf001):
    out = tempfile.mkdtemp(prefix="restart-")
    calls = []

    def failing(spark_, tables_dir, out_dir):
        calls.append("fail")
        raise RuntimeError("stopped part way")

    def counting(spark_, tables_dir, out_dir):
        calls.append("ok")
        return jobs.topic_sentiment_job(spark_, tables_dir, out_dir)

    first = [("topic_sentiment_job", jobs.topic_sentiment_job, "summary"),
             ("news_volume_job", failing, "daily")]
    try:
        run_all(spark, sf001, out, analyses=first)
    except RuntimeError:
        pass
    second = [("topic_sentiment_job", counting, "summary"),
              ("news_volume_job", jobs.news_volume_job, "daily")]
    status = {r.job: r for r in run_all(spark, sf001, out, analyses=second).collect()}
    assert status["topic_sentiment_job"].status == "skipped"
    assert status["news_volume_job"].status == "ran"
    assert calls == ["fail"]
    third = {r.job: r for r in run_all(spark, sf001, out, analyses=second).collect()}
    assert all(r.status == "skipped" for r in third.values())
    assert third["news_volume_job"].rows == status["news_volume_job"].rows > 0


def test_each_input_keeps_its_own_results(spark, sf001, data_root):
    out = tempfile.mkdtemp(prefix="restart-")
    one = [("topic_sentiment_job", jobs.topic_sentiment_job, "summary")]
    odd = os.path.join(data_root, "odd")
    results = []
    for tables in (sf001, odd, sf001):
        row = run_all(spark, tables, out, analyses=one).first()
        results.append((row.status, sorted(map(str, spark.read.parquet(row.output).collect()))))
    assert [status for status, _ in results] == ["ran", "ran", "skipped"]
    assert results[0][1] == results[2][1] != results[1][1]
