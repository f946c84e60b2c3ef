"""Publication volume: items per topic, day, hour and outlet, and a smoothed daily trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsfacets.functions.timeparts import hour_of, weekday_no
from newsfacets.operators.common import attach_scalar

# First and last calendar day of the collection window (both included).
WINDOW_FIRST_DAY = dt.date(2015, 11, 10)
WINDOW_LAST_DAY = dt.date(2016, 7, 7)


def _in_window(first_day: dt.date, last_day: dt.date):
    day = F.to_date("PublishDate")
    return day.isNotNull() & (day >= F.lit(first_day)) & (day <= F.lit(last_day))


def news_per_topic(news: DataFrame, first_day: dt.date = WINDOW_FIRST_DAY,
                   last_day: dt.date = WINDOW_LAST_DAY) -> DataFrame:
    """Rows per Topic published on a day within [first_day, last_day]."""
    return (news.where(_in_window(first_day, last_day))
            .groupBy("Topic").agg(F.count(F.lit(1)).alias("nrNews")))


def news_per_topic_day(news: DataFrame, first_day: dt.date = WINDOW_FIRST_DAY,
                       last_day: dt.date = WINDOW_LAST_DAY) -> DataFrame:
    """Rows per Topic and Day within the window, with the ``MM-yyyy`` month label."""
    return (news.where(_in_window(first_day, last_day))
            .groupBy("Topic", F.to_date("PublishDate").alias("Day"))
            .agg(F.count(F.lit(1)).alias("nrNews"))
            .select("Topic", "Day", F.date_format("Day", "MM-yyyy").alias("month"), "nrNews"))


def publication_volume_by_hour_weekday(news: DataFrame) -> DataFrame:
    """Rows per Topic, weekday (1 = Monday) and hour of publication."""
    ts = F.col("PublishDate")
    return (news.where(ts.isNotNull())
            .groupBy("Topic", weekday_no(ts).alias("weekday"), hour_of(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("nrNews")))


def source_volume(news: DataFrame) -> DataFrame:
    """Rows per Source, its number of distinct topics and its share of all rows."""
    per_source = news.groupBy("Source").agg(
        F.count(F.lit(1)).alias("nrNews"),
        F.count_distinct("Topic").alias("n_topics"))
    total = news.agg(F.count(F.lit(1)).alias("__total"))
    return (attach_scalar(per_source, total)
            .select("Source", "nrNews", "n_topics",
                    (F.col("nrNews") / F.col("__total")).alias("share")))


def approx_daily_distinct_sources(news: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimated count of distinct outlets per Topic and day."""
    return (news.where(F.col("PublishDate").isNotNull() & F.col("Source").isNotNull())
            .groupBy("Topic", F.to_date("PublishDate").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("Source", rsd).cast("double").alias("sources_est")))


def loess_trend(daily: DataFrame, span: float = 0.75, points: int = 80) -> DataFrame:
    """Locally weighted quadratic fit of nrNews over Day per Topic on an evenly spaced grid.

    For each grid point x0 the q = floor(span * n) nearest days get tricube weights
    (1 - (d / D)^3)^3, D being the q-th smallest distance; the fit is the value at x0 of
    the weighted least-squares quadratic (Cleveland 1979).  The fit is written as
    sum(l_i * y_i); se = sigma * sqrt(sum(l_i^2)) with sigma^2 = RSS / (n - trace L) from
    the same fit at the observed days.  fit is null when fewer than three days carry
    weight.

    Every step is a join or aggregation keyed by topic and target point; a topic's points
    are its days, so each target sees at most the days of one topic.
    Columns: Topic, grid_no, x, fit, se.
    """
    pts = daily.select("Topic", F.datediff("Day", F.lit("1970-01-01")).cast("double").alias("x"),
                       F.col("nrNews").cast("double").alias("y"))
    stats = pts.groupBy("Topic").agg(F.min("x").alias("x_min"), F.max("x").alias("x_max"),
                                     F.count(F.lit(1)).alias("n"))
    grid = stats.select(
        "Topic", "n", F.lit("grid").alias("kind"),
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("tid"),
        "x_min", "x_max")
    grid = grid.select("Topic", "n", "kind", "tid",
                       (F.col("x_min") + (F.col("x_max") - F.col("x_min"))
                        * (F.col("tid") - 1) / F.lit(float(points - 1))).alias("x0"))
    counts = stats.select(F.col("Topic").alias("s_Topic"), "n")
    obs = pts.join(counts, pts.Topic.eqNullSafe(counts.s_Topic)).select(
        "Topic", "n", F.lit("obs").alias("kind"), F.col("x").cast("int").alias("tid"),
        F.col("x").alias("x0"))
    targets = grid.unionByName(obs)
    p = pts.select(F.col("Topic").alias("p_Topic"), "x", "y")
    pairs = targets.join(p, targets.Topic.eqNullSafe(p.p_Topic)).select(
        "Topic", "n", "kind", "tid", "x0", "x", "y",
        F.abs(F.col("x") - F.col("x0")).alias("dist"))
    tkey = ["Topic", "kind", "tid"]
    w_order = Window.partitionBy(*tkey).orderBy("dist", "x")
    q = F.floor(F.lit(span) * F.col("n"))
    pairs = pairs.withColumn("__rn", F.row_number().over(w_order))
    dq = F.max(F.when(F.col("__rn") == q, F.col("dist"))).over(Window.partitionBy(*tkey))
    pairs = pairs.withColumn("dmax", dq)
    u = F.try_divide(F.col("x") - F.col("x0"), F.col("dmax"))
    weight = F.when((F.col("dmax") > 0) & (F.col("dist") < F.col("dmax")),
                    F.pow(1 - F.pow(F.col("dist") / F.col("dmax"), 3), 3)).otherwise(F.lit(0.0))
    pairs = pairs.withColumn("u", u).withColumn("w", weight)
    moments = pairs.groupBy(*tkey).agg(
        *[F.sum(F.col("w") * F.pow(F.col("u"), k)).alias(f"s{k}") for k in range(5)],
        F.count(F.when(F.col("w") > 0, F.lit(1))).alias("n_w"))
    a, b, c, d_, e, f = (F.col("s0"), F.col("s1"), F.col("s2"), F.col("s2"), F.col("s3"),
                         F.col("s4"))
    det = a * (d_ * f - e * e) - b * (b * f - c * e) + c * (b * e - c * d_)
    inv = moments.select(
        *[F.col(k).alias("i_" + k) for k in tkey],
        F.when(F.col("n_w") >= 3, F.try_divide(d_ * f - e * e, det)).alias("c0"),
        F.when(F.col("n_w") >= 3, F.try_divide(c * e - b * f, det)).alias("c1"),
        F.when(F.col("n_w") >= 3, F.try_divide(b * e - c * d_, det)).alias("c2"))
    lw = pairs.join(inv, [pairs[k].eqNullSafe(inv["i_" + k]) for k in tkey]).withColumn(
        "l", F.col("w") * (F.col("c0") + F.col("c1") * F.col("u") + F.col("c2") * F.col("u") * F.col("u")))
    fits = lw.groupBy(*tkey, "x0").agg(
        F.sum(F.col("l") * F.col("y")).alias("fit"),
        F.sum(F.col("l") * F.col("l")).alias("l2"),
        F.sum(F.when(F.col("x") == F.col("x0"), F.col("l"))).alias("l_self"),
        F.max(F.when(F.col("x") == F.col("x0"), F.col("y"))).alias("y_self"),
        F.max("n").alias("n"))
    sig = (fits.where(F.col("kind") == "obs")
           .groupBy(F.col("Topic").alias("s_Topic"))
           .agg(F.sum(F.pow(F.col("y_self") - F.col("fit"), 2)).alias("rss"),
                F.sum("l_self").alias("trace"), F.max("n").alias("s_n")))
    sig = sig.select("s_Topic", F.when(F.col("s_n") - F.col("trace") > 0,
                                       F.sqrt(F.col("rss") / (F.col("s_n") - F.col("trace"))))
                     .alias("sigma"))
    out = fits.where(F.col("kind") == "grid")
    out = out.join(sig, out.Topic.eqNullSafe(sig.s_Topic), "left")
    return out.select("Topic", F.col("tid").cast("int").alias("grid_no"), F.col("x0").alias("x"),
                      "fit", (F.col("sigma") * F.sqrt(F.col("l2"))).alias("se"))
