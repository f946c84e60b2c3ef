"""Every named report and job of the library, for the command line and for callers that
pick an analysis by name.  Each entry takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsfacets.plans import (
    bow_reports, dataset_jobs, feedback_reports, jobs, model_reports, news_reports, quality_reports, release, restart,
    stream_reports, text_reports,
)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    # words
    "clean_text_fields": text_reports.clean_text_fields,
    "word_counts_total": text_reports.word_counts_total,
    "word_counts_by_timestamp": text_reports.word_counts_by_timestamp,
    "word_counts_by_topic": text_reports.word_counts_by_topic,
    "word_counts_by_day": text_reports.word_counts_by_day,
    "word_counts_indexed": jobs.word_counts_indexed_job,
    "top_words_by_topic": text_reports.top_words_by_topic,
    "distinct_topics": text_reports.distinct_topics,
    "trending_words_by_day": text_reports.trending_words_by_day,
    "approx_distinct_words_by_topic": text_reports.approx_distinct_words_by_topic,
    "approx_top_words_by_topic": text_reports.approx_top_words_by_topic,
    "headline_step_chains": text_reports.headline_step_chains,
    "distinctive_words_by_topic": text_reports.distinctive_words_by_topic,
    "word_popularity_effect": text_reports.word_popularity_effect,
    # co-occurrence
    "cooccurrence_pairs": text_reports.cooccurrence_pairs,
    "cooccurrence_cells": text_reports.cooccurrence_cells,
    "cooccurrence_matrix_wide": text_reports.cooccurrence_matrix_wide,
    "word_pmi_by_topic": text_reports.word_pmi_by_topic,
    "cooccurrence_word_rank": text_reports.cooccurrence_word_rank,
    "word_graph_components": text_reports.word_graph_components,
    # sentiment, popularity and volume
    "sentiment_by_hour": news_reports.sentiment_by_hour,
    "sentiment_histogram": news_reports.sentiment_histogram,
    "sentiment_popularity_corr": news_reports.sentiment_popularity_corr,
    "cross_platform_corr": news_reports.cross_platform_corr,
    "positive_popularity_long": news_reports.positive_popularity_long,
    "temporal_popularity_box": news_reports.temporal_popularity_box,
    "popularity_outliers": news_reports.popularity_outliers,
    "mean_log_popularity_by_hour": news_reports.mean_log_popularity_by_hour,
    "top_sources_by_popularity": news_reports.top_sources_by_popularity,
    "top_items_by_month": news_reports.top_items_by_month,
    "approx_popularity_quantiles": news_reports.approx_popularity_quantiles,
    "news_per_topic": news_reports.news_per_topic,
    "news_volume_daily": news_reports.news_volume_daily,
    "news_volume_trend": news_reports.news_volume_trend,
    "publication_volume_by_hour_weekday": news_reports.publication_volume_by_hour_weekday,
    "source_volume": news_reports.source_volume,
    "approx_daily_distinct_sources": news_reports.approx_daily_distinct_sources,
    # data quality
    "news_exact_repeats": quality_reports.news_exact_repeats,
    "news_id_conflicts": quality_reports.news_id_conflicts,
    "news_column_profile": quality_reports.news_column_profile,
    # feedback series
    "early_popularity": feedback_reports.early_popularity,
    "feedback_long": feedback_reports.feedback_long,
    "popularity_curve_by_topic": feedback_reports.popularity_curve_by_topic,
    "time_to_half_final": feedback_reports.time_to_half_final,
    "early_to_final_ratio": feedback_reports.early_to_final_ratio,
    "feedback_decreasing_series": feedback_reports.feedback_decreasing_series,
    "feedback_orphans": feedback_reports.feedback_orphans,
    "feedback_final_mismatch": feedback_reports.feedback_final_mismatch,
    "feedback_coverage": feedback_reports.feedback_coverage,
    "feedback_news_join": feedback_reports.feedback_news_join,
    # bag of words
    "bow_normalize": bow_reports.bow_normalize,
    "bow_term_counts": bow_reports.bow_term_counts,
    "bow_vocabulary": bow_reports.bow_vocabulary,
    "bow_features_long": bow_reports.bow_features_long,
    "bow_features_wide": bow_reports.bow_features_wide,
    "tfidf_top_terms": bow_reports.tfidf_top_terms,
    # jobs that write outputs
    "word_count_job": jobs.word_count_job,
    "word_counts_csv_roundtrip": jobs.word_counts_csv_roundtrip,
    "news_csv_roundtrip": jobs.news_csv_roundtrip,
    "early_popularity_job": jobs.early_popularity_job,
    "topic_sentiment_job": jobs.topic_sentiment_job,
    "cooccurrence_job": jobs.cooccurrence_job,
    "temporal_popularity_job": jobs.temporal_popularity_job,
    "news_volume_job": jobs.news_volume_job,
    "bow_dataset_job": jobs.bow_dataset_job,
    "news_ingest": jobs.news_ingest,
    "news_invalid_rows": jobs.news_invalid_rows,
    "news_dedup": jobs.news_dedup,
    "news_item_merge": jobs.news_item_merge,
    "feedback_ingest": jobs.feedback_ingest,
    "popularity_feature_job": dataset_jobs.popularity_feature_job,
    "topic_event_job": dataset_jobs.topic_event_job,
    "attention_calendar_job": dataset_jobs.attention_calendar_job,
    "dataset_release_job": release.dataset_release_job,
    "word_set_rules_job": dataset_jobs.word_set_rules_job,
    "news_totals_job": dataset_jobs.news_totals_job,
    "outlet_reach_job": dataset_jobs.outlet_reach_job,
    "analysis_restart": restart.analysis_restart,
    # streams
    "stream_news_dedup": stream_reports.stream_news_dedup,
    "stream_word_counts_by_topic": stream_reports.stream_word_counts_by_topic,
    "stream_news_volume_by_day": stream_reports.stream_news_volume_by_day,
    "stream_topic_sentiment": stream_reports.stream_topic_sentiment,
    "stream_early_popularity": stream_reports.stream_early_popularity,
    "stream_popularity_upsert": stream_reports.stream_popularity_upsert,
    "stream_news_bursts": stream_reports.stream_news_bursts,
    # models
    "final_popularity_model": model_reports.final_popularity_model,
    "headline_sentiment_model": model_reports.headline_sentiment_model,
    "topic_classifier": model_reports.topic_classifier,
    "headline_topic_model": model_reports.headline_topic_model,
    "feedback_curve_clusters": model_reports.feedback_curve_clusters,
}


# DuckDB SQL stating the same result as a report, over views named after the tables;
# the test suite runs both and compares them.
ORACLE_SQL: dict[str, str] = {
    "clean_text_fields": text_reports.CLEAN_TEXT_FIELDS_SQL,
    "word_counts_by_day": text_reports.WORD_COUNTS_BY_DAY_SQL,
    "word_counts_indexed": text_reports.WORD_COUNTS_INDEXED_SQL,
    "top_words_by_topic": text_reports.TOP_WORDS_BY_TOPIC_SQL,
    "distinct_topics": text_reports.DISTINCT_TOPICS_SQL,
    "cooccurrence_pairs": text_reports.COOCCURRENCE_PAIRS_SQL,
    "word_pmi_by_topic": text_reports.WORD_PMI_BY_TOPIC_SQL,
    "trending_words_by_day": text_reports.TRENDING_WORDS_BY_DAY_SQL,
    "sentiment_by_hour": news_reports.SENTIMENT_BY_HOUR_SQL,
    "sentiment_histogram": news_reports.SENTIMENT_HISTOGRAM_SQL,
    "sentiment_popularity_corr": news_reports.SENTIMENT_POPULARITY_CORR_SQL,
    "cross_platform_corr": news_reports.CROSS_PLATFORM_CORR_SQL,
    "positive_popularity_long": news_reports.POSITIVE_POPULARITY_LONG_SQL,
    "popularity_outliers": news_reports.POPULARITY_OUTLIERS_SQL,
    "mean_log_popularity_by_hour": news_reports.MEAN_LOG_POPULARITY_BY_HOUR_SQL,
    "top_sources_by_popularity": news_reports.TOP_SOURCES_BY_POPULARITY_SQL,
    "news_per_topic": news_reports.NEWS_PER_TOPIC_SQL,
    "publication_volume_by_hour_weekday": news_reports.PUBLICATION_VOLUME_BY_HOUR_WEEKDAY_SQL,
    "source_volume": news_reports.SOURCE_VOLUME_SQL,
    "news_exact_repeats": quality_reports.NEWS_EXACT_REPEATS_SQL,
    "news_id_conflicts": quality_reports.NEWS_ID_CONFLICTS_SQL,
    "popularity_curve_by_topic": feedback_reports.POPULARITY_CURVE_BY_TOPIC_SQL,
    "time_to_half_final": feedback_reports.TIME_TO_HALF_FINAL_SQL,
    "early_to_final_ratio": feedback_reports.EARLY_TO_FINAL_RATIO_SQL,
    "feedback_decreasing_series": feedback_reports.FEEDBACK_DECREASING_SERIES_SQL,
    "feedback_orphans": feedback_reports.FEEDBACK_ORPHANS_SQL,
    "feedback_final_mismatch": feedback_reports.FEEDBACK_FINAL_MISMATCH_SQL,
    "feedback_coverage": feedback_reports.FEEDBACK_COVERAGE_SQL,
    "feedback_news_join": feedback_reports.FEEDBACK_NEWS_JOIN_SQL,
    "early_popularity_job": feedback_reports.EARLY_POPULARITY_SQL,
    "topic_sentiment_job": news_reports.TOPIC_SENTIMENT_SQL,
    "temporal_popularity_job": news_reports.TEMPORAL_POPULARITY_BOX_SQL,
    "news_volume_job": news_reports.NEWS_VOLUME_DAILY_SQL,
    "news_invalid_rows": quality_reports.NEWS_INVALID_ROWS_SQL,
    "news_dedup": quality_reports.NEWS_DEDUP_SQL,
    "stream_news_dedup": quality_reports.NEWS_DEDUP_SQL,
    "stream_topic_sentiment": news_reports.TOPIC_SENTIMENT_SQL,
    "stream_early_popularity": feedback_reports.EARLY_POPULARITY_SQL,
    "word_count_job": text_reports.WORD_COUNT_SCOPES_SQL,
    "word_counts_csv_roundtrip": text_reports.WORD_COUNTS_BY_TOPIC_SQL,
    "stream_word_counts_by_topic": text_reports.WORD_COUNTS_BY_TOPIC_SQL,
    "cooccurrence_job": text_reports.COOCCURRENCE_CELLS_SQL,
    "bow_normalize": bow_reports.BOW_NORMALIZE_SQL,
    "bow_vocabulary": bow_reports.BOW_VOCABULARY_SQL,
    "feedback_long": feedback_reports.FEEDBACK_LONG_SQL,
    "feedback_ingest": feedback_reports.FEEDBACK_INGEST_SQL,
    "news_ingest": quality_reports.NEWS_INGEST_SQL,
    "news_csv_roundtrip": quality_reports.NEWS_CSV_ROUNDTRIP_SQL,
    "stream_news_volume_by_day": quality_reports.NEWS_VOLUME_BY_DAY_SQL,
    "top_items_by_month": quality_reports.TOP_ITEMS_BY_MONTH_SQL,
    "word_counts_total": text_reports.WORD_COUNTS_TOTAL_SQL,
    "word_counts_by_timestamp": text_reports.WORD_COUNTS_BY_TIMESTAMP_SQL,
    "word_counts_by_topic": text_reports.WORD_COUNTS_BY_TOPIC_SQL,
    "cooccurrence_cells": text_reports.COOCCURRENCE_CELLS_SQL,
    "temporal_popularity_box": news_reports.TEMPORAL_POPULARITY_BOX_SQL,
    "news_volume_daily": news_reports.NEWS_VOLUME_DAILY_SQL,
    "early_popularity": feedback_reports.EARLY_POPULARITY_SQL,
    "headline_step_chains": text_reports.HEADLINE_STEP_CHAINS_SQL,
    "distinctive_words_by_topic": text_reports.DISTINCTIVE_WORDS_BY_TOPIC_SQL,
    "word_popularity_effect": text_reports.WORD_POPULARITY_EFFECT_SQL,
    "stream_news_bursts": stream_reports.NEWS_BURSTS_SQL,
    "popularity_feature_job": dataset_jobs.POPULARITY_FEATURES_SQL,
    "topic_event_job": dataset_jobs.TOPIC_EVENTS_SQL,
    "attention_calendar_job": dataset_jobs.ATTENTION_CALENDAR_SQL,
    "dataset_release_job": release.DATASET_MANIFEST_SQL,
    "news_totals_job": dataset_jobs.NEWS_TOTALS_SQL,
}
