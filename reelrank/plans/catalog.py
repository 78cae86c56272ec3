"""Catalog of the jobs by name, used by the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans import alike, content, favourites, ingest, models, popularity, rating_log, views
from reelrank.streaming import jobs as streams
from reelrank.streaming import trending

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "validate_ratings": rating_log.validate_ratings,
    "merge_rating_updates": rating_log.merge_rating_updates,
    "user_rating_counts": rating_log.user_rating_counts,
    "active_users": rating_log.active_users,
    "active_user_ratings": rating_log.active_user_ratings,
    "late_ratings_report": rating_log.late_ratings_report,
    "table_shape": rating_log.table_shape,
    "preview": rating_log.preview,
    "distinct_keys": rating_log.distinct_keys,
    "approx_distinct_raters": rating_log.approx_distinct_raters,
    "catalog_coverage": rating_log.catalog_coverage,
    "split_ratings": rating_log.split_ratings,
    "global_mean_baseline": rating_log.global_mean_baseline,
    "user_history": rating_log.user_history,
    "user_status": rating_log.user_status,
    "unseen_candidates": rating_log.unseen_candidates,
    "combine_metadata": content.combine_metadata,
    "content_terms": content.content_terms,
    "content_vocabulary": content.content_vocabulary,
    "plot_tfidf": content.plot_tfidf,
    "content_features": content.content_features,
    "similar_movies": content.similar_movies,
    "similar_movies_catalog": content.similar_movies_catalog,
    "export_similar_movies_json": content.export_similar_movies_json,
    "cosine_similarity_pairs": content.cosine_similarity_pairs,
    "title_lookup": content.title_lookup,
    "title_status": content.title_status,
    "duplicate_titles": content.duplicate_titles,
    "catalog_csv_roundtrip": content.catalog_csv_roundtrip,
    "drop_header_lines": ingest.drop_header_lines,
    "load_rating_files": ingest.load_rating_files,
    "rating_file_report": ingest.rating_file_report,
    "resolve_favourites": favourites.resolve_favourites,
    "title_like_search": favourites.title_like_search,
    "new_user_candidates": favourites.new_user_candidates,
    "add_new_users": favourites.add_new_users,
    "als_train": models.als_train,
    "als_predict": models.als_predict,
    "holdout_rmse": models.holdout_rmse,
    "als_grid_search": models.als_grid_search,
    "tune_and_evaluate": models.tune_and_evaluate,
    "recommend_with_tuned_model": models.recommend_with_tuned_model,
    "recommend_for_known_users": models.recommend_for_known_users,
    "recommend_from_active_subset": models.recommend_from_active_subset,
    "recommend_for_all_users": models.recommend_for_all_users,
    "recommend_for_new_users": models.recommend_for_new_users,
    "top_n_quality": models.top_n_quality,
    "current_ratings_history": rating_log.current_ratings_history,
    "movies_watched_next": views.movies_watched_next,
    "recommend_from_views": views.recommend_from_views,
    "recommend_like_favourites": alike.recommend_like_favourites,
    "similar_movies_by_ratings": alike.similar_movies_by_ratings,
    "stream_trending_movies": trending.stream_trending_movies,
    "approx_similar_movies": content.approx_similar_movies,
    "stream_latest_ratings": streams.stream_latest_ratings,
    "stream_user_rating_counts": streams.stream_user_rating_counts,
    "stream_active_users": streams.stream_active_users,
    "refresh_recommendations_on_new_ratings": streams.refresh_recommendations_on_new_ratings,
    "item_popularity_report": popularity.item_popularity_report,
    "user_activity_histogram": rating_log.user_activity_histogram,
    "recommend_popular_for_unknown_users": popularity.recommend_popular_for_unknown_users,
    "suggest_titles": content.suggest_titles,
    "explain_recommendations": alike.explain_recommendations,
    "answer_user_requests": models.answer_user_requests,
    "recommend_new_users_with_tuned_settings": models.recommend_new_users_with_tuned_settings,
}
