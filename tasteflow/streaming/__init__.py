"""Incremental cleaning and running aggregates with Structured Streaming."""

from tasteflow.streaming.ratings import (
    CleanRatingsWriter,
    clean_rating_stream,
    compact_changes,
    current_snapshot,
    item_counts_snapshot,
    ratings_stream,
    run_clean_stream,
    run_item_counts_stream,
    run_user_features_stream,
    user_features_snapshot,
)

__all__ = [
    "CleanRatingsWriter",
    "clean_rating_stream",
    "compact_changes",
    "current_snapshot",
    "item_counts_snapshot",
    "ratings_stream",
    "run_clean_stream",
    "run_item_counts_stream",
    "run_user_features_stream",
    "user_features_snapshot",
]
