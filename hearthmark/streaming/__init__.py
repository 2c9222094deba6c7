"""Streaming jobs, with the same calling convention as the batch jobs in `plans`."""

from hearthmark.streaming.jobs import (
    stream_estimate_error_metrics,
    stream_latest_scenario_quotes,
    stream_score_new_listings,
    stream_sector_price_summary,
)

__all__ = [
    "stream_estimate_error_metrics",
    "stream_latest_scenario_quotes",
    "stream_score_new_listings",
    "stream_sector_price_summary",
]
