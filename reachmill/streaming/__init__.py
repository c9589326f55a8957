"""Streaming jobs that update tables incrementally as event files arrive.

Each job reads unprocessed files, updates its tables under ``out`` and returns the current result.
Rerun it with the same ``out`` to resume, or pass a ``Pace`` with an interval to keep it running.
"""

from reachmill.streaming.activity import (
    stream_click_to_read,
    stream_reading_sessions,
    stream_trending_content,
)
from reachmill.streaming.receipts import (
    stream_best_status,
    stream_store_outages,
    stream_undelivered_alerts,
)
from reachmill.streaming.runner import Pace
from reachmill.streaming.visits import (
    stream_campaign_clicks_hourly,
    stream_visit_landing,
)

__all__ = [
    "Pace",
    "stream_best_status",
    "stream_campaign_clicks_hourly",
    "stream_click_to_read",
    "stream_reading_sessions",
    "stream_store_outages",
    "stream_trending_content",
    "stream_undelivered_alerts",
    "stream_visit_landing",
]
