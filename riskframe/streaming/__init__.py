"""Structured Streaming jobs.

Each job reads new files from a table's directory and writes its results and checkpoint under
``output_dir``. When restarted with the same directory, it resumes with exactly-once semantics.

No job sets a watermark. Fraud evidence that arrives days late still counts, so results do not depend on
arrival order or micro-batch size. The trade-off is unbounded state, which is therefore stored on disk,
in RocksDB or in Parquet tables.
"""

from riskframe.streaming.alerts import (
    stream_failed_login_matches,
    stream_velocity_alerts,
)
from riskframe.streaming.feed import stream_feed_quality, stream_upsert_transfers
from riskframe.streaming.logins import (
    stream_failed_login_windows,
    stream_load_logins,
    stream_login_sessions,
)
from riskframe.streaming.messages import stream_route_inbox, stream_word_model
from riskframe.streaming.recipients import stream_recipient_senders

__all__ = [
    "stream_failed_login_matches",
    "stream_failed_login_windows",
    "stream_feed_quality",
    "stream_load_logins",
    "stream_login_sessions",
    "stream_recipient_senders",
    "stream_route_inbox",
    "stream_upsert_transfers",
    "stream_velocity_alerts",
    "stream_word_model",
]
