"""Structured Streaming jobs that incrementally update stored tables."""

from rollbook.streaming.enrolments import (
    stream_active_cohort,
    stream_latest_status,
    stream_status_counts,
)
from rollbook.streaming.people import stream_change_lag, stream_suppression_list
from rollbook.streaming.requests import stream_request_answers
from rollbook.streaming.sessions import stream_registration_sessions

__all__ = [
    "stream_active_cohort",
    "stream_change_lag",
    "stream_latest_status",
    "stream_registration_sessions",
    "stream_request_answers",
    "stream_status_counts",
    "stream_suppression_list",
]
