"""Tunable values of the activity job, with the defaults of the original click-report job."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ActivitySettings:
    """Parameters shared by the batch and streaming activity jobs.

    window_ms / slide_ms: sliding event-time windows, aligned to the epoch.
    threshold: a window count at or above it marks the account highly active.
    anonymous_id: account text of visitors who are not signed in.
    disorder_ms: how far behind the newest event time a click may still arrive on time.
    lateness_ms: extra time a closed window keeps accepting late clicks.
    future_ms: a click whose event time is more than this ahead of its arrival is set aside.
    """

    window_ms: int = 10 * 60 * 1000
    slide_ms: int = 60 * 1000
    threshold: int = 10
    anonymous_id: str = "-1"
    disorder_ms: int = 60 * 1000
    lateness_ms: int = 60 * 1000
    future_ms: int = 5 * 60 * 1000

    @property
    def windows_per_event(self) -> int:
        return self.window_ms // self.slide_ms

    @property
    def window_duration(self) -> str:
        return f"{self.window_ms // 1000} seconds"

    @property
    def slide_duration(self) -> str:
        return f"{self.slide_ms // 1000} seconds"


DEFAULTS = ActivitySettings()
