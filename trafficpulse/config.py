"""Defaults shared by every job.

The literal values below are the ones the log-metrics job uses: a one-second tick, a
thirty-second session timeout, the ``/sub`` site section and HTTP status 400 as the first
error status.  Every job takes them as parameters with these defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# Names of the four per-second metrics, in the column order of the stats table.
METRICS = ("active_session", "sub_per_second", "request_per_second", "error_per_second")

# Kafka topic and consumer group of the access-log stream.
DEFAULT_TOPIC = "webLog"
DEFAULT_GROUP_ID = "group_1"

# Sink batching of the relational upsert: flush at 200 rows or 200 ms, retry 5 times.
DB_BATCH_ROWS = 200
DB_BATCH_INTERVAL_MS = 200
DB_MAX_RETRIES = 5


@dataclass(frozen=True)
class MetricsConfig:
    """Parameters of the per-second metrics.

    tick_seconds: length of one output interval; rows are labelled with the interval end.
    timeout_seconds: trailing window of the session metrics; a multiple of the tick.
    url_prefix: site section counted by ``sub_per_second`` (case-sensitive prefix).
    min_error_status: first HTTP status counted as an error (no upper bound).
    wiring: ``"as_wired"`` computes the request metric as a second copy of the
        active-session count and the error metric as sessions with a recent error;
        ``"as_named"`` counts requests and error responses in their own tick.
    """

    tick_seconds: int = 1
    timeout_seconds: int = 30
    url_prefix: str = "/sub"
    min_error_status: int = 400
    wiring: str = "as_wired"

    def __post_init__(self) -> None:
        if self.tick_seconds <= 0:
            raise ValueError("tick_seconds must be positive")
        if self.timeout_seconds <= 0 or self.timeout_seconds % self.tick_seconds:
            raise ValueError("timeout_seconds must be a positive multiple of tick_seconds")
        if self.wiring not in ("as_wired", "as_named"):
            raise ValueError("wiring must be 'as_wired' or 'as_named'")

    @property
    def tick_us(self) -> int:
        return self.tick_seconds * 1_000_000

    @property
    def timeout_us(self) -> int:
        return self.timeout_seconds * 1_000_000

    @property
    def window_ticks(self) -> int:
        """Number of ticks a request keeps its session active on the event clock."""
        return self.timeout_seconds // self.tick_seconds
