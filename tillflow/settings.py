"""Business parameters for the jobs. Every field is also a command-line option."""

from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

LOOKUPS = ("user", "province", "product")
_POSITIVE_SETTINGS = (
    "window_ms",
    "bounce_timeout_ms",
    "join_lanes",
    "window_parcels",
    "table_buckets",
    "max_batch_bytes",
    "max_batch_messages",
    "replay_span_ms",
)


def _setting(default: Any, help_text: str) -> Any:
    return field(default=default, metadata={"help": help_text})


def _is_timestamp_string(text: str) -> bool:
    try:
        return f"{datetime.fromisoformat(text):%Y-%m-%d %H:%M:%S}" == text
    except (TypeError, ValueError):
        return False


@dataclass(frozen=True)
class Settings:
    """Job settings: time zone, clock, join intervals and watermark delays. Durations are in milliseconds."""

    time_zone: str = _setting("+08:00", "zone of the shop's days and of all time text")
    clock_ms: int | None = _setting(
        None, "the present, for ages and stamps (default: wall clock)"
    )
    window_ms: int = _setting(10 * SECOND_MS, "length of a statistics window")
    bounce_timeout_ms: int = _setting(
        10 * SECOND_MS, "time a visitor has to open a second page"
    )
    run_lengths: tuple[int, ...] = _setting(
        (2, 3), "how many entries within that time make a run"
    )
    line_early_ms: int = _setting(
        5 * SECOND_MS, "how long a line may precede its order"
    )
    line_late_ms: int = _setting(5 * SECOND_MS, "how long a line may follow its order")
    payment_early_ms: int = _setting(
        5 * SECOND_MS, "how long a payment may precede its order"
    )
    payment_late_ms: int = _setting(
        15 * MINUTE_MS, "how long a payment may follow its order"
    )
    lookups: tuple[str, ...] = _setting(LOOKUPS, "dimensions to add to wide orders")
    training_cut: str | None = _setting(
        None, "full local hour until which models learn"
    )

    database: str = _setting("shop", "database whose changes are captured")
    tables: tuple[str, ...] = _setting(
        (), "tables whose changes are captured (default: all)"
    )
    after_seq: int | None = _setting(
        None, "capture only changes after this log position"
    )
    snapshot_time: str | None = _setting(
        None, "local time at which the seed tables were copied"
    )
    honor_rule_deletes: bool = _setting(
        False, "let deleting a routing rule switch it off"
    )
    poll_interval_ms: int = _setting(
        MINUTE_MS, "pause between two reads of the user table"
    )

    starting: str = _setting(
        "earliest", "where a new consumer starts: earliest or latest"
    )
    visit_retention_ms: int = _setting(
        DAY_MS, "how long a finished day's visitors are remembered"
    )
    bounce_delay_ms: int = _setting(SECOND_MS, "disorder tolerated by bounce detection")
    join_delay_ms: int = _setting(0, "disorder tolerated by order and payment joins")
    visitor_delay_ms: int = _setting(
        11 * SECOND_MS, "disorder tolerated by visitor statistics"
    )
    product_delay_ms: int = _setting(
        2 * SECOND_MS, "disorder tolerated by product statistics"
    )
    province_delay_ms: int = _setting(
        SECOND_MS, "disorder tolerated by province statistics"
    )
    redelivery_horizon_ms: int | None = _setting(
        None,
        "how long a change is remembered to skip its redelivery (default: for ever)",
    )
    trending_horizon_ms: int | None = _setting(
        None,
        "how long a late click can still revise the trending board (default: for ever)",
    )
    wait_for_idle_inputs: bool = _setting(
        True,
        "let the slowest input close statistics windows, not the fastest, which would make the others late",
    )
    join_lanes: int = _setting(
        4, "tasks that share one order's simultaneous rows in stream joins"
    )
    window_parcels: int = _setting(
        8, "pieces of state that share the waiting product events of one window"
    )
    state_partitions: int | None = _setting(
        None,
        "partitions of a stream's state, fixed at its first start (default: those of a shuffle)",
    )
    table_buckets: int = _setting(
        8, "buckets of the tables that streams look keys up in, fixed at their creation"
    )
    max_batch_bytes: int | None = _setting(
        None, "bytes that a batch takes from a file topic (default: all)"
    )
    max_batch_messages: int | None = _setting(
        None, "messages that a batch takes from Kafka (default: all)"
    )
    replay_span_ms: int = _setting(
        6 * DAY_MS, "stretch of arrival time that makes one batch of a backfill"
    )
    preview_rows: int = _setting(0, "rows of each allowlisted batch to print")

    def __post_init__(self) -> None:
        for name in _POSITIVE_SETTINGS:
            if getattr(self, name) is not None and getattr(self, name) < 1:
                raise ValueError(f"{name} must be positive")
        for name in ("snapshot_time", "training_cut"):
            if getattr(self, name) is not None and not _is_timestamp_string(
                getattr(self, name)
            ):
                raise ValueError(
                    f"{name} must be a local time written yyyy-MM-dd HH:mm:ss"
                )
        if self.starting not in ("earliest", "latest"):
            raise ValueError("starting must be 'earliest' or 'latest'")
        if not set(self.lookups) <= set(LOOKUPS):
            raise ValueError(f"lookups must be among {', '.join(LOOKUPS)}")
