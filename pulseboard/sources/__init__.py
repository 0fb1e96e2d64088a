"""Sources and sinks: typed readers, conforming loads, report tables and the outbox."""

from pulseboard.sources.tables import (
    EXPERIMENT_SCHEMA,
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
    Tables,
    on_days,
    open_tables,
    read_alert_series,
    read_experiments,
    read_feed,
    read_messages,
    time_between,
    use_utc,
)

__all__ = [
    "EXPERIMENT_SCHEMA",
    "FEED_SCHEMA",
    "MESSAGE_SCHEMA",
    "Tables",
    "on_days",
    "open_tables",
    "read_alert_series",
    "read_experiments",
    "read_feed",
    "read_messages",
    "time_between",
    "use_utc",
]
