"""Typed readers for the raw logs and configuration tables."""

from feedlens.sources.logs import (
    ALERT_RULES_SCHEMA,
    EXPERIMENTS_SCHEMA,
    FEED_SCHEMA,
    IMPACT_WINDOWS_SCHEMA,
    MESSAGE_SCHEMA,
    read_alert_rules,
    read_experiments,
    read_feed,
    read_impact_windows,
    read_messages,
    table_path,
)

__all__ = [
    "ALERT_RULES_SCHEMA",
    "EXPERIMENTS_SCHEMA",
    "FEED_SCHEMA",
    "IMPACT_WINDOWS_SCHEMA",
    "MESSAGE_SCHEMA",
    "read_alert_rules",
    "read_experiments",
    "read_feed",
    "read_impact_windows",
    "read_messages",
    "table_path",
]
